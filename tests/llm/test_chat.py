"""Tests for chat formatting. All records and turns are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from merchflow.llm.chat import (
    LAYOUTS,
    ChatLayout,
    ChatTemplate,
    Turn,
    audit_formatted_chats,
    with_canonical_turns,
    format_chats,
    collect_turns,
)
from merchflow.session import create_small_df
from tests.llm.corpus import get_physical_plan

EXCHANGE = [("user", "q"), ("assistant", "a")]


def create_records_df(spark, records):
    return create_small_df(spark, enumerate(records), "conv_id bigint, record string")


def messages(turns) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_detects_layout_regardless_of_field_order_and_extra_fields(spark):
    parts = [{"type": "text", "text": "q"}, {"type": "image"}, {"text": "?"}]
    cases = [
        (
            {
                "messages": [{"content": "q", "role": "user", "name": "x"}],
                "meta": {"a": [1]},
            },
            "messages",
            EXCHANGE[:1],
        ),
        (
            {"messages": [{"role": "user", "content": parts}]},
            "message_parts",
            [("user", "q?")],
        ),
        (
            {"messages": [{"role": None, "content": None}], "system": "s"},
            "messages",
            [("system", "s"), ("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"output": "a", "instruction": "q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "do", "input": "it", "output": 7},
            "instruction",
            [("user", "do\n\nit"), ("assistant", "7")],
        ),
        ({"prompt": "q", "completion": "a", "system": None}, "completion", EXCHANGE),
        (
            {"prompt": "q", "response": ""},
            "response",
            [("user", "q"), ("assistant", "")],
        ),
        ({"question": "q", "answer": "a"}, "question", EXCHANGE),
    ]
    actual = (
        with_canonical_turns(
            create_records_df(spark, [json.dumps(case[0]) for case in cases])
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        case[1:] for case in cases
    ]
    assert actual[4].fingerprint == actual[5].fingerprint != actual[6].fingerprint


def test_messages_can_mix_plain_text_and_content_parts(spark):
    mixed_record = messages(
        [
            ("user", [{"type": "image"}, {"text": "q"}]),
            ("assistant", "a"),
            ("tool", None),
        ]
    )
    row = with_canonical_turns(create_records_df(spark, [mixed_record])).first()
    assert (row.layout, row.turns) == ("mixed_messages", [*EXCHANGE, ("tool", "")])


def test_layout_detection_ignores_null_fields_added_by_union(spark):
    prompts_df = create_small_df(
        spark, [("q", "a")], "prompt string, completion string"
    )
    instructions_df = create_small_df(
        spark, [("q", "a")], "instruction string, output string"
    )
    chats_df = create_small_df(
        spark,
        [([("user", None)],)],
        "messages array<struct<role: string, content: string>>",
    )
    union_df = prompts_df.unionByName(instructions_df, True).unionByName(chats_df, True)
    result_df = with_canonical_turns(
        union_df.select(F.to_variant_object(F.struct("*")).alias("record"))
    )
    expected = {
        "completion": EXCHANGE,
        "instruction": EXCHANGE,
        "messages": [("user", "")],
    }
    assert dict(result_df.select("layout", "turns").collect()) == expected


def test_keeps_unrecognised_records_with_null_turns(spark):
    invalid_records = [
        None,
        "",
        "{",
        "[]",
        "null",
        "{}",
        '{"prompt": "q"}',
        '{"prompt": {"a": 1}, "completion": "a"}',
    ]
    actual = (
        format_chats(create_records_df(spark, invalid_records))
        .select("layout", "turns", "formatted", "loss_mask")
        .collect()
    )
    assert list(map(tuple, actual)) == [(None,) * 4] * len(invalid_records)


def test_supports_custom_nested_layout_and_rejects_duplicate_layouts(spark):
    ticket_layout = ChatLayout(
        "ticket",
        [Turn("user", ["ticket.body"]), Turn("assistant", ["ticket.replies[].text"])],
    )
    records_df = create_records_df(
        spark, ['{"ticket": {"body": "q", "replies": [{"text": "a"}]}}']
    )
    assert (
        list(
            map(
                tuple,
                with_canonical_turns(records_df, layouts=[*LAYOUTS, ticket_layout])
                .first()
                .turns,
            )
        )
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same set of fields"):
        with_canonical_turns(records_df, layouts=[ticket_layout, ticket_layout])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.middle, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\n",
        "$1",
        "é\N{WINE GLASS}",
        "\0",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "long é " * 200_000), *EXCHANGE * 500])
    formatted_df = format_chats(
        create_records_df(spark, map(messages, chats)), template=template
    )
    audit_rows = (
        audit_formatted_chats(formatted_df, template=template)
        .orderBy("conv_id")
        .collect()
    )
    for turns, formatted_row, audit_row in zip(
        chats, formatted_df.orderBy("conv_id").collect(), audit_rows, strict=True
    ):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert [formatted_row.formatted.count(marker) for marker in markers] == [
            len(turns)
        ] * 3
        assert (
            audit_row.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest()
        )
        assert (audit_row.loss_chars, audit_row.loss_sha256) == (
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )


def test_variant_record_supports_very_long_text(spark):
    record = F.expr(
        "to_variant_object(named_struct('prompt', 'q', 'completion', repeat('a', 21000000 + int(id))))"
    )
    formatted_df = format_chats(spark.range(1).withColumn("record", record))
    assert formatted_df.select("loss_mask").first()[0] == [(46, 21_000_046)]


def test_only_control_strings_are_escaped(spark):
    row = format_chats(
        create_records_df(
            spark, [messages([("assistant", r"a\b <b> </turn> <\turn>")])]
        )
    ).first()
    assert (
        row.formatted
        == "<turn>assistant<text>" + r"a\b <b> <\/turn> <\\turn>" + "</turn>\n"
    )
    assert list(map(tuple, row.loss_mask)) == [(21, 46)]


def test_collect_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "x", "x"),
    ]
    turns_df = create_small_df(
        spark, [*rows, rows[1]], "conv_id bigint, turn int, role string, text string"
    )
    [(conv_id, turns)] = collect_turns(
        turns_df.withColumn("turns", F.lit(0)).repartition(3)
    ).collect()
    assert (conv_id, turns[0].role, [turn.text for turn in turns]) == (
        1,
        "",
        ["", "a", "b", "b", "z"],
    )


def test_formatting_preserves_duplicates_and_extra_columns_without_udf_or_shuffle(
    spark,
):
    records_df = spark.range(2).withColumns(
        {"record": F.lit(messages(EXCHANGE)), "result": F.lit(1), "turns": F.lit(2)}
    )
    formatted_df = format_chats(records_df)
    assert [(row.result, len(row.turns)) for row in formatted_df.collect()] == [
        (1, 2)
    ] * 2
    assert not any(
        node in get_physical_plan(formatted_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert format_chats(records_df.limit(0)).isEmpty()
