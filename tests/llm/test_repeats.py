"""Tests for line, paragraph and passage deduplication on synthetic texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from merchflow.llm.repeats import RepeatConfig, remove_repeats
from tests.comparing import sort_rows
from tests.llm.corpus import create_documents_df, generate_text

EVERY_LINE = RepeatConfig(min_words=1, passage_words=None)


def get_deduplicated_texts(df, **options) -> list[tuple]:
    """Return sorted (doc_id, kept_text) pairs, asserting that `removed_spans` covers exactly the removed text."""
    rows = remove_repeats(df, **options).collect()
    for row in filter(lambda row: row.text is not None, rows):
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(row.text),
        ]
        assert (
            "".join(
                row.text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            == row.kept_text
        )
    return sort_rows((row.doc_id, row.kept_text) for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_line_deduplication_matches_sequential_scan(spark):
    rng = random.Random(2)
    lines = [*(generate_text(seed, 2) for seed in range(150)), "", "***"]
    formatters = [str, str.upper, "  {}!".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=5))
        for _ in range(120)
    ]
    seen, expected = set(), []
    for text in texts:
        kept_text = ""
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            kept_text += "" if words and words in seen else line
            seen.add(words)
        expected.append(kept_text)
    assert get_deduplicated_texts(
        create_documents_df(spark, enumerate(texts)), units=EVERY_LINE
    ) == list(enumerate(expected))


def test_keeps_only_first_occurrence_of_embedded_passage(spark):
    passages = [generate_text(seed, 50, "south") for seed in range(40)]
    texts = [
        f"{generate_text(100 + doc_id, doc_id)} {passages[doc_id % 40]} {generate_text(200 + doc_id, 30)}"
        for doc_id in range(80)
    ]
    actual = get_deduplicated_texts(create_documents_df(spark, enumerate(texts)))
    assert actual[:40] == list(enumerate(texts[:40]))
    for doc_id, text in actual[40:]:
        assert text.startswith(generate_text(100 + doc_id, doc_id)) and text.endswith(
            generate_text(200 + doc_id, 30)
        )
        assert len(text.split()) <= doc_id + 30 + RepeatConfig().edge_words


@pytest.mark.usefixtures("as_if_large")
def test_removes_duplicate_passage_at_exact_boundaries(spark):
    passages = [generate_text(seed, 50 + 3 * seed, "south") for seed in range(20)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 15, 'east')} {text} {generate_text(doc_id, 15, 'east')}",
        )
        for doc_id, text in enumerate(passages)
    ]
    expected = list(rows)
    for doc_id, passage in enumerate(passages, 20):
        prefix = generate_text(doc_id, 15)
        line_break = "\n" * (doc_id % 2)
        suffix = generate_text(100 + doc_id, 15)
        rows.append((doc_id, f"{prefix} {passage}. {line_break}{suffix}"))
        expected.append((doc_id, f"{prefix} {line_break}{suffix}"))
    assert get_deduplicated_texts(create_documents_df(spark, rows)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_removes_entire_passage_when_first_occurrence_is_partial(spark):
    words = generate_text(1, 70).split()
    passage = " ".join(words)
    partial_passage = " ".join(words[1:-1])
    rows = [(1, partial_passage), (2, passage), (None, f"before {passage} after")]
    assert get_deduplicated_texts(create_documents_df(spark, rows)) == [
        (1, partial_passage),
        (2, f"{words[0]} {words[-1]}"),
        (None, "before after"),
    ]


def test_keeps_short_duplicate_lines_and_passages(spark):
    texts = [
        f"Chapter one\n{generate_text(doc_id, 60)} {generate_text(9, 30)} {generate_text(doc_id + 2, 60)}"
        for doc_id in range(2)
    ]
    assert get_deduplicated_texts(create_documents_df(spark, enumerate(texts))) == list(
        enumerate(texts)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicates_lines_at_length_dependent_frequency_threshold(spark, partitions):
    min_copies_by_length = {1: 9, 2: 5, 3: 4, 4: 3, 7: 3, 8: 2, 19: 2}
    rows = []
    expected = []
    for num_words, min_copies in min_copies_by_length.items():
        common_line = f"{generate_text(num_words, num_words, 'south')}\n"
        rare_line = f"{generate_text(num_words, num_words, 'east')}\n"
        for copy_index in range(min_copies):
            doc_id = len(rows)
            suffix = (rare_line if copy_index else "") + generate_text(doc_id, 10)
            rows.append((doc_id, common_line + suffix))
            expected.append((doc_id, suffix if copy_index else common_line + suffix))
    assert get_deduplicated_texts(
        create_documents_df(spark, rows * 2).repartition(partitions)
    ) == sort_rows(expected * 2)


def test_counts_short_line_duplicates_within_document(spark):
    assert get_deduplicated_texts(
        create_documents_df(spark, [(1, "Read more\n" * 6)])
    ) == [(1, "Read more\n")]


def test_deduplicates_whole_paragraphs_in_rank_order(spark):
    df = create_documents_df(
        spark, [(1, "a\nb\n\nc", None), (2, "x\n \nA b", 5), (3, "c\nd", 1)], "rank int"
    )
    config = RepeatConfig("paragraph", min_words=1, passage_words=None)
    assert get_deduplicated_texts(df, rank=F.col("rank"), units=config) == [
        (1, "\nc"),
        (2, "x\n \nA b"),
        (3, "c\nd"),
    ]


def test_removes_duplicates_within_very_long_document(spark):
    prefix = generate_text(1, 150_000)
    [(_, text)] = get_deduplicated_texts(
        create_documents_df(spark, [(1, f"{prefix} {prefix} {'ha ' * 50_000}")])
    )
    assert text.startswith(prefix) and len(text) < len(prefix) + 1_000


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a\nz"),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, None),
        (3, ""),
        (4, "b"),
        (4, "c"),
    ]
    colliding_columns = dict.fromkeys(
        ["key", "version", "spans", "result", "kept_text"], F.lit(7)
    )
    df = create_documents_df(spark, rows).withColumns(colliding_columns)
    expected = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, None),
        (3, ""),
        (4, ""),
        (4, "c"),
        (None, "z"),
    ]
    assert (
        get_deduplicated_texts(df, units=EVERY_LINE)
        == get_deduplicated_texts(df.coalesce(1), units=EVERY_LINE)
        == expected
    )
    assert remove_repeats(df).columns == [*df.columns, "removed_spans"]
    assert get_deduplicated_texts(create_documents_df(spark, [])) == []
