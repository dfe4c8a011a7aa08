"""Tests for benchmark decontamination on synthetic data, checked against a brute-force n-gram search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from merchflow.llm import decontamination
from merchflow.llm.decontamination import drop_contaminated, find_contamination
from merchflow.llm.words import WHITESPACE, Texts
from merchflow.session import create_small_df
from tests.comparing import sort_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    get_physical_plan,
    generate_text,
)


def items(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_reference_overlap(
    text: str | None, benchmark: list[tuple], window: int
) -> tuple[int, int, list[int]]:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (key, tokenize(item_text))
        for key, item_text in benchmark
        if tokenize(item_text)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [10_000, 70], ids=["whole", "in_parts"])
def test_finds_all_ngram_matches(spark, broadcast_bytes):
    rng = random.Random(6)

    def generate_random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    benchmark = [
        *(
            (item_id, generate_random_text(num_words))
            for item_id, num_words in enumerate([2, 3, 4, 5, 9, 20])
        ),
        (7, None),
        (8, "?!"),
    ]
    benchmark += [
        (None, "z"),
        benchmark[0],
        (0, generate_random_text(6)),
        (9, benchmark[3][1]),
    ]
    rows = [
        *enumerate(
            [
                None,
                "",
                "z",
                "zz",
                *(generate_random_text(rng.randrange(25)) for _ in range(300)),
            ]
        ),
        (None, benchmark[5][1]),
    ]
    rows += rows[-9:]
    input_dfs = create_documents_df(spark, rows), items(spark, benchmark)
    result_df = find_contamination(
        *input_dfs, window=4, broadcast_bytes=broadcast_bytes
    )
    expected = [
        (doc_id, *find_reference_overlap(text, benchmark, 4)) for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(decontamination, "extend_hash", lambda acc, item: acc + item)
    benchmark_index = decontamination._BenchmarkIndex(
        pa.table({"item": [1], "text": ["a b"]}), window=2
    )
    is_hit, _ = benchmark_index.find(
        Texts.of(pa.array(["b a", "a b"])).words(WHITESPACE)
    )
    assert np.flatnonzero(is_hit).tolist() == [2, 3]


def test_removes_contamination_at_end_of_long_text_without_shuffle(spark):
    prefix = generate_text(1, 200_000)
    item_text = generate_text(2, 14, "south")
    docs_df = create_small_df(
        spark,
        [(f"{prefix} ({item_text.replace(' ', ', ')}) end",), (None,)],
        "text string",
    )
    result_df = find_contamination(docs_df, items(spark, [(1, item_text)]))
    contaminated_row, null_row = result_df.collect()
    assert (
        contaminated_row.n_hit,
        contaminated_row.clean_text,
        null_row.clean_text,
    ) == (14, f"{prefix} () end", None)
    assert list(map(tuple, contaminated_row.hit_spans)) == [
        (len(prefix) + 2, len(contaminated_row.text) - 5)
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    docs_df = create_documents_df(
        spark, [(1, "the answer is 42"), (2, "fine"), (3, None)]
    )
    docs_df = docs_df.withColumns({"n_hit": F.lit(5), "row": F.lit(6)})
    assert sort_rows(drop_contaminated(docs_df, items(spark, [(1, "Answer: is")]))) == [
        (2, "fine", 5, 6),
        (3, None, 5, 6),
    ]
    assert drop_contaminated(docs_df, items(spark, [])).count() == 3
    assert drop_contaminated(docs_df.limit(0), items(spark, [(1, "a")])).isEmpty()
