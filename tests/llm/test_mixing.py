"""Tests for source mixing on synthetic data, checked against a sort and running sum in plain Python."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from merchflow.llm.mixing import (
    expand_epochs,
    mix_sources,
    prose_quality,
    weights_by_name,
    round_robin_weights,
    word_count,
)
from merchflow.session import create_small_df
from tests.comparing import sort_rows
from tests.llm.corpus import create_documents_df, get_physical_plan


def run_mix_sources(spark, rows, weight, **options):
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, source string, size bigint, quality double"
    ).repartition(3)
    return mix_sources(docs_df, weight, F.col("size"), F.col("quality"), **options)


def compute_reference_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        allocations = {
            source: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return allocations | capped
        capped |= newly_capped


@pytest.mark.usefixtures("as_if_large")
def test_fills_target_with_full_epochs_then_lowest_sampling_keys(spark):
    rng = random.Random(4)
    doc_counts = {
        "B": 40,
        "a": 700,
        "b": 800,
        "c": 700,
        "é": 5,
        "\N{WINE GLASS}": 150,
        None: 500,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(1, 90), rng.uniform(0.1, 5))
        for doc_id, source in enumerate(sources)
    ]
    sampling_hash = F.xxhash64(F.lit(0), "doc_id", "size")
    actual = (
        run_mix_sources(spark, rows, round_robin_weights([3, 1, 2]))
        .withColumn("bits", sampling_hash)
        .collect()
    )

    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in doc_counts
    }
    targets = compute_reference_allocation(
        sizes, dict(zip(doc_counts, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )
    assert {int(targets[source] // sizes[source]) for source in doc_counts} == {0, 1, 2}
    for source, target in targets.items():
        epochs, remaining = divmod(round(target), sizes[source])
        source_rows = [row for row in actual if row.source == source]
        for row in sorted(
            source_rows,
            key=lambda row: -math.log(row.bits % 2**64 / 2**64) / row.quality,
        ):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies == epochs + (2 * remaining >= row.size)
            remaining -= row.size


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [(doc_id, "a", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(20_000)]
    sample_df = run_mix_sources(spark, rows, F.lit(1), budget_share=0.05).where(
        "copies = 1"
    )
    counts_by_quality = Counter(row.quality for row in sample_df.collect())
    assert (
        counts_by_quality.total() == 1_000
        and 3.2 < counts_by_quality[4.0] / counts_by_quality[1.0] < 4.8
    )


def test_handles_duplicates_missing_values_and_empty_or_unweighted_sources(spark):
    rows = [
        (1, "a", 10, 1.0),
        (1, "a", 10, 1.0),
        (2, "a", 10, None),
        (3, "a", 10, math.nan),
        (None, "a", None, 1.0),
    ]
    rows += [(4, "blank", 0, 1.0), (5, "unwanted", 40, 1.0)]
    result_df = run_mix_sources(
        spark, rows, weights_by_name({"a": 1, "blank": 9}), budget_share=0.75
    )
    expected = [
        (1, 60, 2),
        (1, 60, 2),
        (2, 60, 1),
        (3, 60, 1),
        (4, 0, 0),
        (5, 0, 0),
        (None, 60, 0),
    ]
    assert sort_rows(result_df.select("doc_id", "target", "copies")) == expected
    assert sort_rows(expand_epochs(result_df).select("doc_id", "epoch")) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert run_mix_sources(spark, [], F.lit(1)).isEmpty()


def test_measures_full_text_without_udf_and_handles_column_name_collisions(spark):
    texts = [None, "", "a\xa0b\vc", "long " * 300_000, "$$$ win!!"]
    colliding_columns = dict.fromkeys(
        ["quota", "own_size", "other_source", "draw", "target"], F.lit(7)
    )
    docs_df = create_documents_df(
        spark,
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
        "source string",
    ).withColumns(colliding_columns)
    result_df = mix_sources(
        docs_df, F.lit(1), word_count("text"), prose_quality("text"), budget_share=1
    )
    assert sort_rows(result_df.select("size", "copies", "quota")) == [(0, 0, 7)] * 2 + [
        (2, 1, 7)
    ] * 2 + [(300_000, 1, 7)]
    assert result_df.columns == [*docs_df.columns, "size", "source_size", "copies"]
    assert "Python" not in get_physical_plan(result_df)
    assert sort_rows(docs_df.where(prose_quality("text") < 1).select("doc_id")) == [
        (4,)
    ]
