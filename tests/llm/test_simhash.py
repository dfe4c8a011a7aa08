"""Tests comparing SimHash clustering with an all-pairs reference on synthetic texts and fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from merchflow.llm.simhash import (
    RangeJoin,
    drop_near_duplicates,
    find_fingerprint_components,
    cluster_near_duplicates,
)
from merchflow.session import create_small_df
from tests.comparing import sort_rows
from tests.llm.corpus import create_documents_df, generate_text, spaced_words


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = spaced_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: set[int]) -> dict[int, frozenset[int]]:
    clusters = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (left ^ right).bit_count() <= 4 and right not in clusters[left]:
            clusters |= dict.fromkeys(
                clusters[left] | clusters[right], clusters[left] | clusters[right]
            )
    return clusters


@pytest.mark.parametrize("axis_groups", [5, 7, 10])
def test_any_four_differing_axes_are_masked_out_by_some_grid(axis_groups):
    grids = RangeJoin(axis_groups=axis_groups).grids()
    rng = random.Random(3)
    for _ in range(2_000):
        diff_mask = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(not grid & diff_mask for grid in grids)


def test_axis_groups_scale_with_point_count_and_respect_configured_minimum():
    sizes = [0, 10**8, 10**9, 4 * 10**10]
    assert [RangeJoin().fitted_to(num_points).axis_groups for num_points in sizes] == [
        7,
        7,
        8,
        10,
    ]
    assert RangeJoin(axis_groups=9).fitted_to(1_000) == RangeJoin(axis_groups=9)
    assert RangeJoin(segment_bits=8).fitted_to(10**12) == RangeJoin(
        segment_bits=8, axis_groups=8
    )


@pytest.mark.parametrize(
    "join",
    [
        RangeJoin(strip_points=16),
        RangeJoin(segment_bits=8, axis_groups=5),
        RangeJoin(axis_groups=10),
    ],
)
def test_components_stay_connected_across_tiles_and_batches(spark, configure, join):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    base_fingerprints = [*centres * 6, *[centres[2]] * 300]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for base in base_fingerprints
    }
    df = create_small_df(
        spark,
        [(signed(value),) for value in fingerprints] * 2 + [(None,)],
        "fingerprint bigint",
    )
    components_df = (
        find_fingerprint_components(df, join)
        .groupBy("component")
        .agg(F.collect_list("fingerprint"))
    )
    expected = {
        members
        for members in cluster_fingerprints(fingerprints).values()
        if len(members) > 1
    }
    assert sorted(sorted(row[1]) for row in components_df.collect()) == sorted(
        sorted(map(signed, cluster)) for cluster in expected
    )


def test_fingerprints_and_clusters_match_reference_implementation(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        long_text,
        f"{long_text} more",
        None,
        "",
        " \t",
        "A",
        "a",
        "É",
        "é",
        "a\xa0b",
        "a b c",
        "A\vb\r\nc ",
        "a b c d e",
    ]
    rows = [*enumerate(texts, -3), (None, "a"), (2, "A"), (None, "alone")]
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = cluster_fingerprints(set(fingerprints))

    def get_min_doc_id(value: int) -> int | None:
        doc_ids = {
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in clusters[value]
        }
        return min(doc_ids - {None}, default=None)

    result_df = cluster_near_duplicates(
        create_documents_df(spark, rows).withColumn("fingerprint", F.lit("unrelated"))
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, signed(value), get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    )
    assert get_min_doc_id(fingerprints[1]) == -3


def test_keeps_one_complete_row_per_cluster(spark):
    first_text, second_text, third_text = (generate_text(seed, 30) for seed in range(3))
    expected = [
        (1, first_text, "a"),
        (1, second_text, "b"),
        (None, third_text, "c"),
        (8, None, "d"),
    ]
    rows = [
        *expected,
        expected[0],
        expected[2],
        (None, first_text, "e"),
        (5, first_text.replace(" ", "\n"), "f"),
        (9, "", "g"),
    ]
    assert sort_rows(
        drop_near_duplicates(create_documents_df(spark, rows, "handle string"))
    ) == sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
