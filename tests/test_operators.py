"""Tests for the generic operators, checked against plain Python results."""

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchflow.errors import CheckFailedError
from merchflow.operators.checks import Checks, StageValidator
from merchflow.operators.components import connected_components
from merchflow.operators.dedup import keep_first
from merchflow.operators.joins import lookup_join
from merchflow.operators.ordered import (
    exact_quantiles,
    with_previous_value,
    with_running_sums,
)
from merchflow.operators.periods import (
    build_calendar,
    align_consecutive_snapshots,
    build_validity_periods,
)
from merchflow.operators.profile import profile_key_uniqueness
from merchflow.operators.scoring import Spread, clip_outliers, exceeds_threshold
from merchflow.operators.spans import TimeSpan
from merchflow.session import create_small_df
from tests.comparing import assert_same_rows, sort_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 15) for month in range(1, 5))


def create_values_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "value double")


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_preserves_whole_rows_regardless_of_partitioning(spark, partitions):
    df = create_small_df(
        spark,
        [(1, 9, "late"), (1, 2, None), (2, 5, "only")],
        "key int, place int, text string",
    )
    deduplicated_df = keep_first(df.repartition(partitions), ["key"], ["place"])
    assert sort_rows(deduplicated_df) == [(1, 2, None), (2, 5, "only")]
    assert_same_rows(keep_first(deduplicated_df, ["key"], ["place"]), deduplicated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    df = create_small_df(
        spark, [("a", 1), ("a", 2), ("A", 3), (None, 4)], "key string, id int"
    )
    lookup_df = create_small_df(
        spark,
        [("a", "found"), ("b", "unused"), (None, "never")],
        "key string, text string",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            create_small_df(spark, [(1,)], "key int"),
            create_small_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


def test_running_sums_accumulate_across_range_partitions(spark):
    amounts = [random.Random(seed).randrange(-9, 50) for seed in range(300)]
    df = create_small_df(
        spark, enumerate(amounts), "place int, amount int"
    ).repartition(3)
    running_sums_df, totals = with_running_sums(
        df, ["place"], {"rank": F.lit(1), "so_far": F.col("amount")}
    )
    assert_same_rows(
        running_sums_df, zip(range(300), amounts, range(1, 301), accumulate(amounts))
    )
    assert totals == {"rank": 300, "so_far": sum(amounts)}


@pytest.mark.parametrize("filled_share", [0.0, 0.01, 0.7])
def test_previous_value_propagates_per_key_across_range_partitions(spark, filled_share):
    rng = random.Random(5)
    rows = [
        (rng.choice("abbbbbbc"), time, time if rng.random() < filled_share else None)
        for time in range(400)
    ]
    expected, latest_by_key = [], {}
    for key, time, value in rows:
        expected.append((key, time, value, latest_by_key.get(key)))
        if value is not None:
            latest_by_key[key] = value
    df = create_small_df(spark, rows, "key string, time int, value int")
    assert_same_rows(
        with_previous_value(df, "key", ["time"], "value", "before"), expected
    )


@pytest.mark.parametrize(
    "values", [[4.0], [1.0, 2.5], [9.9] * 40 + [i / 4 for i in range(-7, 95)]]
)
def test_exact_quantiles_interpolate(spark, values):
    probabilities = [0.0, 0.25, 0.75, 1.0]
    actual = exact_quantiles(
        create_values_df(spark, [*values, None]), "value", probabilities
    )
    assert list(map(float, actual)) == pytest.approx(np.quantile(values, probabilities))


def test_exact_quantiles_returns_none_for_all_null_column(spark):
    assert exact_quantiles(create_values_df(spark, [None]), "value", [0.5]) is None


@pytest.mark.parametrize(
    ("values", "wanted"),
    [
        ([1.0, 3.0, None], [(-1.0, False), (1.0, False), (None, False)]),
        ([0.1] * 4 + [0.7], [(-0.5, False)] * 4 + [(2.0, False)]),
        ([0.0] * 9 + [10.0], [(-1 / 3, False)] * 9 + [(3.0, True)]),
        ([19.9] * 7, [(None, False)] * 7),
        ([None], [(None, False)]),
    ],
    ids=[
        "missing value",
        "exactly on the threshold",
        "above it",
        "all equal",
        "no values",
    ],
)
def test_zscores_use_population_stddev_and_strict_threshold(spark, values, wanted):
    df = create_values_df(spark, values).repartition(3)
    zscore = Spread.of(df, "value").score(F.col("value"), 2.0)
    assert_same_rows(df.select(zscore, exceeds_threshold(zscore, 2.0)), wanted)


def test_histogram_stddev_is_numerically_stable_for_large_values(spark):
    histogram_df = create_small_df(
        spark, [(1e9 + 1, 3), (1e9 + 2, 1)], "value double, weight bigint"
    )
    assert Spread.of_histogram(histogram_df, "value", "weight").std == pytest.approx(
        statistics.pstdev([1, 1, 1, 2])
    )


def test_clip_outliers_iterates_until_convergence(spark):
    inliers = [float(value) for value in range(10, 40)]
    inlier_stats, ranges = clip_outliers(
        create_values_df(spark, [*inliers, 1e9, -1e5, 500.0, None]), "value", 3.0
    )
    assert len(ranges) == 3
    assert (inlier_stats.count, inlier_stats.mean, inlier_stats.std) == pytest.approx(
        (30, statistics.mean(inliers), statistics.pstdev(inliers))
    )


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(100), 100)
    star = list(range(200, 300))
    pair = [-(2**63), 2**63 - 1]
    edges = [*pairwise(chain), *((250, leaf) for leaf in star), pair, pair]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        pair,
        sorted(chain),
        star,
    ]


@pytest.fixture
def snapshots(spark):
    rows = [
        (1, JANUARY, 5.0),
        (1, FEBRUARY, 5.0),
        (1, APRIL, 5.0),
        (2, MARCH, None),
        (2, APRIL, None),
    ]
    return create_small_df(spark, rows, "key int, month date, price double")


def test_validity_period_ends_when_key_is_missing_from_snapshot(snapshots):
    assert_same_rows(
        build_validity_periods(
            snapshots, "key", "month", "price", build_calendar(snapshots, "month")
        ),
        [
            (1, JANUARY, MARCH, 1, 5.0),
            (1, APRIL, None, 2, 5.0),
            (2, MARCH, None, 1, None),
        ],
    )


def test_aligned_snapshots_include_added_and_removed_keys(snapshots):
    aligned_df = align_consecutive_snapshots(
        snapshots, "key", "month", ["price"], build_calendar(snapshots, "month")
    )
    assert_same_rows(
        aligned_df.select(
            "key", "previous_date", "month", F.isnotnull("old"), F.isnotnull("new")
        ),
        [
            (1, JANUARY, FEBRUARY, True, True),
            (1, FEBRUARY, MARCH, True, False),
            (1, MARCH, APRIL, False, True),
            (2, FEBRUARY, MARCH, False, True),
            (2, MARCH, APRIL, True, True),
        ],
    )


def test_null_and_duplicate_keys_are_counted_separately(spark):
    df = create_small_df(
        spark,
        [(1, 1, 1), (2, 1, 2), (3, 2, None)],
        "sound int, repeated int, gappy int",
    )
    assert_same_rows(
        profile_key_uniqueness(df, df.columns),
        [
            ("sound", 3, 0, 3, 0, True),
            ("repeated", 3, 0, 2, 1, False),
            ("gappy", 3, 1, 2, 0, False),
        ],
    )


def test_time_span_split_has_no_gaps_or_overlaps():
    start = datetime(2026, 7, 15)
    microsecond = timedelta(microseconds=1)
    spans = TimeSpan(start, start + 10 * microsecond).split(3)
    assert (len(spans), spans[0].first, spans[-1].last) == (
        3,
        start,
        start + 10 * microsecond,
    )
    assert all(
        earlier.last + microsecond == later.first for earlier, later in pairwise(spans)
    )
    assert TimeSpan(start, start).split(3) == [TimeSpan(start, start)]
    assert TimeSpan(datetime.min, datetime.max).split(2)[-1].last == datetime.max
    assert TimeSpan(None, None).split(3) == []


def test_stage_validator_reports_all_failures_in_one_error():
    validator = StageValidator(
        "merge", Checks({"rows": 3, "total": 10.1, "absent": 1}, structural=False)
    )
    validator.compare("row_check", "rows", 4)
    validator.compare("total_check", "total", 10.099999)
    validator.compare("null_check", "absent", None)
    validator.compare("unexpected_figure", "other", 7)
    validator.structural("switched_off", False, 0, 1)
    with pytest.raises(
        CheckFailedError, match="row_check: expected 3, found 4"
    ) as exc_info:
        validator.enforce()
    assert [failure.check for failure in exc_info.value.failures] == [
        "row_check",
        "null_check",
    ]
