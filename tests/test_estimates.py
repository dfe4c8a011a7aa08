"""Tests validating sketches and models against exact counts, exhaustive search and held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from merchflow.plans.models.forecast import forecast_sku_sales
from merchflow.plans.models.price_estimate import (
    estimate_price_from_listing,
    estimate_prices,
)
from merchflow.plans.models.segments import price_tiers, with_price_tier
from merchflow.plans.quality.monitoring import (
    approx_heavy_skus,
    approx_key_profile,
    approx_price_quantiles,
)
from merchflow.session import create_small_df
from merchflow.statements import with_shared_tables
from tests.comparing import assert_same_rows, sort_rows, run_sql
from tests.made_up import EdgeCaseGenerator, make_catalogue_extracts, write_sources


@pytest.fixture(params=["large", "odd", "empty"])
def sources(request, data_dir) -> str:
    return (
        str(data_dir / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_sources")
    )


def run_reference_query(source_dir: str, query: str) -> list[tuple]:
    return sort_rows(run_sql(source_dir, with_shared_tables(query)))


def test_distinct_key_estimates_are_within_five_percent(spark, sources):
    query = """
        SELECT source_name, extract_date, count(*), count(DISTINCT key), (
            SELECT count(DISTINCT key) FROM archived_keys
            WHERE source_name = month.source_name AND extract_date <= month.extract_date
        )
        FROM archived_keys month GROUP BY source_name, extract_date
    """
    for actual, expected in zip(
        sort_rows(approx_key_profile(spark, sources)),
        run_reference_query(sources, query),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_key_estimate_is_zero_for_null_or_blank_keys(spark, tmp_path):
    posts = [{"extract_date": date(2026, 1, 15), "sku": sku} for sku in (None, " ")]
    profile_df = approx_key_profile(spark, write_sources(tmp_path, web_archive=posts))
    assert sort_rows(profile_df) == [("web_archive", date(2026, 1, 15), 2, 0, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_quantile_rank_error_is_within_tolerance(spark, sources):
    query = "SELECT extract_date, list(price) FROM monthly_master WHERE price IS NOT NULL GROUP BY extract_date"
    prices_by_month = {
        month: np.array(prices) for month, prices in run_reference_query(sources, query)
    }
    actual = sort_rows(approx_price_quantiles(spark, sources))
    assert len(actual) == 6 * len(prices_by_month)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for month, quantile, count, price in actual:
        prices = prices_by_month[month]
        assert count == len(prices) and price in prices
        assert (prices < price).sum() <= (quantile + 0.001) * count + 1
        assert (prices <= price).sum() >= (quantile - 0.001) * count - 1


def assert_heavy_skus_are_found(spark, source_dir: str) -> None:
    counts = Counter(
        dict(
            run_reference_query(
                source_dir,
                "SELECT sku, count(*) FROM web_rows WHERE sku IS NOT NULL GROUP BY sku",
            )
        )
    )
    total_rows = counts.total()
    heavy_hitters = sort_rows(approx_heavy_skus(spark, source_dir))
    assert len({sku for sku, *_ in heavy_hitters}) == len(heavy_hitters)
    assert {sku for sku, count in counts.items() if count > total_rows / 1_000} <= {
        sku for sku, *_ in heavy_hitters
    }
    for sku, estimate, keyed_rows in heavy_hitters:
        assert keyed_rows == total_rows and counts[sku] >= total_rows / 2_000
        assert estimate >= 1 and abs(estimate - counts[sku]) <= math.ceil(
            total_rows / 2_000
        )


def test_finds_heavy_hitters_with_bounded_count_error(spark, sources):
    assert_heavy_skus_are_found(spark, sources)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    skus = [
        *map(str, range(150_000)),
        *["hot"] * 75_000,
        *["just above"] * 227,
        *["too rare"] * 110,
    ]
    random.Random(1).shuffle(skus)
    assert_heavy_skus_are_found(
        spark, write_sources(tmp_path, raw_web=({"sku": sku} for sku in skus))
    )


def compute_tier_sse(tiers: list[list[float]]) -> float:
    return sum(np.var(np.log(prices)) * len(prices) for prices in tiers)


def get_validated_tiers(rows: list[tuple]) -> list[list[float]]:
    """Return the prices in each tier, asserting that tiers are ordered, non-empty and centred on their geometric mean."""
    prices_by_tier = defaultdict(list)
    for _, price, tier, centre in rows:
        prices_by_tier[tier, centre].append(price)
    assert [tier for tier, _ in sorted(prices_by_tier)] == list(
        range(1, min(4, len({row[1] for row in rows})) + 1)
    )
    assert all(
        centre == pytest.approx(np.exp(np.mean(np.log(prices))))
        for (_, centre), prices in prices_by_tier.items()
    )
    tiers = [prices_by_tier[key] for key in sorted(prices_by_tier)]
    assert all(max(lower) < min(higher) for lower, higher in zip(tiers, tiers[1:]))
    return tiers


def test_assigns_tier_to_every_product_with_positive_price(spark, sources):
    rows = sort_rows(price_tiers(spark, sources))
    assert [row[:2] for row in rows] == run_reference_query(
        sources, "SELECT product_id, price FROM merged WHERE price > 0"
    )
    get_validated_tiers(rows)


@pytest.mark.parametrize(
    "prices",
    [
        [7.5] * 3,
        [1.0, 1.0, 2.0, 900.0],
        [round(random.Random(seed).lognormvariate(3, 1), 2) for seed in range(22)]
        + [9.9] * 11,
        [0.01, 1e9, *(20 + cent / 100 for cent in (0, 1, 2, 3, 9, 10, 11))],
    ],
    ids=[
        "one price",
        "three prices",
        "long tail with a hot price",
        "close prices between extremes",
    ],
)
def test_tier_sse_is_within_five_percent_of_optimum(spark, prices):
    products_df = create_small_df(
        spark, enumerate([*prices, None, 0.0, -3.0]), "product_id bigint, price double"
    )
    tiers = get_validated_tiers(sort_rows(with_price_tier(products_df)))
    sorted_prices = np.sort(prices)
    candidate_splits = np.flatnonzero(np.diff(sorted_prices)) + 1
    min_sse = min(
        compute_tier_sse(np.split(sorted_prices, splits))
        for splits in combinations(candidate_splits, len(tiers) - 1)
    )
    assert compute_tier_sse(tiers) <= 1.05 * min_sse + 1e-20


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_listing_text_predicts_held_out_prices(spark, data_dir, scale):
    estimates_pdf = (
        estimate_price_from_listing(spark, str(data_dir / scale))
        .where("price > 0")
        .toPandas()
    )
    held_out_pdf = estimates_pdf[~estimates_pdf.is_training]
    training_mean = np.log(estimates_pdf[estimates_pdf.is_training].price).mean()
    log_rmse = np.sqrt(
        np.mean(np.log(held_out_pdf.estimated_price / held_out_pdf.price) ** 2)
    )
    assert log_rmse <= 0.6 * np.sqrt(
        np.mean((np.log(held_out_pdf.price) - training_mean) ** 2)
    )


def test_estimates_every_product_without_leaking_held_out_prices(
    spark, odd_sources, tmp_path
):
    estimates_df = estimate_price_from_listing(spark, odd_sources)
    query = "SELECT product_id, price, coalesce(price > 0 AND product_id % 5 <> 0, false) FROM merged"
    assert_same_rows(
        estimates_df.drop("estimated_price"), run_reference_query(odd_sources, query)
    )
    assert all(0 < row.estimated_price < math.inf for row in estimates_df.collect())

    tables = EdgeCaseGenerator(seed=1).tables()
    for row in tables["raw_erp"]:
        if row["product_id"] is not None and row["product_id"] % 5 == 0:
            row["price"] = 1e6
    perturbed_df = estimate_price_from_listing(spark, write_sources(tmp_path, **tables))
    assert_same_rows(perturbed_df.drop("price"), estimates_df.drop("price"))


@pytest.mark.parametrize(
    ("prices", "wanted"),
    [([], []), ([None, -1.0], [None, None]), ([2.0, 8.0], [4.0, 4.0])],
)
def test_estimates_handle_missing_prices_or_text(spark, tmp_path, prices, wanted):
    estimates_df = estimate_price_from_listing(
        spark, write_sources(tmp_path, **make_catalogue_extracts(prices))
    )
    assert_same_rows(
        estimates_df.select("estimated_price"), [(price,) for price in wanted]
    )


def test_identical_listing_text_predicts_geometric_mean_price(spark, tmp_path):
    tables = make_catalogue_extracts([2.0, 8.0, None])
    tables["raw_web"] = [
        {**post, "post_title": "vin rouge"} for post in tables["raw_web"]
    ]
    estimates_df = estimate_price_from_listing(spark, write_sources(tmp_path, **tables))
    assert [row.estimated_price for row in estimates_df.collect()] == pytest.approx(
        [4.0] * 3
    )


def test_rare_word_in_large_vocabulary_affects_estimate(spark):
    training_examples = [
        (f"cuvée{index % 3_000} clos{index % 2_999}", 10.0) for index in range(12_000)
    ]
    training_examples += [("cuvée1 rarissime", 200.0)] * 3
    rows = [
        *((*example, True) for example in training_examples),
        ("cuvée2", None, False),
        ("cuvée2 rarissime", None, False),
    ]
    estimates_df = estimate_prices(
        create_small_df(spark, rows, "text string, price double, is_training boolean")
    )
    baseline_price, rare_word_price = sorted(
        row.estimated_price for row in estimates_df.where("NOT is_training").collect()
    )
    assert baseline_price == pytest.approx(10, rel=0.05) and rare_word_price > 30


@pytest.mark.parametrize("backtest", [False, True])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baseline(spark, data_dir, scale, backtest):
    forecast_pdf = (
        forecast_sku_sales(spark, str(data_dir / scale), backtest)
        .where("actual_units >= 0")
        .toPandas()
    )
    mae = {
        column: (forecast_pdf[column] - forecast_pdf.actual_units).abs().mean()
        for column in ("forecast_units", "baseline_units")
    }
    assert mae["forecast_units"] <= 0.9 * mae["baseline_units"]


def test_forecast_ignores_counter_dips_and_predicts_demand_for_new_skus(
    spark, tmp_path
):
    counters = {
        "dipped": [100, 110, 40, 130, 140],
        "uncounted": [None] * 4 + [6],
        "reset": [None, None, 90, 3, 7],
    }
    posts = [
        {"sku": sku, "extract_date": month, "total_sales": total_sales}
        for sku, cumulative_sales in counters.items()
        for month, total_sales in zip(EdgeCaseGenerator.MONTHS, cumulative_sales)
    ]
    posts.append(
        {"sku": "new", "extract_date": EdgeCaseGenerator.MONTHS[-1], "total_sales": 6}
    )
    forecast_df = forecast_sku_sales(
        spark, write_sources(tmp_path, web_archive=posts)
    ).select("sku", "forecast_units")
    assert sort_rows(forecast_df) == [
        ("dipped", 10.0),
        ("new", 6.0),
        ("reset", 0.0),
        ("uncounted", 0.0),
    ]


def test_forecast_baseline_and_actuals_match_reference_query(spark, sources):
    query = """
        WITH ranked AS (
            SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS age FROM web_archive GROUP BY 1
        ), counters AS (SELECT age, sku, total_sales::BIGINT AS counter FROM monthly_listing NATURAL JOIN ranked)
        SELECT sku, greatest(latest.counter - earlier.counter, 0), total_sales - latest.counter
        FROM (FROM counters WHERE age = 1 AND counter IS NOT NULL) latest
        LEFT JOIN (FROM counters WHERE age = 2) earlier USING (sku)
        LEFT JOIN listing USING (sku)
    """
    forecasts = sort_rows(forecast_sku_sales(spark, sources))
    assert [row[:3] for row in forecasts] == run_reference_query(sources, query)
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_current_extract_does_not_leak_into_forecast(spark, odd_sources, tmp_path):
    archive_only_dir = write_sources(
        tmp_path, web_archive=EdgeCaseGenerator(seed=1).tables()["web_archive"]
    )
    archive_only_df, all_sources_df = (
        forecast_sku_sales(spark, source_dir)
        for source_dir in (archive_only_dir, odd_sources)
    )
    assert_same_rows(
        archive_only_df.drop("actual_units"), all_sources_df.drop("actual_units")
    )
