"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from merchflow.jobs import JOBS
from merchflow.operators.joins import lookup_join, nullable_lookup_join
from merchflow.operators.ordered import sort_for_write, top_n
from merchflow.plans.catalogue.cleaning import clean, clean_listing
from merchflow.plans.catalogue.products import merge, read_products
from merchflow.plans.history.months import read_monthly_products
from merchflow.plans.reports.leaders import top_revenue_products
from merchflow.plans.reports.revenue import total_revenue
from merchflow.session import tune_shuffle_partitions
from merchflow.sources.tables import ARCHIVE_NAMES, Extracts
from tests.made_up import EdgeCaseGenerator, to_arrow_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_total_revenue_prunes_columns_and_pushes_down_filters(
    spark, sample_sources, plan_of
):
    plan = plan_of(total_revenue(spark, sample_sources), "formatted")
    [posts_schema] = [
        schema
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        if "sku" in schema
    ]
    assert re.findall(r"(\w+):", posts_schema) == [
        "row_no",
        "sku",
        "total_sales",
        "post_modified",
        "post_type",
    ]
    assert "PushedFilters: [IsNotNull(sku)]" in plan


def test_clean_listing_partially_deduplicates_before_shuffle(
    spark, sample_sources, plan_of
):
    _, before_shuffle = plan_of(clean_listing(spark, sample_sources)).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_master_bridge_join_reuses_partitioning_from_cleaning(
    spark, sample_sources, plan_of
):
    assert (
        plan_of(total_revenue(spark, sample_sources)).count(
            "Exchange hashpartitioning(product_id"
        )
        == 2
    )


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.usefixtures("small_skew_limits")
def test_chained_lookups_on_hot_key_both_use_skew_join(spark, plan_of):
    range_df = spark.range(90_000, numPartitions=4)
    skewed_df = range_df.selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = range_df.selectExpr("id % 90000 AS key").distinct()
    count_df = lookup_join(
        lookup_join(skewed_df, lookup_df, ["key"]), lookup_df, ["key"]
    ).selectExpr("count(DISTINCT payload)")
    assert count_df.collect()[0][0] == 90_000
    assert plan_of(count_df).count("Join(skew=true)") == 2


@pytest.mark.usefixtures("small_skew_limits")
def test_merge_uses_skew_join_for_hot_web_id(spark, plan_of):
    master_df = spark.range(90_000, numPartitions=4).selectExpr(
        "id AS row_no", "id AS product_id"
    )
    bridge_df = master_df.selectExpr(
        "*", "string(if(product_id % 3 = 0, 0, product_id)) AS id_web"
    )
    posts_df = master_df.selectExpr(
        "row_no",
        "string(product_id) AS sku",
        "'product' AS post_type",
        "1 AS post_modified",
    )
    count_df = merge(clean(Extracts(master_df, bridge_df, posts_df))).selectExpr(
        "count(DISTINCT product_id)"
    )
    assert count_df.collect()[0][0] == 90_000
    assert "Join(skew=true)" in plan_of(count_df)


def test_reading_one_month_prunes_archive_partitions(spark, tmp_path, plan_of):
    tables = EdgeCaseGenerator(seed=1).tables()
    month = EdgeCaseGenerator.MONTHS[2]
    for name in ARCHIVE_NAMES:
        pq.write_to_dataset(
            to_arrow_table(name, tables[name]),
            tmp_path / f"{name}.parquet",
            ["extract_date"],
        )
    products_df = read_monthly_products(spark, str(tmp_path), [month])
    assert (
        len(
            re.findall(
                rf"PartitionFilters: .*= {month}", plan_of(products_df, "formatted")
            )
        )
        == 3
    )
    assert [
        row[0] for row in products_df.select("extract_date").distinct().collect()
    ] == [month]


def test_top_n_avoids_global_sort_and_pushes_down_title_lookup(
    spark, sample_sources, plan_of
):
    ranking_plan = plan_of(top_n(read_products(spark, sample_sources), ["revenue"], 10))
    assert (
        "TakeOrderedAndProject" in ranking_plan
        and "rangepartitioning" not in ranking_plan
    )
    titles_plan = plan_of(top_revenue_products(spark, sample_sources), "formatted")
    assert (
        re.search(r"PushedFilters: .*In\(row_no", titles_plan)
        and "partitioning" not in titles_plan
    )


@pytest.mark.parametrize(
    ("name", "scans", "joins"),
    [
        ("monthly_close", 2, 0),
        ("clean_sources", 3, 0),
        ("shared_web_ids", 3, 2),
        ("near_miss_links", 4, 3),
    ],
)
def test_result_plan_has_expected_scan_and_join_counts(
    spark, sample_sources, plan_of, name, scans, joins
):
    plan = plan_of(JOBS[name](spark, sample_sources))
    assert (plan.count("FileScan"), plan.count("Join ")) == (scans, joins)


def test_null_keys_bypass_nullable_lookup_join(spark, plan_of):
    df = spark.range(4).selectExpr("id", "nullif(id % 2, 0) AS key")
    joined_df = nullable_lookup_join(
        df, spark.range(2).selectExpr("id AS key", "'odd' AS name"), ["key"]
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (0, None, None),
        (1, 1, "odd"),
        (2, None, None),
        (3, 1, "odd"),
    ]
    assert "Union" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "merge_products",
        "dropped_rows_audit",
        "duplicate_title_listings",
        "shared_web_ids",
        "near_miss_links",
        "bridge_relinks",
        "monthly_sales_revenue",
        "revenue_concentration",
        "zscore_by_listing_year",
    ],
)
def test_product_level_jobs_avoid_single_partition_cross_joins_and_python_udfs(
    spark, odd_sources, plan_of, name
):
    plan = plan_of(JOBS[name](spark, odd_sources))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


def test_revenue_concentration_uses_one_task_per_range_partition(
    spark, sample_sources, plan_of
):
    plan = plan_of(JOBS["revenue_concentration"](spark, sample_sources))
    assert re.findall(r" Exchange (\w+)", plan) == ["shufflepartitionidpassthrough"]


def test_sort_for_write_caps_partitions_to_keep_file_names_sortable(
    spark, configure, plan_of
):
    configure({"spark.sql.shuffle.partitions": "250000"})
    plan = plan_of(sort_for_write(spark.range(9).repartition(2), ["id"]))
    assert re.search(r"rangepartitioning\(.*, 100000\)", plan)


def test_shuffle_partitions_increase_only_for_large_inputs(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    for input_bytes, expected_partitions in [(10**6, "8"), (2**40, "16384")]:
        tune_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get("spark.sql.shuffle.partitions") == expected_partitions
