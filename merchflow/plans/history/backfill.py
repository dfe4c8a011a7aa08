"""Backfill the monthly close for archived months, using each month's extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.money import sum_amounts
from merchflow.operators.joins import lookup_join
from merchflow.operators.stacking import union_with_label, union_all
from merchflow.plans.catalogue.products import read_products
from merchflow.plans.history.months import (
    MONTH_COLUMN,
    read_monthly_products,
    with_monthly_segment,
)
from merchflow.plans.settings import CURRENT_EXTRACT_DATE
from merchflow.session import run_concurrently
from merchflow.sources.tables import ARCHIVE_NAMES, read_archive
from merchflow.storage.partitioned import PartitionedTable
from merchflow.storage.scratch import materialise
from merchflow.storage.workspace import Workspace

HISTORY_COLUMNS = ["product_id", "sku", "price", "total_sales", "revenue"]


def _read_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_monthly_products(spark, source_dir).select(
        MONTH_COLUMN, *HISTORY_COLUMNS
    )


def _collect_months(*tables: DataFrame) -> set[date]:
    return {
        row[MONTH_COLUMN]
        for row in union_all(table.select(MONTH_COLUMN) for table in tables)
        .distinct()
        .collect()
    }


def backfill_monthly_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Recompute total revenue, product counts and segment counts from each archived month's extracts.

    Overwrites the `monthly_kpis` partitions for `months` and returns the full table. Defaults to all months
    present in any archive table. If a month has no merged products, its existing row is deleted.
    """
    products = materialise(
        read_monthly_products(spark, source_dir, months).select(
            MONTH_COLUMN, "price", "revenue"
        )
    )
    kpis = (
        with_monthly_segment(products)
        .groupBy(MONTH_COLUMN)
        .agg(
            sum_amounts(F.col("revenue")).alias("total_revenue"),
            F.count("*").alias("products_count"),
            F.count_if("is_premium").alias("premium_count"),
            F.count_if(~F.col("is_premium")).alias("ordinary_count"),
        )
    )
    history = PartitionedTable(
        Workspace(spark, output_dir), "monthly_kpis", MONTH_COLUMN
    )
    existing_months = set(map(date.fromisoformat, history.stored_values()))
    history.replace_found(kpis)
    if existing_months:
        recomputed_months = (
            _collect_months(*read_archive(spark, source_dir))
            if months is None
            else set(months)
        )
        for month in (existing_months & recomputed_months) - _collect_months(products):
            history.replace(month, kpis.drop(MONTH_COLUMN).limit(0))
    return history.read()


def evaluate_release_checks(source_months: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each month's source availability and merged products, returning its first failed check or 'released'."""
    source_counts = source_months.groupBy(MONTH_COLUMN).agg(
        F.count_distinct("source_name").alias("sources")
    )
    merge_stats = products.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("products_count"),
        (F.count("*") - F.count_distinct("sku")).alias("duplicate_skus"),
        (F.min("price") == F.max("price")).alias("has_one_price"),
    )
    status = (
        F.when(F.col("sources") < len(ARCHIVE_NAMES), "missing_source")
        .when(F.col("duplicate_skus") > 0, "duplicate_sku")
        .when(F.col("products_count") == 0, "empty_merge")
        .when(F.col("has_one_price"), "no_price_spread")
        .otherwise("released")
    )
    last_release = F.max(
        F.when(F.col("status") == "released", F.col(MONTH_COLUMN))
    ).over(Window.orderBy(MONTH_COLUMN))
    return (
        source_counts.join(merge_stats, MONTH_COLUMN, "left")
        .fillna(0, ["products_count", "duplicate_skus"])
        .select(
            MONTH_COLUMN, status.alias("status"), "products_count", "duplicate_skus"
        )
        .withColumn("serving_date", last_release)
    )


def monthly_release_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the blocking checks to every archived month, and publish `released_revenue` for those that pass.

    Returns each month's first failed check or 'released'. `serving_date` is the latest released month as of that
    month, whose results should have been served to users. A failed month does not block later ones.
    """
    workspace = Workspace(spark, output_dir)
    archive = zip(ARCHIVE_NAMES, read_archive(spark, source_dir))
    source_months = union_with_label(
        {name: df.select(MONTH_COLUMN) for name, df in archive}, "source_name"
    )
    products = materialise(_read_monthly_revenue(spark, source_dir))
    check_results = workspace.store(
        "release_verdicts", evaluate_release_checks(source_months, products)
    )
    released_months = F.broadcast(
        check_results.where("status = 'released'").select(MONTH_COLUMN)
    )
    workspace.store(
        "released_revenue",
        products.join(released_months, MONTH_COLUMN, "left_semi"),
        partition_by=[MONTH_COLUMN],
    )
    return check_results


def quarantine_shared_skus(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close every archived month, quarantining all products with a duplicate SKU instead of failing.

    Writes `published_revenue` and `quarantined_products`, and returns monthly counts and revenue for both.
    """
    workspace = Workspace(spark, output_dir)
    products = materialise(_read_monthly_revenue(spark, source_dir))
    duplicate_skus = materialise(
        products.groupBy("sku", MONTH_COLUMN).count().where("count > 1").drop("count")
    )

    def write_subset(name: str, how: str) -> DataFrame:
        return workspace.store(
            name,
            lookup_join(products, duplicate_skus, ["sku", MONTH_COLUMN], how),
            partition_by=[MONTH_COLUMN],
        )

    published, quarantined = run_concurrently(
        spark,
        [
            lambda: write_subset("published_revenue", "left_anti"),
            lambda: write_subset("quarantined_products", "left_semi"),
        ],
    )
    revenue = sum_amounts(F.col("revenue"))
    published_stats = published.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("published_products"), revenue.alias("published_revenue")
    )
    quarantined_stats = quarantined.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("quarantined_products"),
        F.count_distinct("sku").alias("quarantined_skus"),
        revenue.alias("quarantined_revenue"),
    )
    count_columns = ["published_products", "quarantined_products", "quarantined_skus"]
    summary = published_stats.join(quarantined_stats, MONTH_COLUMN, "full").fillna(0)
    return summary.select(
        MONTH_COLUMN, *count_columns, "published_revenue", "quarantined_revenue"
    )


def append_history_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    extract_date: date = CURRENT_EXTRACT_DATE,
    attempts: int = 2,
) -> DataFrame:
    """Write the current month and any missing archived months to `revenue_history`, and return the full table.

    Writing a month overwrites only that month's partition. By default the current month is written twice,
    simulating a scheduler retry to demonstrate that the write is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    history = PartitionedTable(workspace, "revenue_history", MONTH_COLUMN)

    def backfill_missing_months() -> None:
        history.add_missing(_read_monthly_revenue(spark, source_dir))

    def read_current_products() -> DataFrame:
        return materialise(read_products(spark, source_dir).select(*HISTORY_COLUMNS))

    _, current_products = run_concurrently(
        spark, [backfill_missing_months, read_current_products]
    )
    for _ in range(attempts):
        history.replace(extract_date, current_products)
    return history.read()
