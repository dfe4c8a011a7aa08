"""Monthly close checks run as reports, listing every result instead of failing fast."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import to_cents, sum_amounts
from merchflow.operators.checks import explode_rule_violations
from merchflow.operators.profile import profile_key_uniqueness, aggregate_to_long_format
from merchflow.operators.stacking import union_with_label, union_all
from merchflow.plans.catalogue.cleaning import with_normalised_keys
from merchflow.plans.catalogue.products import (
    is_premium,
    get_listed_products,
    read_products_with_spread,
    read_products,
)
from merchflow.plans.monthly.close import validate_metric_names
from merchflow.plans.settings import CONTROL_METRICS
from merchflow.sources.tables import read_extracts


def compute_control_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the `actual` value of every control metric, with one row per `check_name`."""
    raw = with_normalised_keys(read_extracts(spark, source_dir))
    products, price_stats = read_products_with_spread(
        spark, source_dir, ["sku", "price", "revenue"]
    )
    row_count = F.count("*")
    product_count = F.count_distinct("product_id")
    sku_count = F.count_distinct("sku")
    product_metrics = {
        "products_merged": row_count,
        "revenue_by_product": row_count,
        "duplicate_skus": row_count - sku_count,
        "total_revenue": sum_amounts(F.col("revenue")),
        "premium_wines": F.count_if(is_premium(price_stats)),
        "ordinary_wines": F.count_if(~is_premium(price_stats)),
    }
    table_metrics = [
        (raw.erp, {"raw_erp": row_count, "erp_clean": product_count}),
        (raw.bridge, {"raw_liaison": row_count, "liaison_clean": product_count}),
        (
            raw.web,
            {
                "raw_web": row_count,
                "web_without_missing_sku": F.count("sku"),
                "web_clean": sku_count,
            },
        ),
        (products, product_metrics),
    ]
    return union_all(
        aggregate_to_long_format(df, metrics, "check_name", "actual")
        for df, metrics in table_metrics
    )


def quality_check_report(
    spark: SparkSession,
    source_dir: str,
    expected: Mapping[str, float] = CONTROL_METRICS,
) -> DataFrame:
    """Compare each control metric with its expected value, to two decimal places.

    Unlike the monthly close, this continues after a failure and publishes nothing, so it can serve as a dry run.
    """
    validate_metric_names(expected)
    expected_map = F.create_map(
        *[
            F.lit(item)
            for name, value in expected.items()
            for item in (name, float(value))
        ]
    )
    return (
        compute_control_metrics(spark, source_dir)
        .select(
            "check_name",
            expected_map[F.col("check_name")].cast("double").alias("expected"),
            "actual",
        )
        .where("expected IS NOT NULL")
        .withColumn(
            "passed", to_cents(F.col("expected")).eqNullSafe(to_cents(F.col("actual")))
        )
    )


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether the key columns are unique, before cleaning and after the merge.

    Null and duplicate keys both fail the check, but are counted separately because they have different causes.
    """
    raw = with_normalised_keys(read_extracts(spark, source_dir))
    reports = {
        "raw_erp": profile_key_uniqueness(raw.erp, ["product_id"]),
        "raw_liaison": profile_key_uniqueness(raw.bridge, ["product_id", "id_web"]),
        "raw_web": profile_key_uniqueness(raw.web, ["sku"]),
        "products_merged": profile_key_uniqueness(
            get_listed_products(raw), ["product_id", "sku"]
        ),
    }
    return union_with_label(reports, "table_name")


def suspect_revenue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag merged products whose price, sales or post type makes revenue unreliable, one row per rule violation."""
    rules = {
        "missing_price": F.isnull("price"),
        "price_not_positive": F.col("price") <= 0,
        "missing_sales": F.isnull("total_sales"),
        "negative_sales": F.col("total_sales") < 0,
        "not_a_product_post": ~F.col("post_type").eqNullSafe("product"),
    }
    return read_products(spark, source_dir).select(
        "product_id", explode_rule_violations(rules), "sku", "revenue"
    )
