"""Price distribution reports for the premium segment, including alternative outlier methods."""

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_amounts
from merchflow.operators.ordered import exact_quantiles
from merchflow.operators.scoring import (
    exceeds_threshold,
    materialise_with_spread,
    spread_aggregates,
    with_period_spread,
)
from merchflow.operators.stacking import union_all
from merchflow.plans.catalogue.products import (
    is_premium,
    read_products_with_spread,
    read_prices,
    read_products,
    segment_name,
)
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.storage.scratch import materialise


def price_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean, population standard deviation, range and premium cutoff of merged product prices."""
    aggregates = spread_aggregates("price")
    return read_prices(spark, source_dir).agg(
        aggregates["rows"].alias("products_count"),
        aggregates["count"].alias("priced_count"),
        aggregates["mean"].alias("mean_price"),
        aggregates["std"].alias("std_price"),
        aggregates["low"].alias("min_price"),
        aggregates["high"].alias("max_price"),
        (aggregates["mean"] + PREMIUM_THRESHOLD * aggregates["std"]).alias(
            "premium_cutoff"
        ),
    )


def premium_threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    thresholds: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """Compute the premium segment's price cutoff, size and revenue for each z-score threshold in a single pass."""
    products, price_stats = read_products_with_spread(
        spark, source_dir, ["price", "revenue"]
    )
    threshold_metrics = []
    for threshold in thresholds:
        premium_condition = is_premium(price_stats, threshold)
        threshold_metrics.append(
            F.struct(
                F.lit(float(threshold)).alias("threshold"),
                F.lit(price_stats.cutoff(threshold))
                .cast("double")
                .alias("price_cutoff"),
                F.count_if(premium_condition).alias("premium_count"),
                F.zeroifnull(
                    sum_amounts(F.when(premium_condition, F.col("revenue")))
                ).alias("premium_revenue"),
            )
        )
    return products.agg(F.array(*threshold_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def zscore_by_listing_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's price z-score relative to products first listed in the same year.

    This prevents price drift across years from affecting the premium flag. Listings without a date
    form a separate group.
    """
    products = read_products(spark, source_dir).select(
        "product_id", F.year("post_date").alias("listing_year"), "price"
    )
    zscore = F.round(F.try_divide(F.col("price") - F.col("peer_mean"), "peer_std"), 6)
    return (
        with_period_spread(materialise(products), "listing_year", "price")
        .select(*products.columns, "peer_count", zscore.alias("peer_zscore"))
        .withColumn(
            "is_premium_in_year",
            exceeds_threshold(F.col("peer_zscore"), PREMIUM_THRESHOLD),
        )
    )


def _iqr_fences(quartiles: Sequence[Decimal] | None) -> list[float | None]:
    """Return the outlier bounds Q1 - 1.5 * IQR and Q3 + 1.5 * IQR, rounded to six decimal places."""
    if quartiles is None:
        return [None, None]
    q1, q3 = quartiles
    margin = (q3 - q1) * 3 / 2
    return [
        float(fence.scaleb(6).to_integral(ROUND_HALF_UP).scaleb(-6))
        for fence in (q1 - margin, q3 + margin)
    ]


def price_outliers_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products priced more than 1.5 interquartile ranges (IQR) outside the exact quartiles.

    Extreme prices inflate the standard deviation but do not shift the quartiles, so each outlier also
    includes the z-score-based `is_premium` flag for comparison.
    """
    products, price_stats = materialise_with_spread(
        read_prices(spark, source_dir), "price"
    )
    lower, upper = (
        F.lit(fence).cast("double")
        for fence in _iqr_fences(exact_quantiles(products, "price", [0.25, 0.75]))
    )
    price = F.col("price")
    return products.where((price < lower) | (price > upper)).withColumns(
        {
            "side": F.when(price < lower, "low").otherwise("high"),
            "lower_fence": lower,
            "upper_fence": upper,
            "is_premium": is_premium(price_stats),
        }
    )


def audit_sample(spark: SparkSession, source_dir: str, size: int = 100) -> DataFrame:
    """Return a deterministic sample for manual checks, stratified by segment and with sampling weights.

    Products are selected by the SHA-256 digest of their id, so an auditor can reproduce the sample with any tool.
    """
    products, price_stats = read_products_with_spread(
        spark, source_dir, ["product_id", "sku", "price", "total_sales"]
    )
    segment = segment_name(is_premium(price_stats)).alias("segment")
    digest = F.sha2(F.col("product_id").cast("string"), 256).alias("digest")
    segmented = products.select(
        "product_id", segment, "sku", "price", "total_sales", digest
    )

    def sample_segment(name: str) -> DataFrame:
        segment_products = segmented.where(F.col("segment") == name)
        weight = segment_products.agg(
            F.greatest(F.count("*") / size, F.lit(1.0))
        ).scalar()
        return (
            segment_products.orderBy("digest")
            .limit(size)
            .drop("digest")
            .withColumn("sample_weight", weight)
        )

    return union_all(map(sample_segment, ("premium", "ordinary")))
