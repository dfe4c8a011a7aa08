"""Lightweight monitoring that detects extract anomalies early, without requiring expected metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.operators.sketches import (
    approximate_quantiles,
    approximate_cumulative_distinct,
    find_heavy_hitters,
)
from merchflow.operators.stacking import union_with_label
from merchflow.plans.catalogue.cleaning import filter_posts_with_sku, build_master
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.sources.tables import (
    ARCHIVE_NAMES,
    read_archive,
    read_source,
    get_source_key,
)


def _read_archived_key_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read archived keys as 64-bit hashes so that SKUs and product IDs share one type. Null keys stay null."""
    key_hashes = {}
    for name, df in zip(ARCHIVE_NAMES, read_archive(spark, source_dir)):
        key = get_source_key(name)
        key_hashes[name] = df.select(
            MONTH_COLUMN, F.when(key.isNotNull(), F.xxhash64(key)).alias("key")
        )
    return union_with_label(key_hashes, "source_name")


def source_drift(
    spark: SparkSession, source_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Report each archived extract's row count, missing keys and month-over-month change in row count.

    `has_drifted` is true if the extract is missing or the relative change in its row count exceeds
    `tolerance`. This detects partial or duplicated loads without an expected count.
    """
    grouped = _read_archived_key_hashes(spark, source_dir).groupBy(
        "source_name", MONTH_COLUMN
    )
    counts = grouped.agg(
        F.count("*").alias("rows"), F.count_if(F.isnull("key")).alias("missing")
    )
    # Explode each count across all three sources, so a source that skipped a month still gets a row.
    exploded = counts.select("*", F.explode(F.lit(list(ARCHIVE_NAMES))).alias("source"))
    is_same_source = (F.col("source") == F.col("source_name")).cast("int")
    monthly_counts = exploded.groupBy("source", MONTH_COLUMN).agg(
        F.sum(is_same_source * F.col("rows")).alias("row_count"),
        F.sum(is_same_source * F.col("missing")).alias("missing_keys"),
    )
    row_count = F.col("row_count")
    prev_count = F.lag("row_count").over(
        Window.partitionBy("source_name").orderBy(MONTH_COLUMN)
    )
    relative_change = F.try_divide(row_count - prev_count, prev_count)
    return monthly_counts.withColumnRenamed("source", "source_name").withColumns(
        {
            "missing_share": F.try_divide("missing_keys", row_count),
            "previous_row_count": prev_count,
            "row_change": relative_change,
            "has_drifted": (
                (row_count == 0)
                | (prev_count == 0)
                | (F.abs(relative_change) > tolerance)
            ).eqNullSafe(True),
        }
    )


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct key counts for each archived extract and cumulatively for each source.

    This approximates the cleaned row counts to within a few percent without shuffling the keys.
    """
    return approximate_cumulative_distinct(
        _read_archived_key_hashes(spark, source_dir), "key", "source_name", MONTH_COLUMN
    )


def approx_price_quantiles(
    spark: SparkSession,
    source_dir: str,
    levels: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
) -> DataFrame:
    """Estimate monthly ERP price quantiles, with a rank error of at most 0.1%."""
    monthly_products = build_master(
        read_source(spark, source_dir, "erp_archive"), [MONTH_COLUMN]
    )
    quantiles = approximate_quantiles(
        monthly_products, "price", MONTH_COLUMN, levels, error=0.0002
    )
    return quantiles.select(
        MONTH_COLUMN, "quantile_level", F.col("count").alias("priced_count"), "price"
    )


def approx_heavy_skus(
    spark: SparkSession, source_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter SKUs that account for more than `share` of the shop's posts, with estimated row counts."""
    return find_heavy_hitters(
        filter_posts_with_sku(read_source(spark, source_dir, "raw_web")).select("sku"),
        "sku",
        share,
    )
