"""Catalogue transformations applied per archived month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.scoring import exceeds_threshold, with_period_spread, zscore
from merchflow.plans.catalogue.cleaning import clean
from merchflow.plans.catalogue.products import merge, with_revenue
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.sources.tables import Extracts, read_archive

MONTH_COLUMN = "extract_date"


def read_monthly_products(
    spark: SparkSession, source_dir: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Return merged products with their revenue for the given archived `months` (all by default)."""
    archive = read_archive(spark, source_dir)
    if months is not None:
        archive = Extracts(
            *(df.where(F.col(MONTH_COLUMN).isin(*months)) for df in archive)
        )
    return with_revenue(merge(clean(archive, [MONTH_COLUMN]), [MONTH_COLUMN]))


def with_monthly_segment(
    products: DataFrame, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Add `is_premium` based on the price z-score within each month. Scans `products` twice."""
    score = zscore(F.col("price"), F.col("peer_mean"), F.col("peer_std"), threshold)
    scored = with_period_spread(products, MONTH_COLUMN, "price")
    return scored.select(
        *products.columns, exceeds_threshold(score, threshold).alias("is_premium")
    )
