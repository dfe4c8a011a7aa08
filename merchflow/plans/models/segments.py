"""Alternatives to the standard premium/ordinary segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.scoring import (
    clip_outliers,
    exceeds_threshold,
    materialise_with_spread,
)
from merchflow.operators.tiers import fit_tiers
from merchflow.plans.catalogue.products import read_prices
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.storage.scratch import materialise


def with_robust_segment(products: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Add the sigma-clipping round that removed each outlier, and a z-score and premium flag based on the inliers."""
    products = materialise(products)
    price = F.col("price")
    inlier_stats, bounds = clip_outliers(products, "price", num_stddevs)
    removal_rounds = [
        F.when(~price.between(low, high), round_no)
        for round_no, (low, high) in enumerate(bounds, 1)
    ]
    score = inlier_stats.score(price, PREMIUM_THRESHOLD)
    return products.withColumns(
        {
            "removed_in_round": F.coalesce(*removal_rounds, F.lit(None).cast("int")),
            "robust_zscore": score,
            "is_premium": exceeds_threshold(score, PREMIUM_THRESHOLD),
        }
    )


def with_price_tier(products: DataFrame, count: int = 4) -> DataFrame:
    """Return products with a positive price, adding a 1-based `tier` and its geometric mean price as `tier_centre`."""
    priced_products, price_stats = materialise_with_spread(
        products.where("price > 0"), "price"
    )
    tiers = (
        fit_tiers(priced_products, "price", price_stats.low, price_stats.high, count)
        if price_stats.count
        else []
    )
    tier_no = sum(
        ((F.col("price") > lower_tier.high).cast("int") for lower_tier in tiers[:-1]),
        F.lit(1),
    )
    centres = F.lit([tier.centre for tier in tiers]).cast("array<double>")
    return priced_products.withColumn("tier", tier_no).withColumn(
        "tier_centre", F.try_element_at(centres, F.col("tier"))
    )


def iterated_premium_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag premium products using a z-score that is robust to outliers such as mistyped prices.

    Prices more than three standard deviations from the mean are removed iteratively until no outliers remain.
    All products are then scored against the mean and standard deviation of the remaining prices.
    """
    return with_robust_segment(read_prices(spark, source_dir))


def price_tiers(spark: SparkSession, source_dir: str, count: int = 4) -> DataFrame:
    """Cluster catalogue prices into tiers, as a finer-grained alternative to the premium/ordinary segmentation.

    Tier boundaries minimise the relative differences between prices and their tier's centre.
    Products without a positive price are excluded.
    """
    return with_price_tier(read_prices(spark, source_dir), count)
