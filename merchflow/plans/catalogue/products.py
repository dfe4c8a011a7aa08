"""Build merged products and derive their revenue and price segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import MAX_AMOUNT, line_value
from merchflow.operators.joins import lookup_join
from merchflow.operators.scoring import (
    Spread,
    exceeds_threshold,
    materialise_with_spread,
)
from merchflow.plans.catalogue.cleaning import clean, clean_without_posts
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.sources.schemas import ERP_COLUMNS, POST_COLUMNS, to_ddl
from merchflow.sources.tables import Extracts, read_extracts

MERGED_COLUMNS = [
    "product_id",
    "id_web",
    "sku",
    "onsale_web",
    "price",
    "stock_quantity",
    "stock_status",
    "total_sales",
    "post_title",
    "post_name",
    "post_type",
    "post_date",
    "post_modified",
]
REVENUE_COLUMNS = ["product_id", "sku", "post_title", "price", "total_sales", "revenue"]
SEGMENT_INPUTS = [
    "product_id",
    "sku",
    "post_title",
    "price",
    "total_sales",
    "stock_quantity",
    "stock_status",
]
SEGMENT_COLUMNS = [*SEGMENT_INPUTS, "price_zscore", "is_premium"]

_COLUMN_TYPES = (
    ERP_COLUMNS
    | POST_COLUMNS
    | {"revenue": "double", "price_zscore": "double", "is_premium": "boolean"}
)


def build_product_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema for the given merged product columns."""
    return to_ddl({name: _COLUMN_TYPES[name] for name in columns})


def get_linked_products(
    master_df: DataFrame, bridge_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the master products that have a web ID, copying it to `sku` as the listing join key.

    Cleaning leaves both sides partitioned and sorted by product, so this join needs no shuffle.
    """
    return master_df.join(
        bridge_df.where("id_web IS NOT NULL"), ["product_id", *group_cols]
    ).withColumn("sku", F.col("id_web"))


def merge(cleaned: Extracts, group_cols: Sequence[str] = ()) -> DataFrame:
    """Inner join products to listings through the bridge table. Multiple products may share a SKU."""
    return lookup_join(
        get_linked_products(cleaned.erp, cleaned.bridge, group_cols),
        cleaned.web,
        ["sku", *group_cols],
    )


def get_listed_products(raw: Extracts, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the same products as `merge`, with `sku` as the only shop column, for pricing jobs."""
    return merge(clean_without_posts(raw, group_cols), group_cols)


def revenue() -> Column:
    """Compute revenue as a product's ERP price times its listing's lifetime units sold.

    An amount too large to sum fails the job with a 'revenue_in_range' error that identifies the product.
    """
    price = F.col("price")
    units = F.col("total_sales")
    message = F.format_string(
        "revenue_in_range: product %s has the price %s and %s sales",
        "product_id",
        price,
        units,
    )
    return F.when(F.abs(price * units) >= MAX_AMOUNT, F.raise_error(message)).otherwise(
        line_value(price, units)
    )


def with_revenue(products_df: DataFrame) -> DataFrame:
    return products_df.withColumn("revenue", revenue())


def is_premium(
    price_stats: Spread, threshold: float = PREMIUM_THRESHOLD, price: str = "price"
) -> Column:
    """Flag prices more than `threshold` standard deviations above the mean in `price_stats`. Never null."""
    return price_stats.exceeded_by(F.col(price), threshold)


def with_segment(
    products_df: DataFrame, price_stats: Spread, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Add `price_zscore` and `is_premium`. The flag is false if the price is null or all prices are equal."""
    scored_df = products_df.withColumn(
        "price_zscore", price_stats.score(F.col("price"), threshold)
    )
    return scored_df.withColumn(
        "is_premium", exceeds_threshold(F.col("price_zscore"), threshold)
    )


def segment_name(premium_flag: Column) -> Column:
    return F.when(premium_flag, "premium").otherwise("ordinary")


def ranking_order(metric_col: str) -> list[Column]:
    """Return the sort order for all rankings and exports: descending, nulls last, ties broken by product ID."""
    return [F.desc_nulls_last(metric_col), F.col("product_id")]


def read_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the current month's merged products with their revenue. Unused columns are pruned from the scan."""
    return with_revenue(merge(clean(read_extracts(spark, source_dir))))


def read_products_with_spread(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, Spread]:
    """Return the selected product columns, materialised so the merge runs only once, and their price statistics."""
    return materialise_with_spread(
        read_products(spark, source_dir).select(*columns), "price"
    )


def read_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read `product_id` and `price` for the current month's merged products."""
    return get_listed_products(read_extracts(spark, source_dir)).select(
        "product_id", "price"
    )


def merge_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each ERP product to its shop listing through the bridge table.

    Each source is first deduplicated by key. Unmatched products and listings are dropped.
    """
    return read_products(spark, source_dir).select(*MERGED_COLUMNS)
