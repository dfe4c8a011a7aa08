"""Clean and deduplicate the three extracts to one row per key.

The `group_cols` parameter lists extra columns, such as an extract date, within which keys are deduplicated.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import has_key, normalise_key
from merchflow.operators.dedup import keep_first
from merchflow.operators.profile import blanks_to_null, profile_missing_values
from merchflow.operators.stacking import union_with_label
from merchflow.session import run_concurrently
from merchflow.sources.schemas import SCHEMAS
from merchflow.sources.tables import (
    EXTRACT_NAMES,
    Extracts,
    read_raw_source,
    read_source,
)


def is_product_post() -> Column:
    """Flag product posts, as opposed to other types such as image attachments. Never null."""
    return F.col("post_type").eqNullSafe("product")


def post_priority() -> list[Column]:
    """Return the criteria for ranking a SKU's posts: product posts first, then the most recently modified.

    Higher values take priority and nulls rank lowest, matching struct comparison and descending sort order.
    """
    return [is_product_post(), F.col("post_modified")]


def post_order() -> list[Column]:
    """Return the sort order for a SKU's posts: descending priority, with ties broken by earliest arrival."""
    return [*(criterion.desc() for criterion in post_priority()), F.col("row_no")]


def arrival_priority() -> Column:
    """Return a priority that is highest for the earliest row. Uses bitwise NOT because negation can overflow."""
    return F.bitwise_not("row_no")


def post_rank() -> Column:
    """Return `post_order` as a single struct that is highest for the preferred post, for use in aggregates."""
    is_product, modified_at = post_priority()
    return F.struct(
        is_product.alias("is_product"),
        modified_at,
        arrival_priority().alias("earliness"),
    )


def with_normalised_keys(raw: Extracts) -> Extracts:
    """Normalise web IDs and SKUs in the raw extracts, keeping all rows."""
    bridge_df = raw.bridge.withColumn("id_web", normalise_key("id_web"))
    return Extracts(raw.erp, bridge_df, raw.web.withColumn("sku", normalise_key("sku")))


def filter_posts_with_sku(posts_df: DataFrame) -> DataFrame:
    """Keep posts that have a SKU and normalise it. Filtering early avoids shuffling the other posts."""
    return posts_df.where(has_key("sku")).withColumn("sku", F.trim("sku"))


def _deduplicate_by_product(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return keep_first(
        df.where("product_id IS NOT NULL"), ["product_id", *group_cols], ["row_no"]
    ).drop("row_no")


def build_master(erp_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first ERP row for each product."""
    return blanks_to_null(_deduplicate_by_product(erp_df, group_cols))


def build_bridge(raw_bridge_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first bridge row for each product, even if its web ID is blank."""
    return _deduplicate_by_product(raw_bridge_df, group_cols).withColumn(
        "id_web", normalise_key("id_web")
    )


def build_listing(posts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the highest-priority post for each SKU."""
    return blanks_to_null(
        keep_first(
            filter_posts_with_sku(posts_df), ["sku", *group_cols], post_order()
        ).drop("row_no")
    )


def get_listing_skus(posts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct listing SKUs without reading other post columns or ranking posts."""
    return filter_posts_with_sku(posts_df).select("sku", *group_cols).distinct()


def clean(raw: Extracts, group_cols: Sequence[str] = ()) -> Extracts:
    """Build the master, bridge and listing tables from the three raw extracts."""
    return Extracts(
        build_master(raw.erp, group_cols),
        build_bridge(raw.bridge, group_cols),
        build_listing(raw.web, group_cols),
    )


def clean_without_posts(raw: Extracts, group_cols: Sequence[str] = ()) -> Extracts:
    """Clean the extracts like `clean`, reducing the listing to its SKUs for jobs that need no other shop columns."""
    return Extracts(
        build_master(raw.erp, group_cols),
        build_bridge(raw.bridge, group_cols),
        get_listing_skus(raw.web, group_cols),
    )


def inspect_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the three extracts before loading: row counts, columns and missing values per column.

    Null, NaN and empty strings count as missing; spaces and zeros do not. No values are cast, so extracts
    that would fail to load can still be profiled.
    """

    def profile_source(source_name: str) -> DataFrame:
        columns = [column for column in SCHEMAS[source_name] if column != "row_no"]
        return profile_missing_values(
            read_raw_source(spark, source_dir, source_name).selectExpr(*columns)
        )

    profiles = run_concurrently(
        spark, [partial(profile_source, name) for name in EXTRACT_NAMES]
    )
    return union_with_label(dict(zip(EXTRACT_NAMES, profiles)), "source_name")


def clean_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the ERP extract to one typed row per product.

    The earliest row for each product is kept in full, so values from different rows are never combined.
    """
    return build_master(read_source(spark, source_dir, "raw_erp"))


def clean_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the bridge table to one row per product and normalise its web IDs.

    IDs are strings and are only trimmed. A blank ID becomes null, but its row is kept.
    """
    return build_bridge(read_source(spark, source_dir, "raw_liaison"))


def listing_with_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all shop posts with a valid SKU, before deduplication."""
    return blanks_to_null(
        filter_posts_with_sku(read_source(spark, source_dir, "raw_web"))
    )


def clean_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate shop posts by SKU, preferring product posts, then the latest modified, then the earliest row.

    Post type is used for ranking rather than filtering, so a SKU with only attachments still keeps one.
    """
    return build_listing(read_source(spark, source_dir, "raw_web")).withColumnRenamed(
        "sku", "clean_sku"
    )
