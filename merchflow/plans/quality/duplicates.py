"""Reports on duplicate rows and listings, and how deduplication handles them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import normalise_title
from merchflow.operators.dedup import find_conflicting_keys, find_dropped_duplicates
from merchflow.operators.joins import lookup_join
from merchflow.operators.profile import blanks_to_null
from merchflow.operators.stacking import union_with_label
from merchflow.plans.catalogue.cleaning import (
    arrival_priority,
    build_listing,
    post_priority,
    post_rank,
    with_normalised_keys,
)
from merchflow.sources.schemas import ERP_VALUE_COLUMNS
from merchflow.sources.tables import read_extracts, read_source
from merchflow.storage.scratch import materialise


def dropped_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every raw row dropped during cleaning, so that metrics can be traced back to the source extracts.

    The reason is either 'missing_key' or 'repeated_key'. Duplicates also reference the row that was retained.
    """
    raw = with_normalised_keys(read_extracts(spark, source_dir))
    dropped = {
        "raw_erp": find_dropped_duplicates(
            raw.erp, "product_id", "row_no", arrival_priority()
        ),
        "raw_liaison": find_dropped_duplicates(
            raw.bridge, "product_id", "row_no", arrival_priority()
        ),
        "raw_web": find_dropped_duplicates(raw.web, "sku", "row_no", post_rank()),
    }
    return union_with_label(dropped, "source_name")


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys whose equal-priority rows have conflicting values, so deduplication depends on arrival order.

    Returns the number of tied rows and distinct variants for each key. Exact duplicates are harmless
    and are not reported.
    """
    erp, bridge, web = map(
        blanks_to_null, with_normalised_keys(read_extracts(spark, source_dir))
    )
    conflicts = {
        "raw_erp": find_conflicting_keys(erp, "product_id", ERP_VALUE_COLUMNS),
        "raw_liaison": find_conflicting_keys(bridge, "product_id", ["id_web"]),
        "raw_web": find_conflicting_keys(
            web, "sku", ["total_sales", "post_title"], post_priority()
        ),
    }
    return union_with_label(conflicts, "source_name")


def duplicate_title_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find wines listed under multiple SKUs with the same title, which splits their sales.

    Title matching ignores differences in case, whitespace and accent encoding. Returns each listing with its
    group's minimum SKU, size and total sales.
    """
    listings = build_listing(read_source(spark, source_dir, "raw_web"))
    normalised = materialise(
        listings.select(
            "sku",
            "post_title",
            "total_sales",
            normalise_title("post_title").alias("title"),
        )
    )
    titled_listings = normalised.where("title != ''")
    title_stats = titled_listings.groupBy("title").agg(
        F.min("sku").alias("group_sku"),
        F.count("*").alias("group_size"),
        F.sum("total_sales").alias("group_sales"),
    )
    return lookup_join(
        titled_listings.drop("total_sales"),
        title_stats.where("group_size > 1"),
        ["title"],
    ).drop("title")
