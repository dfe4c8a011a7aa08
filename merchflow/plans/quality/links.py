"""Reports on products and sales dropped or double-counted by the manually maintained bridge table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import normalise_spreadsheet_id, normalise_key
from merchflow.operators.components import connected_components
from merchflow.operators.joins import lookup_join, nullable_lookup_join
from merchflow.plans.catalogue.cleaning import (
    build_bridge,
    build_listing,
    build_master,
    get_listing_skus,
)
from merchflow.session import run_concurrently
from merchflow.sources.tables import Extracts, read_extracts, read_source
from merchflow.storage.scratch import materialise


def _get_bridge_links(raw: Extracts) -> DataFrame:
    """Return bridge rows with a non-null web ID, with `in_master` flagging products that exist in the ERP."""
    master_ids = raw.erp.select(F.col("product_id").alias("master_id")).distinct()
    return (
        build_bridge(raw.bridge)
        .where("id_web IS NOT NULL")
        .join(master_ids, F.col("product_id") == F.col("master_id"), "left")
        .select("product_id", "id_web", F.isnotnull("master_id").alias("in_master"))
    )


def _get_listing_ids(raw: Extracts) -> DataFrame:
    """Return the listing SKUs, each copied to `id_web` for use as a join key."""
    return get_listing_skus(raw.web).withColumn("id_web", F.col("sku"))


def product_match_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each ERP product is matched in the merge and, if not, which join drops it.

    `match_status` is the first applicable value of 'no_bridge_row', 'blank_id_web', 'no_listing' and 'matched'.
    """
    raw = read_extracts(spark, source_dir)
    product_links = build_master(raw.erp).join(
        build_bridge(raw.bridge).withColumn("in_bridge", F.lit(True)),
        "product_id",
        "left",
    )
    status = (
        F.when(F.isnull("in_bridge"), "no_bridge_row")
        .when(F.isnull("id_web"), "blank_id_web")
        .when(F.isnull("sku"), "no_listing")
        .otherwise("matched")
    )
    joined = nullable_lookup_join(product_links, _get_listing_ids(raw), ["id_web"])
    return joined.select(
        "product_id", status.alias("match_status"), "id_web", "onsale_web", "price"
    )


def orphan_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find listings with no matching ERP product, whose sales are therefore excluded from revenue.

    The reason is 'not_in_bridge' if the SKU is unmapped, or 'not_in_master' if none of its products is in the ERP.
    """
    raw = read_extracts(spark, source_dir)
    mapped_skus = (
        _get_bridge_links(raw)
        .groupBy(F.col("id_web").alias("sku"))
        .agg(F.bool_or("in_master").alias("is_reached"))
    )
    reason = F.when(F.isnull("is_reached"), "not_in_bridge").otherwise("not_in_master")
    return (
        build_listing(raw.web)
        .join(mapped_skus, "sku", "left")
        .where("is_reached IS NOT TRUE")
        .select("sku", reason.alias("reason"), "post_type", "post_title", "total_sales")
    )


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile units sold in the shop with the units included in reported revenue.

    A listing's sales are 'counted_once', 'counted_repeatedly' when several products map to it, or excluded as
    'not_in_bridge', 'not_in_master' or 'unpriced'. Returns the listing count and both unit totals per `outcome`.
    """
    raw = read_extracts(spark, source_dir)
    link_counts = (
        build_bridge(raw.bridge)
        .where("id_web IS NOT NULL")
        .join(
            build_master(raw.erp).withColumn("in_master", F.lit(True)),
            "product_id",
            "left",
        )
        .groupBy(F.col("id_web").alias("sku"))
        .agg(
            F.count("in_master").alias("products"),
            F.count("price").alias("times_counted"),
        )
    )
    times_counted = F.col("times_counted")
    outcome = (
        F.when(F.isnull("products"), "not_in_bridge")
        .when(F.col("products") == 0, "not_in_master")
        .when(times_counted == 0, "unpriced")
        .when(times_counted == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    listings = build_listing(raw.web).join(link_counts, "sku", "left")
    return listings.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("listings"),
        F.zeroifnull(F.sum("total_sales")).alias("shop_units"),
        F.zeroifnull(F.sum(times_counted * F.col("total_sales"))).alias(
            "reported_units"
        ),
    )


def shared_web_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that map to the same web ID in the bridge table.

    Sales are double-counted when `has_listing` is true and `sharing_in_master` is greater than one. The other
    rows, such as placeholders and retired products, are harmless for now.
    """
    raw = read_extracts(spark, source_dir)
    links = materialise(_get_bridge_links(raw))
    shared_ids = (
        links.groupBy("id_web")
        .agg(
            F.count("*").alias("sharing_products"),
            F.count_if("in_master").alias("sharing_in_master"),
        )
        .where("sharing_products > 1")
        .join(_get_listing_ids(raw), "id_web", "left")
        .withColumn("has_listing", F.isnotnull("sku"))
    )
    return lookup_join(links, shared_ids, ["id_web"]).select(
        "product_id",
        "id_web",
        "sharing_products",
        "sharing_in_master",
        "in_master",
        "has_listing",
    )


def near_miss_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest bridge table corrections for web IDs corrupted by spreadsheet formatting.

    `candidates` counts the unmapped SKUs that differ from an unmatched ID only in case, invisible
    characters, a trailing '.0' or leading zeros. The minimum candidate SKU is suggested.
    """
    raw = read_extracts(spark, source_dir)
    master_links = (
        _get_bridge_links(raw).where("in_master").withColumn("sku", F.col("id_web"))
    )
    links, skus = run_concurrently(
        spark,
        [partial(materialise, df) for df in (master_links, get_listing_skus(raw.web))],
    )
    # Keep the join key non-nullable, or Spark would infer an IS NOT NULL filter and normalise every raw row.
    join_key = F.coalesce(normalise_spreadsheet_id("sku"), F.lit("")).alias("form")
    unmatched_links = lookup_join(links, skus, ["sku"], "left_anti").select(
        "product_id", "id_web", join_key
    )
    candidate_skus = (
        skus.join(links.select("sku").distinct(), "sku", "left_anti")
        .select("sku", join_key)
        .groupBy("form")
        .agg(
            F.min("sku").alias("suggested_sku"),
            F.count_if(F.col("form") != "").alias("candidates"),
        )
    )
    return lookup_join(
        unmatched_links, candidate_skus.where("candidates > 0"), ["form"]
    ).drop("form")


def group_by_shared_web_ids(links: DataFrame) -> DataFrame:
    """Group the products in raw bridge rows into connected components based on shared web IDs.

    Each product is linked only to its web ID's anchor, the minimum product ID. This keeps the edge count
    linear rather than quadratic, even when a third of the products share one placeholder ID.
    """
    valid_links = links.where("product_id IS NOT NULL")
    pairs = valid_links.select(
        "product_id", normalise_key("id_web").alias("id_web")
    ).distinct()
    anchors = pairs.groupBy("id_web").agg(F.min("product_id").alias("anchor"))
    edges = materialise(
        nullable_lookup_join(pairs, anchors, ["id_web"]).select("product_id", "anchor")
    )
    products = edges.groupBy("product_id").agg(
        F.count_if(F.col("anchor") == F.col("product_id")).alias("anchored_ids")
    )

    components = connected_components(
        edges.where("anchor != product_id")
    ).withColumnRenamed("node", "product_id")
    component_stats = (
        products.join(components, "product_id")
        .groupBy("component")
        .agg(
            F.min("product_id").alias("first"),
            F.count("*").alias("size"),
            F.sum("anchored_ids").alias("ids"),
        )
    )
    return products.join(
        lookup_join(components, component_stats, ["component"]), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("first", "product_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce("ids", "anchored_ids").alias("group_web_ids"),
    )


def linked_identifier_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products that have ever shared a web ID, directly or transitively.

    Every product in the current and archived bridge tables is assigned a group, identified by its minimum
    product ID. Groups with more than one product have conflicting mappings that must be resolved together.
    """
    current, archived = (
        read_source(spark, source_dir, name)
        for name in ("raw_liaison", "liaison_archive")
    )
    return group_by_shared_web_ids(current.unionByName(archived.drop("extract_date")))
