"""ERP stock reports: valuation, months of cover and consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_line_values
from merchflow.operators.checks import explode_rule_violations
from merchflow.plans.catalogue.cleaning import clean_master, clean_without_posts
from merchflow.plans.catalogue.products import merge
from merchflow.plans.history.counters import compute_sales_rates
from merchflow.sources.tables import Extracts, read_extracts, read_source

# Stock statuses supported by the shop.
STOCK_STATUSES = ("instock", "outofstock", "onbackorder")


def stock_value_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up stock units and value at ERP prices for all ERP products, merged or not.

    `total_level` is 0 for each `onsale_web` and `stock_status` pair, 1 for an `onsale_web` subtotal and 2 for
    the grand total. It distinguishes subtotals from groups whose key is null.
    """
    totals = (
        clean_master(spark, source_dir)
        .rollup("onsale_web", "stock_status")
        .agg(
            F.bit_count(F.grouping_id()).alias("total_level"),
            F.count("*").alias("products_count"),
            F.sum("stock_quantity").alias("stock_units"),
            sum_line_values(F.col("price"), F.col("stock_quantity")).alias(
                "stock_value"
            ),
        )
    )
    return totals.select(
        "total_level",
        "onsale_web",
        "stock_status",
        "products_count",
        "stock_units",
        "stock_value",
    )


def stock_cover(
    spark: SparkSession, source_dir: str, reorder_months: float = 2.0
) -> DataFrame:
    """Estimate months of stock cover for each merged product from its historical sales rate.

    `outlook` is 'sold_out' if no stock is left, 'unknown' if the quantity or rate is missing, 'dormant' if
    the rate is zero, 'reorder' if cover is below `reorder_months`, and 'covered' otherwise.
    """
    master, bridge, skus = clean_without_posts(read_extracts(spark, source_dir))
    skus_with_rates = skus.join(
        compute_sales_rates(read_source(spark, source_dir, "web_archive")),
        "sku",
        "left",
    )
    stock = F.col("stock_quantity")
    rate = F.col("monthly_units")
    cover = F.try_divide(F.when(stock < 0, 0).otherwise(stock), rate)
    outlook = (
        F.when(stock <= 0, "sold_out")
        .when(stock.isNull() | rate.isNull(), "unknown")
        .when(rate == 0, "dormant")
        .when(cover < reorder_months, "reorder")
        .otherwise("covered")
    )
    products = merge(Extracts(master, bridge, skus_with_rates))
    return products.select(
        "product_id",
        "sku",
        stock,
        rate,
        cover.alias("months_of_cover"),
        outlook.alias("outlook"),
    )


def stock_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ERP products with an invalid or inconsistent stock quantity or status, one row per rule violation.

    The shop relies on the status, so a conflict can cause overselling or hide available stock.
    """
    stock = F.col("stock_quantity")
    status = F.col("stock_status")
    rules = {
        "missing_stock": stock.isNull(),
        "negative_stock": stock < 0,
        "in_stock_without_bottles": (status == "instock") & (stock <= 0),
        "out_of_stock_with_bottles": (status == "outofstock") & (stock > 0),
        "unknown_status": status.isNull() | ~status.isin(*STOCK_STATUSES),
    }
    return clean_master(spark, source_dir).select(
        "product_id", explode_rule_violations(rules), "onsale_web", stock, status
    )
