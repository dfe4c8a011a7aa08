"""Revenue totals and breakdowns for the monthly extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.money import to_cents, cents_to_euros, sum_amounts
from merchflow.functions.text import normalise_nfc
from merchflow.operators.ordered import with_running_sums
from merchflow.plans.catalogue.products import (
    ranking_order,
    is_premium,
    read_products_with_spread,
    read_products,
    segment_name,
)

# Keywords that identify a wine's colour in shop titles.
COLOURS = ("rouge", "blanc", "rosé", "pétillant")


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum price times lifetime sales over all merged products, rounded to the cent.

    The single result row also counts products with no revenue because their price or sales figure is missing.
    """
    return read_products(spark, source_dir).agg(
        sum_amounts(F.col("revenue")).alias("total_revenue"),
        F.count("*").alias("products_count"),
        F.count_if(F.isnull("revenue")).alias("products_without_revenue"),
    )


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product count, units sold, mean price, revenue and revenue share per segment (premium or ordinary)."""
    products, price_stats = read_products_with_spread(
        spark, source_dir, ["price", "total_sales", "revenue"]
    )
    segments = products.groupBy(
        segment_name(is_premium(price_stats)).alias("segment")
    ).agg(
        F.count("*").alias("products_count"),
        F.sum("total_sales").alias("units_sold"),
        sum_amounts(F.col("revenue")).alias("segment_revenue"),
        F.avg("price").alias("mean_price"),
    )
    grand_total = F.sum("segment_revenue").over(Window.partitionBy())
    return segments.withColumn(
        "revenue_share", F.try_divide("segment_revenue", grand_total)
    )


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products with positive revenue by revenue, for Pareto analysis.

    Each row includes the cumulative revenue up to its rank and the cumulative share of the total.
    """
    products = (
        read_products(spark, source_dir)
        .select("product_id", "revenue")
        .where("revenue > 0")
    )
    sum_columns = {
        "revenue_rank": F.lit(1),
        "running_cents": to_cents(F.col("revenue")),
    }
    ranked, totals = with_running_sums(products, ranking_order("revenue"), sum_columns)
    return ranked.select(
        "product_id",
        "revenue_rank",
        "revenue",
        cents_to_euros(F.col("running_cents")).alias("running_revenue"),
        (F.col("running_cents").cast("double") / float(totals["running_cents"])).alias(
            "running_share"
        ),
    )


def revenue_by_colour_and_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate product count, units sold and revenue by colour and vintage, with subtotals labelled 'all'.

    Both are parsed from the shop title. The last match is used because they follow the estate name, which
    may itself contain a colour or a year. A title with no match is labelled 'unknown'.
    """
    words = F.regexp_extract_all(
        F.lower(normalise_nfc("post_title")), F.lit(r"[\p{L}0-9]+"), 0
    )
    predicates = {
        "colour": lambda word: word.isin(*COLOURS),
        "vintage": lambda word: word.rlike("^(19|20)[0-9]{2}$"),
    }
    dimensions = {
        name: F.try_element_at(F.filter("words", predicate), F.lit(-1))
        for name, predicate in predicates.items()
    }
    wines = (
        read_products(spark, source_dir)
        .withColumn("words", words)
        .withColumns(dimensions)
        .fillna("unknown")
    )
    totals = wines.cube(*dimensions).agg(
        F.count("*").alias("products_count"),
        F.sum("total_sales").alias("units_sold"),
        sum_amounts(F.col("revenue")).alias("revenue"),
    )
    return totals.fillna("all")
