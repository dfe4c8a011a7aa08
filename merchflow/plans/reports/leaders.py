"""Top-N product reports.

Titles account for most of the row size, so products are merged and ranked with only their post's row number.
Titles for the top rows are looked up afterwards with a filter that is pushed down to the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.ordered import top_n
from merchflow.operators.profile import blanks_to_null
from merchflow.operators.scoring import materialise_with_spread
from merchflow.plans.catalogue.cleaning import clean, filter_posts_with_sku
from merchflow.plans.catalogue.products import (
    ranking_order,
    merge,
    with_revenue,
    with_segment,
)
from merchflow.session import create_small_df
from merchflow.sources.tables import Extracts, read_extracts


def _merge_with_post_no(raw: Extracts) -> DataFrame:
    return merge(
        clean(
            Extracts(
                raw.erp, raw.bridge, raw.web.withColumn("post_no", F.col("row_no"))
            )
        )
    )


def _top_products_with_titles(
    products: DataFrame, posts: DataFrame, sort_col: str, size: int
) -> DataFrame:
    metric_cols = products.drop("product_id", "post_no").columns
    ranked = top_n(products, ranking_order(sort_col), size)
    top_rows = ranked.collect()
    top_posts = posts.where(F.col("row_no").isin([row.post_no for row in top_rows]))
    titles = blanks_to_null(filter_posts_with_sku(top_posts)).selectExpr(
        "row_no AS post_no", "sku", "post_title"
    )
    top_products = titles.join(
        F.broadcast(create_small_df(products.sparkSession, top_rows, ranked.schema)),
        "post_no",
    )
    return (
        top_products.select("rank_no", "product_id", "sku", "post_title", *metric_cols)
        .orderBy("rank_no")
        .limit(size)
    )


def top_revenue_products(
    spark: SparkSession, source_dir: str, size: int = 10
) -> DataFrame:
    """Return the top `size` products ranked by revenue, breaking ties by lowest product ID."""
    raw = read_extracts(spark, source_dir)
    products = _merge_with_post_no(raw).select(
        "product_id", "post_no", "price", "total_sales"
    )
    return _top_products_with_titles(with_revenue(products), raw.web, "revenue", size)


def top_premium_products(
    spark: SparkSession, source_dir: str, size: int = 10
) -> DataFrame:
    """Return the top `size` premium products ranked by price, with z-scores rounded to two decimal places."""
    raw = read_extracts(spark, source_dir)
    products, price_stats = materialise_with_spread(
        _merge_with_post_no(raw).select("product_id", "post_no", "price"), "price"
    )
    premium = with_segment(products, price_stats).where("is_premium").drop("is_premium")
    return _top_products_with_titles(
        premium.withColumn("price_zscore", F.round("price_zscore", 2)),
        raw.web,
        "price",
        size,
    )
