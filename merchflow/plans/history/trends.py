"""Month-over-month revenue and segment trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_line_values
from merchflow.operators.periods import build_calendar, align_consecutive_snapshots
from merchflow.plans.catalogue.products import get_listed_products, segment_name
from merchflow.plans.history.months import (
    MONTH_COLUMN,
    read_monthly_products,
    with_monthly_segment,
)
from merchflow.sources.tables import read_archive
from merchflow.storage.scratch import materialise


def revenue_change_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose the change in total revenue between consecutive archived months.

    For products with revenue in both months, `price_effect` is the price change times the old sales, and
    `sales_effect` is the sales change times the new price. `revenue_change` is the sum of both effects, plus
    revenue from products gained, minus revenue from products lost.
    """
    value_columns = ["price", "total_sales"]
    product_sales = materialise(
        read_monthly_products(spark, source_dir)
        .select(MONTH_COLUMN, "product_id", *value_columns)
        .dropna()
    )
    old_price = F.col("old.price")
    new_price = F.col("new.price")
    old_sales = F.col("old.total_sales").cast("bigint")
    new_sales = F.col("new.total_sales")

    def sum_revenue(price: Column, units: Column) -> Column:
        return F.zeroifnull(sum_line_values(price, units))

    return (
        align_consecutive_snapshots(
            product_sales,
            "product_id",
            MONTH_COLUMN,
            value_columns,
            build_calendar(product_sales, MONTH_COLUMN),
        )
        .groupBy(MONTH_COLUMN, "previous_date")
        .agg(
            sum_revenue(new_price - old_price, old_sales).alias("price_effect"),
            sum_revenue(new_price, new_sales - old_sales).alias("sales_effect"),
            sum_revenue(new_price, F.when(F.isnull("old"), new_sales)).alias(
                "gained_revenue"
            ),
            sum_revenue(old_price, F.when(F.isnull("new"), old_sales)).alias(
                "lost_revenue"
            ),
        )
        .withColumn(
            "revenue_change",
            F.expr(
                "round(price_effect + sales_effect + gained_revenue - lost_revenue, 2)"
            ),
        )
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count product transitions between 'premium', 'ordinary' and 'absent' across consecutive archived months.

    The cutoff is computed per month, so a product can change segment without a price change. Months without
    merged products are skipped.
    """
    prices = materialise(
        get_listed_products(read_archive(spark, source_dir), [MONTH_COLUMN]).select(
            MONTH_COLUMN, "product_id", "price"
        )
    )
    segments = with_monthly_segment(prices)

    def get_segment_label(side: str) -> Column:
        return F.when(F.isnull(side), "absent").otherwise(
            segment_name(F.col(side)["is_premium"])
        )

    return (
        align_consecutive_snapshots(
            segments,
            "product_id",
            MONTH_COLUMN,
            ["is_premium"],
            build_calendar(prices, MONTH_COLUMN),
        )
        .groupBy(
            MONTH_COLUMN,
            get_segment_label("old").alias("from_segment"),
            get_segment_label("new").alias("to_segment"),
            "previous_date",
        )
        .agg(F.count("*").alias("products_count"))
    )
