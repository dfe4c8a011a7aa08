"""Sales from the shop feed, valued at the ERP price in effect at the time of sale.

Pricing each sale individually would join all sales of a hot sku to every product that shares it.
Sales are deltas of a cumulative counter, so units sold from any point onwards equal the last reading minus
the reading before that point. All units are first valued at the monthly extract's price; each price change
then moves the remaining units from the old price to the new one. This needs only one lookup per change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_line_values
from merchflow.operators.joins import lookup_join
from merchflow.operators.ordered import with_previous_value
from merchflow.plans.catalogue.cleaning import clean_without_posts
from merchflow.plans.catalogue.products import merge
from merchflow.plans.updates.upserts import clean_erp_messages, clean_web_messages
from merchflow.sources.tables import Extracts, read_extracts, read_source
from merchflow.storage.scratch import materialise


def compute_sales_revenue(
    cleaned: Extracts, readings: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Compute units sold and revenue for each merged product with more than one counter reading.

    `readings` holds `counter` by sku and `price_changes` holds `price` by product. Both need `time` and `change_id`.
    """
    reading = F.struct("time", "change_id", "counter")
    reading_bounds = readings.groupBy("sku").agg(
        F.min(reading).alias("first"), F.max(reading).alias("last")
    )
    active_skus = cleaned.web.join(reading_bounds.where("first != last"), "sku")
    merged = merge(Extracts(cleaned.erp, cleaned.bridge, active_skus))
    active_products = materialise(
        merged.select("product_id", "sku", "price", "first", "last")
    )

    new_prices = price_changes.groupBy("product_id", "time").agg(
        F.max_by("price", "change_id").alias("new_price")
    )
    effective_changes = (
        lookup_join(
            with_previous_value(
                new_prices, "product_id", ["time"], "new_price", "old_price"
            ),
            active_products,
            ["product_id"],
        )
        .withColumn("old_price", F.coalesce("old_price", "price"))
        .where("time <= last.time AND new_price IS DISTINCT FROM old_price")
    )

    # A price change has a null counter, so it sorts before a reading at the same time and also applies to that sale.
    counters = readings.groupBy("sku", "time").agg(
        F.max_by("counter", "change_id").alias("counter")
    )
    timeline = effective_changes.unionByName(counters, allowMissingColumns=True)
    adjustments = (
        with_previous_value(
            timeline,
            "sku",
            ["time", "counter", "product_id"],
            "counter",
            "counter_before",
        )
        .where("product_id IS NOT NULL")
        .withColumn(
            "to_come",
            F.col("last.counter") - F.coalesce("counter_before", "first.counter"),
        )
        .selectExpr(
            "product_id",
            "stack(2, new_price, to_come, old_price, -to_come) AS (price, units)",
        )
    )
    return (
        active_products.selectExpr(
            "product_id", "price", "last.counter - first.counter AS units"
        )
        .unionByName(adjustments)
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units_sold"),
            sum_line_values(F.col("price"), F.col("units")).alias("revenue"),
        )
    )


def sales_at_price_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shop feed sales per product, valued at the ERP price in effect at the time of each sale.

    A sale is the delta in a sku's counter between consecutive product post updates. The monthly extract's
    price applies until the ERP feed changes it.
    """
    cleaned = clean_without_posts(read_extracts(spark, source_dir))
    readings = (
        clean_web_messages(read_source(spark, source_dir, "web_changes"))
        .where("post_type = 'product'")
        .selectExpr(
            "sku",
            "post_modified AS time",
            "change_id",
            "total_sales::bigint AS counter",
        )
    )
    price_changes = (
        clean_erp_messages(read_source(spark, source_dir, "erp_changes"))
        .where("NOT is_deleted")
        .selectExpr("product_id", "changed_at AS time", "change_id", "price")
    )
    return compute_sales_revenue(cleaned, readings.dropna(), price_changes.dropna())
