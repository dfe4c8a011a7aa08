"""Monthly sales metrics derived from the shop's cumulative sales counters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.money import line_value
from merchflow.operators.periods import build_calendar
from merchflow.plans.catalogue.cleaning import clean, build_listing
from merchflow.plans.catalogue.products import merge
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.sources.tables import read_archive, read_source


def compute_counter_deltas(listings: DataFrame) -> DataFrame:
    """Keep listings with a sales counter and add `units_sold`, the delta from the previous reading at `since_date`."""
    sku_window = Window.partitionBy("sku").orderBy(MONTH_COLUMN)
    counter = F.col("total_sales").cast("bigint")
    return listings.where("total_sales IS NOT NULL").withColumns(
        {
            "since_date": F.lag(MONTH_COLUMN).over(sku_window),
            "units_sold": counter - F.lag("total_sales").over(sku_window),
        }
    )


def compute_sales_rates(posts: DataFrame) -> DataFrame:
    """Return `counter`, `last_rise` and `monthly_units` for each SKU with a counter in the latest archived extract.

    `monthly_units` is the mean of the counter deltas, each divided by the months elapsed. Decreases do not reflect
    demand, and the increase after one is mostly a counter correction, so both are excluded. For a SKU absent from
    all earlier extracts, the whole counter is treated as sales since the previous extract. `monthly_units` is null
    if the SKU is not new and has no usable deltas.
    """
    sku_window = Window.partitionBy("sku").orderBy(MONTH_COLUMN)
    counter = F.col("total_sales")
    units = F.col("units_sold")
    is_latest = F.isnull("next_date")
    deltas = (
        compute_counter_deltas(
            build_listing(posts, [MONTH_COLUMN]).withColumn(
                "is_first", F.row_number().over(sku_window) == 1
            )
        )
        .withColumn(
            "follows_fall",
            F.lag(F.least(counter, units) < 0, default=False).over(sku_window),
        )
        .join(F.broadcast(build_calendar(posts, MONTH_COLUMN)), MONTH_COLUMN)
    )
    increase = F.when(
        (F.col("since_date") == F.col("previous_date")) & (units >= 0), units
    )
    is_new = is_latest & F.col("is_first") & (counter >= 0)
    is_valid_delta = (units >= 0) & ~F.col("follows_fall")
    demand = F.when(
        is_new,
        counter / F.months_between(MONTH_COLUMN, "previous_date", roundOff=False),
    )
    demand = demand.when(
        is_valid_delta,
        units / F.months_between(MONTH_COLUMN, "since_date", roundOff=False),
    )
    rates = deltas.groupBy("sku").agg(
        F.max(F.when(is_latest, counter)).cast("bigint").alias("counter"),
        F.max(F.when(is_latest, increase)).alias("last_rise"),
        F.avg(demand).alias("monthly_units"),
    )
    return rates.where("counter IS NOT NULL")


def monthly_sales_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute units sold and revenue per product and month, rather than the cumulative sales the close reports.

    Units are the delta of the SKU's counter since its previous reading, even if negative, and are valued at
    that month's price. A SKU's first reading produces no row.
    """
    cleaned = clean(read_archive(spark, source_dir), [MONTH_COLUMN])
    sales = compute_counter_deltas(cleaned.web).where("since_date IS NOT NULL")
    return (
        merge(cleaned._replace(web=sales), [MONTH_COLUMN])
        .select(MONTH_COLUMN, "product_id", "sku", "since_date", "units_sold", "price")
        .withColumn("period_revenue", line_value(F.col("price"), F.col("units_sold")))
    )


def sales_counter_falls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cumulative sales counters that decreased between archived readings, removing past sales from revenue.

    A decrease is classified as 'below_zero' if the new value is negative, 'reset' if the counter drops by more
    than half, and 'refund' otherwise.
    """
    deltas = compute_counter_deltas(
        build_listing(read_source(spark, source_dir, "web_archive"), [MONTH_COLUMN])
    )
    counter = F.col("total_sales")
    units_lost = -F.col("units_sold")
    decrease_type = (
        F.when(counter < 0, "below_zero")
        .when(units_lost > counter, "reset")
        .otherwise("refund")
    )
    return deltas.where("units_sold < 0").select(
        MONTH_COLUMN,
        "sku",
        "since_date",
        "total_sales",
        units_lost.alias("units_lost"),
        decrease_type.alias("fall_type"),
    )
