"""Forecast next month's sales from the archived sales counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.plans.catalogue.cleaning import build_listing
from merchflow.plans.history.counters import compute_sales_rates
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.sources.tables import read_source


def forecast_sku_sales(
    spark: SparkSession, source_dir: str, backtest: bool = False
) -> DataFrame:
    """Forecast units per SKU for the month after the archive, alongside a previous-month baseline and actuals.

    Sales are modelled as Poisson counts with a constant rate. The forecast is the median, approximated as
    floor(rate + 1/3), because the median minimises absolute error. The current extract is used only for
    actuals. With `backtest`, the latest archived month is held out and forecast instead.
    """
    archive = read_source(spark, source_dir, "web_archive")
    if backtest:
        is_held_out = F.col(MONTH_COLUMN) == archive.agg(F.max(MONTH_COLUMN)).first()[0]
        archive, actuals = archive.where(~is_held_out), archive.where(is_held_out)
    else:
        actuals = read_source(spark, source_dir, "raw_web")
    return (
        compute_sales_rates(archive)
        .join(build_listing(actuals), "sku", "left")
        .select(
            "sku",
            F.zeroifnull("last_rise").alias("baseline_units"),
            (F.col("total_sales") - F.col("counter")).alias("actual_units"),
            F.floor(F.zeroifnull("monthly_units") + 1 / 3)
            .cast("double")
            .alias("forecast_units"),
        )
    )
