"""Change detection between consecutive ERP extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.periods import (
    build_calendar,
    align_snapshots,
    build_validity_periods,
)
from merchflow.plans.catalogue.cleaning import clean_master, build_master
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.sources.schemas import ERP_VALUE_COLUMNS
from merchflow.sources.tables import read_source


def master_changes_since_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products 'added', 'removed' or 'changed' between the latest archived ERP extract and the current one.

    Each row holds the old and new values, so applying the changes to the old master reproduces the new one.
    """
    archive = read_source(spark, source_dir, "erp_archive")
    latest_extract = archive.where(
        F.col(MONTH_COLUMN) == archive.agg(F.max(MONTH_COLUMN)).scalar()
    )
    aligned = align_snapshots(
        build_master(latest_extract),
        clean_master(spark, source_dir),
        ["product_id"],
        ERP_VALUE_COLUMNS,
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ERP_VALUE_COLUMNS
        for side in ("old", "new")
    ]
    return aligned.where("old IS DISTINCT FROM new").select(
        "product_id", change_type.alias("change_type"), *value_columns
    )


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history per product, for point-in-time lookups on any archived date.

    A validity period ends at the first extract where the price changes or the product is missing. `valid_to` is
    exclusive, and null for a price that is still current.
    """
    archive = read_source(spark, source_dir, "erp_archive")
    return build_validity_periods(
        build_master(archive, [MONTH_COLUMN]),
        "product_id",
        MONTH_COLUMN,
        "price",
        build_calendar(archive, MONTH_COLUMN),
    )


def mistyped_prices(
    spark: SparkSession, source_dir: str, tolerance: float = 1.5
) -> DataFrame:
    """Detect current ERP prices that appear to have a misplaced decimal point.

    A single tenfold price inflates revenue and shifts the premium cutoff for all products. `usual_price` is the
    median of the product's archived prices. A price is reported if shifting its decimal point back by
    `shifted_places` gives a `suggested_price` within a factor of `tolerance` of that median.
    """
    archived = build_master(
        read_source(spark, source_dir, "erp_archive"), [MONTH_COLUMN]
    ).where("price > 0")
    sorted_prices = F.sort_array(F.collect_list("price"))
    month_count = F.count("*")
    median_prices = archived.groupBy("product_id").agg(
        F.get(sorted_prices, ((month_count - 1) / 2).cast("int")).alias("usual_price"),
        month_count.alias("months_seen"),
    )
    price = F.col("price")
    decimal_shift = F.col("shifted_places")
    suggested_price = F.when(
        decimal_shift > 0, price / F.pow(10, decimal_shift)
    ).otherwise(price * F.pow(10, -decimal_shift))
    return (
        clean_master(spark, source_dir)
        .where("price > 0")
        .select("product_id", "price")
        .join(median_prices, "product_id")
        .withColumn(
            "shifted_places",
            F.rint(F.log10(price / F.col("usual_price"))).try_cast("int"),
        )
        .withColumn("suggested_price", suggested_price)
        .where(
            (decimal_shift != 0)
            & (F.col("suggested_price") / F.col("usual_price")).between(
                1 / tolerance, tolerance
            )
        )
    )
