"""Purchase cost reports: gross margin, stock movement valuation and cost pass-through.

A product has at most one cost and one selling price per calendar day, so per-product histories stay small.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.money import to_cents, cents_to_euros, line_value, sum_amounts
from merchflow.operators.dedup import keep_first
from merchflow.operators.profile import blanks_to_null
from merchflow.operators.scoring import materialise_with_spread
from merchflow.plans.catalogue.cleaning import clean, build_master
from merchflow.plans.catalogue.products import is_premium, merge, revenue, segment_name
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.plans.settings import CURRENT_EXTRACT_DATE
from merchflow.sources.tables import read_archive, read_extracts, read_source

_AMOUNT_COLUMNS = ("revenue", "purchase_cost", "gross_margin")


def _read_quoted_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the purchase price lists, dropping rows without a product ID or price."""
    purchase_prices = read_source(spark, source_dir, "purchase_prices").where(
        "product_id IS NOT NULL"
    )
    return blanks_to_null(purchase_prices).where("purchase_price IS NOT NULL")


def _read_monthly_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first quoted `cost` for each product and `price_month`."""
    grouped = _read_quoted_costs(spark, source_dir).groupBy("product_id", "price_month")
    return grouped.agg(F.min_by("purchase_price", "row_no").alias("cost"))


def gross_margin_by_segment(
    spark: SparkSession, source_dir: str, as_of: date = CURRENT_EXTRACT_DATE
) -> DataFrame:
    """Compute gross margin (revenue minus purchase cost) for each merged product and each price segment.

    All units are costed at the product's latest purchase price on or before `as_of`. Segment subtotal rows have
    a null `product_id` and include only products with a non-null margin, so that the three amounts reconcile.
    """
    effective_costs = _read_quoted_costs(spark, source_dir).where(
        F.col("price_month") <= as_of
    )
    latest_costs = keep_first(
        effective_costs, ["product_id"], [F.desc("price_month"), "row_no"]
    )
    cleaned = clean(read_extracts(spark, source_dir))
    merged = merge(
        cleaned._replace(erp=cleaned.erp.join(latest_costs, "product_id", "left"))
    )
    cost = line_value(F.col("purchase_price"), F.col("total_sales")).alias(
        "purchase_cost"
    )
    products, price_stats = materialise_with_spread(
        merged.select("product_id", "price", revenue().alias("revenue"), cost), "price"
    )

    margin = cents_to_euros(
        to_cents(F.col("revenue")) - to_cents(F.col("purchase_cost"))
    )
    product_margins = products.withColumns(
        {"segment": segment_name(is_premium(price_stats)), "gross_margin": margin}
    )
    agg_exprs = [
        sum_amounts(F.when(F.isnotnull("gross_margin"), F.col(name))).alias(name)
        for name in _AMOUNT_COLUMNS
    ]
    subtotals = product_margins.groupBy("segment").agg(*agg_exprs)
    return product_margins.select(
        "segment", "product_id", *_AMOUNT_COLUMNS
    ).unionByName(subtotals, allowMissingColumns=True)


def stock_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile ERP stock with shop sales month over month to derive receipts and shrinkage.

    `net_receipts` is the change in stock plus the units sold since the previous snapshot of the same product and SKU.
    It is valued at the purchase price in effect at the time. A negative value means stock left without a sale.
    """
    snapshots = merge(
        clean(read_archive(spark, source_dir), [MONTH_COLUMN]), [MONTH_COLUMN]
    ).selectExpr(
        MONTH_COLUMN,
        "product_id",
        "sku",
        "stock_quantity AS closing_stock",
        "bigint(total_sales) AS counter",
    )
    costs = _read_monthly_costs(spark, source_dir).withColumnRenamed(
        "price_month", MONTH_COLUMN
    )
    cost_month = F.when(F.isnotnull("cost"), F.col(MONTH_COLUMN))
    latest_cost = F.max_by("cost", cost_month).over(
        Window.partitionBy("product_id").orderBy(MONTH_COLUMN)
    )
    with_costs = (
        snapshots.dropna()
        .unionByName(costs, allowMissingColumns=True)
        .withColumn("cost", latest_cost)
    )

    history_window = Window.partitionBy("product_id", "sku").orderBy(MONTH_COLUMN)
    movements = with_costs.where("sku IS NOT NULL").select(
        MONTH_COLUMN,
        "product_id",
        "sku",
        F.lag(MONTH_COLUMN).over(history_window).alias("since_date"),
        F.lag("closing_stock").over(history_window).alias("opening_stock"),
        "closing_stock",
        (F.col("counter") - F.lag("counter").over(history_window)).alias("units_sold"),
        "cost",
    )
    net_receipts = F.expr("units_sold + closing_stock - opening_stock")
    receipt_cols = {
        "net_receipts": net_receipts,
        "receipts_value": line_value(F.col("cost"), net_receipts),
    }
    return (
        movements.where("since_date IS NOT NULL").withColumns(receipt_cols).drop("cost")
    )


def cost_pass_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report purchase cost increases and when, if ever, each was passed through to the selling price.

    `followed_on` is the date of the first archived extract, in or after the month of the increase, whose price
    exceeds `price_before`, the last price before that month. Non-positive costs and prices are ignored.
    """
    costs = (
        _read_monthly_costs(spark, source_dir)
        .where("cost > 0")
        .withColumnRenamed("cost", "new_cost")
    )
    old_cost = F.lag("new_cost").over(
        Window.partitionBy("product_id").orderBy("price_month")
    )
    cost_increases = costs.withColumn("old_cost", old_cost).where("new_cost > old_cost")
    selling_prices = build_master(
        read_source(spark, source_dir, "erp_archive"), [MONTH_COLUMN]
    ).where("price > 0")
    price_history = selling_prices.groupBy("product_id").agg(
        F.collect_list(F.struct(MONTH_COLUMN, "price")).alias("prices")
    )

    month = F.col("price_month")
    old_price = F.col("price_before")
    entry_before = F.array_max(F.filter("prices", lambda x: x[MONTH_COLUMN] < month))
    entry_after = F.array_min(
        F.filter(
            "prices", lambda x: (x[MONTH_COLUMN] >= month) & (x["price"] > old_price)
        )
    )
    return (
        cost_increases.join(price_history, "product_id", "left")
        .select(
            "product_id",
            month,
            "old_cost",
            "new_cost",
            entry_before["price"].alias("price_before"),
            "prices",
        )
        .withColumns(
            {
                "followed_on": entry_after[MONTH_COLUMN],
                "price_after": entry_after["price"],
            }
        )
        .drop("prices")
    )
