"""Summary KPIs, updated incrementally between monthly runs.

Any price change shifts the premium threshold, so segment sizes cannot be maintained as running counts. The job
maintains a histogram of product counts and revenue by price instead. Each batch applies deltas only for the
products it changes, and the KPIs are computed from the histogram rather than from the full catalogue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import to_cents, cents_to_euros
from merchflow.operators.scoring import Spread
from merchflow.plans.catalogue.cleaning import clean
from merchflow.plans.catalogue.products import is_premium
from merchflow.plans.updates.live_revenue import LiveRevenue
from merchflow.session import run_concurrently
from merchflow.sources.tables import read_extracts
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.partitioned import PartitionedTable
from merchflow.streaming.feeds import Intake, StreamJob

# The columns of each feed that are needed to compute the KPIs.
_FEEDS = {
    "erp_changes": ["change_id", "product_id", "is_deleted", "price", "changed_at"],
    "web_changes": ["change_id", "sku", "post_type", "total_sales", "post_modified"],
}


def _compute_price_level_deltas(products_df: DataFrame) -> DataFrame:
    """Return each product's delta to its price level: an addition if `sign` is 1, a retraction if it is -1."""
    sign = F.col("sign").cast("bigint")
    return products_df.select(
        "price",
        sign.alias("products"),
        F.when(F.isnotnull("revenue"), sign).alias("earners"),
        to_cents(sign * F.col("revenue")).alias("revenue_cents"),
    )


def _sum_per_price(rows: DataFrame) -> DataFrame:
    return rows.groupBy("price").agg(
        *[F.sum(name).alias(name) for name in ("products", "earners", "revenue_cents")]
    )


def _summarise_price_levels(levels_df: DataFrame) -> DataFrame:
    non_empty_df = levels_df.where("products > 0")
    premium = is_premium(
        Spread.of_histogram(
            non_empty_df.where("price IS NOT NULL"), "price", "products"
        )
    )

    def count_products_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("products"))))

    return non_empty_df.agg(
        F.when(F.sum("earners") > 0, cents_to_euros(F.sum("revenue_cents"))).alias(
            "total_revenue"
        ),
        F.zeroifnull(F.sum("products")).alias("products_count"),
        count_products_where(premium).alias("premium_count"),
        count_products_where(~premium).alias("ordinary_count"),
    )


def stream_live_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain total revenue and segment sizes from the combined ERP and shop change feeds.

    Bootstraps from the monthly extracts and adds one row of KPIs to `live_kpis` after each batch.
    Returns the latest row, which matches a monthly close of the extracts with all messages applied.
    """
    job = StreamJob(spark, "live_kpis", source_dir, output_dir, intake)
    live_revenue = LiveRevenue(job.workspace, "live_kpi_products")
    levels_table = KeyedTable(
        job.workspace, "live_price_levels", "price", _sum_per_price, snapshot_every=1
    )
    kpi_table = PartitionedTable(job.workspace, "live_kpis", "batch_no")

    def bootstrap_from_extracts() -> None:
        if not live_revenue.exists():
            live_revenue.start_from(clean(read_extracts(spark, source_dir)))
        if not levels_table.exists():
            levels_table.reset(
                _sum_per_price(
                    _compute_price_level_deltas(
                        live_revenue.read().withColumn("sign", F.lit(1))
                    )
                )
            )

    def read_feeds() -> DataFrame:
        erp_df, web_df = (
            job.open(feed, columns).select(F.struct("*").alias(feed))
            for feed, columns in _FEEDS.items()
        )
        return erp_df.unionByName(web_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        erp_changes_df, web_changes_df = (
            batch_df.where(F.isnotnull(feed)).select(f"{feed}.*") for feed in _FEEDS
        )
        updated_df = live_revenue.apply_messages(
            erp_changes_df, web_changes_df, batch_no
        )
        deltas_df = updated_df.selectExpr(
            "stack(2, -1, old, 1, new) AS (sign, earnings)"
        ).where("earnings IS NOT NULL")
        levels_table.apply(
            _compute_price_level_deltas(deltas_df.select("sign", "earnings.*")),
            batch_no,
        )
        kpi_table.replace(batch_no, _summarise_price_levels(levels_table.read()))

    _, stream_df = run_concurrently(spark, [bootstrap_from_extracts, read_feeds])
    job.run(stream_df, process_batch)
    return kpi_table.read().orderBy(F.desc("batch_no")).limit(1).drop("batch_no")
