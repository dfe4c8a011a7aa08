"""Maintain each product's stockout periods from late and out-of-order ERP messages.

A late message can open, close or split any earlier period, so the full state history is stored, bucketed by product.
Each batch appends its states and recomputes periods only for the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.joins import lookup_join
from merchflow.operators.ordered import with_previous_value, with_running_sums
from merchflow.plans.catalogue.cleaning import clean_master
from merchflow.plans.updates.upserts import EXTRACT_CDC_DEFAULTS, clean_erp_messages
from merchflow.storage.buckets import BUCKET_COLUMN, Buckets
from merchflow.storage.partitioned import PartitionedTable
from merchflow.streaming.feeds import Intake, StreamJob


def derive_stock_states(erp_df: DataFrame) -> DataFrame:
    """Derive each ERP row's `state`: 'removed', 'out' or 'restocked'. Non-deleted rows with null stock are dropped."""
    stock = F.col("stock_quantity")
    state = (
        F.when(F.col("is_deleted"), "removed")
        .when(stock <= 0, "out")
        .when(stock > 0, "restocked")
    )
    return erp_df.select(
        "product_id", "changed_at", "change_id", state.alias("state")
    ).where("state IS NOT NULL")


def find_stockout_periods(states_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive 'out' states for each product. Repeated states have no effect.

    A product's history is unbounded, so states are scanned in balanced range partitions, not a per-product window.
    """
    order_columns = ["changed_at", "change_id"]
    is_out = F.col("state") == "out"
    lagged_df = with_previous_value(
        states_df, "product_id", order_columns, "state", "before"
    )
    transitions_df = lagged_df.where(is_out != F.col("before").eqNullSafe("out"))
    numbered_df, _ = with_running_sums(
        transitions_df, ["product_id", *order_columns], {"run": is_out.cast("int")}
    )
    runs_df = numbered_df.groupBy("product_id", "run").agg(
        F.max(F.when(is_out, F.col("changed_at"))).alias("started_at"),
        F.max(F.when(~is_out, F.col("changed_at"))).alias("ended_at"),
        F.max(F.when(~is_out, F.col("state"))).alias("end_reason"),
    )
    first_runs_df = runs_df.groupBy("product_id").agg(F.min("run").alias("first_run"))
    return lookup_join(runs_df, first_runs_df, ["product_id"]).selectExpr(
        "product_id",
        "int(run - first_run + 1) AS period_no",
        "started_at",
        "ended_at",
        "end_reason",
    )


def stream_stockout_periods(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Track when each product in the ERP feed goes out of stock, and when it is restocked or removed.

    Returns the `stockout_periods` table, which can be read between batches. `started_at` is null for periods
    already open in the monthly extract, and `ended_at` is null for ongoing periods.
    """
    job = StreamJob(spark, "stockout_periods", source_dir, output_dir, intake)
    buckets = Buckets.of(job.workspace, "stock_states", "product_id")
    states_table, periods_table = (
        PartitionedTable(job.workspace, name, BUCKET_COLUMN)
        for name in ("stock_states", "stockout_periods")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        states_table.append(buckets.deal(batch_df))
        history_df = (
            states_table.read()
            if batch_id <= 0
            else states_table.read().where(buckets.holding(batch_df))
        )
        periods_table.replace_found(
            buckets.deal(find_stockout_periods(history_df.drop(BUCKET_COLUMN)))
        )

    if not job.workspace.has(states_table.name):
        states_table.replace_found(
            buckets.deal(
                derive_stock_states(
                    clean_master(spark, source_dir).selectExpr(
                        "*", *EXTRACT_CDC_DEFAULTS
                    )
                )
            )
        )
    feed_df = job.open(
        "erp_changes",
        ["change_id", "product_id", "is_deleted", "stock_quantity", "changed_at"],
    )
    job.run(derive_stock_states(clean_erp_messages(feed_df)), process_batch)
    return periods_table.read().drop(BUCKET_COLUMN)
