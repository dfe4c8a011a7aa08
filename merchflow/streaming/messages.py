"""Streaming jobs that deduplicate redelivered messages to process each message exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import has_key
from merchflow.operators.joins import lookup_join
from merchflow.operators.scoring import Spread, spread_aggregates
from merchflow.plans.catalogue.products import is_premium, read_prices, segment_name
from merchflow.plans.updates.upserts import clean_erp_messages
from merchflow.session import run_concurrently
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.message_log import MessageLog
from merchflow.storage.workspace import Workspace
from merchflow.streaming.feeds import Intake, StreamJob

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_MESSAGE_COUNT_COLUMNS = ["messages", "missing_sku", "undated", "late_messages"]


def stream_land_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Ingest each ERP feed message exactly once, even if it arrives late or is redelivered.

    Returns the `landed_changes` table. Messages with a null `product_id` go to `quarantined_changes`.
    """
    job = StreamJob(spark, "landed_changes", source_dir, output_dir, intake)
    landed_log = MessageLog(job.workspace, "landed_changes", "change_id", "sent_at")
    quarantine_log = MessageLog(
        job.workspace, "quarantined_changes", "change_id", "sent_at"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dedup_scope = landed_log.near(batch_df)
        valid_df = clean_erp_messages(batch_df)
        missing_key_df = batch_df.where("product_id IS NULL")
        run_concurrently(
            spark,
            [
                lambda: landed_log.append(valid_df, dedup_scope),
                lambda: quarantine_log.append(missing_key_df, dedup_scope),
            ],
        )

    job.run(job.open("erp_changes"), process_batch)
    return landed_log.read()


def _sum_per_hour(rows: DataFrame) -> DataFrame:
    count_columns = ["deliveries", *_MESSAGE_COUNT_COLUMNS]
    return rows.groupBy("hour_start").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )


def get_feed_quality_table(workspace: Workspace) -> KeyedTable:
    """Return the table of hourly shop feed counts, which each batch increments."""
    return KeyedTable(workspace, "feed_quality", "hour_start", _sum_per_hour)


def stream_feed_quality(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Track hourly volume and data quality metrics for the shop feed.

    Returns the `feed_quality` table. For each hour of `sent_at`, it counts deliveries, distinct messages, and the
    distinct messages that have no SKU, have no `post_modified`, or were sent more than a day after `post_modified`.
    """
    job = StreamJob(spark, "feed_quality", source_dir, output_dir, intake)
    seen_log = MessageLog(job.workspace, "seen_web_messages", "change_id", "hour_start")
    quality_table = get_feed_quality_table(job.workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_scope = seen_log.near(batch_df)
        seen_log.append(batch_df.withColumn("batch_no", F.lit(batch_id)), dedup_scope)
        new_messages_df = (
            seen_log.read(dedup_scope)
            .where(F.col("batch_no") == batch_id)
            .select("hour_start", *_MESSAGE_COUNT_COLUMNS)
        )
        deliveries_df = batch_df.selectExpr("hour_start", "1 AS deliveries")
        quality_table.apply(
            deliveries_df.unionByName(new_messages_df, allowMissingColumns=True),
            batch_id,
        )

    # Build from the date and hour because `date_trunc` would convert through the session time zone.
    hour_start = F.col("sent_at").cast("date").cast(
        "timestamp_ntz"
    ) + F.make_dt_interval(hours=F.hour("sent_at"))
    is_late = F.col("sent_at") > F.col("post_modified") + F.expr(LATENESS_THRESHOLD)
    conditions = (F.lit(True), ~has_key("sku"), F.isnull("post_modified"), is_late)
    flag_columns = [
        condition.cast("int").alias(name)
        for name, condition in zip(_MESSAGE_COUNT_COLUMNS, conditions)
    ]
    feed_df = job.open("web_changes", ["change_id", "sku", "post_modified", "sent_at"])
    job.run(
        feed_df.select("change_id", hour_start.alias("hour_start"), *flag_columns),
        process_batch,
    )
    return quality_table.read()


def stream_premium_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Emit an alert for each price change that moves a product across the monthly premium threshold.

    Returns the `premium_alerts` table, deduplicated by `change_id`. The first run snapshots the
    monthly prices so that a restart uses the same threshold.
    """
    job = StreamJob(spark, "premium_alerts", source_dir, output_dir, intake)
    workspace = job.workspace
    if not workspace.has("monthly_prices"):
        snapshot_df = read_prices(spark, source_dir).withColumnRenamed(
            "price", "monthly_price"
        )
        workspace.commit(
            [
                workspace.write(
                    "monthly_prices", snapshot_df, spread_aggregates("monthly_price")
                )
            ]
        )
    monthly_prices_df = workspace.read("monthly_prices")
    price_stats = Spread(**workspace.record("monthly_prices").figures)
    was_premium = is_premium(price_stats, price="monthly_price")
    now_premium = is_premium(price_stats, price="new_price")
    alert_log = MessageLog(workspace, "premium_alerts", "change_id", "changed_at")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        alerts_df = (
            lookup_join(batch_df, monthly_prices_df, ["product_id"])
            .where(was_premium != now_premium)
            .select(
                "change_id", "product_id", "changed_at", "monthly_price", "new_price"
            )
            .withColumn("new_segment", segment_name(now_premium))
        )
        alert_log.append(alerts_df, alert_log.near(batch_df))

    feed_df = clean_erp_messages(
        job.open(
            "erp_changes",
            ["change_id", "product_id", "is_deleted", "price", "changed_at"],
        )
    )
    job.run(
        feed_df.where("price IS NOT NULL AND NOT is_deleted").withColumnRenamed(
            "price", "new_price"
        ),
        process_batch,
    )
    return alert_log.read()
