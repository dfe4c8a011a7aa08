"""Streaming jobs that incrementally build the product master and the listing from out-of-order rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.dedup import keep_best_and_count
from merchflow.operators.profile import blanks_to_null
from merchflow.plans.catalogue.cleaning import (
    arrival_priority,
    filter_posts_with_sku,
    post_rank,
)
from merchflow.session import cached, run_concurrently
from merchflow.sources.erp_lines import (
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from merchflow.sources.schemas import ERP_COLUMNS
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.partitioned import PartitionedTable
from merchflow.storage.workspace import Workspace
from merchflow.streaming.feeds import Intake, StreamJob

STREAMED_COLUMNS = [
    "sku",
    "row_no",
    "post_type",
    "post_title",
    "total_sales",
    "post_modified",
]


def get_depot_master_table(workspace: Workspace) -> KeyedTable:
    """Return the table holding each product's earliest valid line and its `accepted_lines` count."""
    deduplicate = partial(
        keep_best_and_count,
        key="product_id",
        rank=arrival_priority(),
        count="accepted_lines",
    )
    return KeyedTable(workspace, "depot_master", "product_id", deduplicate)


def streamed_listing(workspace: Workspace) -> KeyedTable:
    """Return the table holding each SKU's top-ranked post so far and its `rows_seen` count."""
    deduplicate = partial(
        keep_best_and_count, key="sku", rank=post_rank(), count="rows_seen"
    )
    return KeyedTable(workspace, "streamed_listing", "sku", deduplicate)


def stream_ingest_erp_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain a product master from the valid lines of incoming ERP files.

    Returns `depot_master`: each product's earliest valid line and its count of valid lines. Malformed
    lines are written to `depot_quarantine` exactly once.
    """
    job = StreamJob(spark, "depot_master", source_dir, output_dir, intake)
    master_table = get_depot_master_table(job.workspace)
    quarantine_table = PartitionedTable(job.workspace, "depot_quarantine", "batch_no")

    def process_batch(lines_df: DataFrame, batch_no: int) -> None:
        with cached(parse_lines(lines_df)) as parsed_df:
            valid_df = (
                get_accepted_rows(parsed_df)
                .where("product_id IS NOT NULL")
                .withColumn("accepted_lines", F.lit(1))
            )
            write_rejected = partial(
                quarantine_table.replace, batch_no, get_rejected_lines(parsed_df)
            )
            run_concurrently(
                spark, [partial(master_table.apply, valid_df, batch_no), write_rejected]
            )

    job.run(job.open("erp_files"), process_batch)
    return master_table.read().select(*ERP_COLUMNS, "file_name", "accepted_lines")


def stream_clean_listing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Deduplicate a stream of posts by SKU, keeping the top-ranked post regardless of arrival order.

    Returns `streamed_listing`, which includes each SKU's post count and can be read between batches.
    """
    job = StreamJob(spark, "streamed_listing", source_dir, output_dir, intake)
    listing_table = streamed_listing(job.workspace)

    def process_batch(posts_df: DataFrame, batch_no: int) -> None:
        cleaned_df = blanks_to_null(
            filter_posts_with_sku(posts_df.select(*STREAMED_COLUMNS))
        )
        listing_table.apply(cleaned_df.withColumn("rows_seen", F.lit(1)), batch_no)

    job.run(job.open("raw_web", STREAMED_COLUMNS), process_batch)
    return listing_table.read()
