"""Read access to job outputs, including while a streaming job is still writing."""

from pyspark.sql import SparkSession

from merchflow.errors import SourceError
from merchflow.plans.updates.live_revenue import live_revenue
from merchflow.plans.updates.upserts import ListingTable, MasterTable
from merchflow.storage.workspace import Workspace
from merchflow.streaming.catalogue import get_depot_master_table, streamed_listing
from merchflow.streaming.messages import get_feed_quality_table


def open_output(spark: SparkSession, output_dir: str) -> Workspace:
    """Open an output directory and register its incrementally updated tables by name, as of their latest batch."""
    workspace = Workspace(spark, output_dir)
    if not workspace.files.exists(workspace.root):
        raise SourceError(f"There is no output folder {output_dir}")
    incremental_tables = (
        MasterTable(workspace),
        ListingTable(workspace),
        live_revenue(workspace),
        get_depot_master_table(workspace),
        streamed_listing(workspace),
        get_feed_quality_table(workspace),
    )
    workspace.bind(
        {table.name: table.read() for table in incremental_tables if table.exists()}
    )
    return workspace
