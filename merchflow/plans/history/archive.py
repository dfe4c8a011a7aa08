"""Archive monthly extracts for the history jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.stacking import union_with_label
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.plans.settings import CURRENT_EXTRACT_DATE
from merchflow.session import run_concurrently
from merchflow.sources.schemas import SCHEMAS
from merchflow.sources.tables import (
    ARCHIVE_NAMES,
    has_source,
    read_validated_extracts,
    read_source,
)
from merchflow.storage.partitioned import PartitionedTable
from merchflow.storage.workspace import Workspace


def archive_extracts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    extract_date: date = CURRENT_EXTRACT_DATE,
) -> DataFrame:
    """Add the three current extracts, uncleaned, to the archive that the other history jobs read.

    Archive tables are written in the source format, partitioned by month, so `output_dir` can be used as a
    source directory. Missing months are first backfilled from the archive in `source_dir`, which is not
    modified. Rerunning for the same date overwrites its partition. Returns the row count per source and month.
    """
    workspace = Workspace(spark, output_dir)

    def archive_extract(table_name: str, extract_df: DataFrame) -> DataFrame:
        table = PartitionedTable(workspace, f"{table_name}.parquet", MONTH_COLUMN)
        if has_source(spark, source_dir, table_name):
            table.add_missing(
                read_source(spark, source_dir, table_name).where(
                    F.col(MONTH_COLUMN) != extract_date
                )
            )
        table.replace(
            extract_date,
            extract_df.select(
                [column for column in SCHEMAS[table_name] if column != MONTH_COLUMN]
            ),
        )
        return table.read().groupBy(MONTH_COLUMN).agg(F.count("*").alias("row_count"))

    extracts = zip(ARCHIVE_NAMES, read_validated_extracts(spark, source_dir))
    row_count_dfs = run_concurrently(
        spark, [partial(archive_extract, name, df) for name, df in extracts]
    )
    return union_with_label(dict(zip(ARCHIVE_NAMES, row_count_dfs)), "source_name")
