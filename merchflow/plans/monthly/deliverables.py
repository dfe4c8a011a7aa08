"""Monthly close outputs: a two-part revenue report and one set of delimited files per segment.

Sorted outputs are range-partitioned, so reading the files in name order gives the global sort order
without any single task having to hold the full dataset.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from merchflow.operators.checks import Checks, StageValidator
from merchflow.operators.ordered import sort_for_write
from merchflow.plans.catalogue.products import ranking_order, with_revenue
from merchflow.session import run_concurrently, create_small_df
from merchflow.storage.delimited import read_delimited
from merchflow.storage.workspace import TableMetadata, Workspace

SEGMENT_TABLES = ("premium_wines", "ordinary_wines")

# Output paths, relative to the workspace root.
OUTPUTS = {
    "summary": "revenue_report/summary",
    "revenue_by_product": "revenue_report/revenue_by_product",
    "premium_wines": "segment_files/premium_wines",
    "ordinary_wines": "segment_files/ordinary_wines",
}


class Summary(NamedTuple):
    """Summary metrics for the revenue report, in output order."""

    total_revenue: float | None
    products_count: int
    premium_wines_count: int
    ordinary_wines_count: int


def write_summary(
    workspace: Workspace, summary: Summary, as_text: bool = False
) -> TableMetadata:
    """Write the four summary metrics to a single file."""
    summary_df = create_small_df(
        workspace.spark, summary._asdict().items(), "indicator string, value double"
    )
    return workspace.write(
        OUTPUTS["summary"], summary_df.coalesce(1), delimited=as_text
    )


def write_revenue(
    workspace: Workspace, rows: DataFrame, as_text: bool = False
) -> TableMetadata:
    """Write the per-product report, sorted by revenue descending."""
    sorted_df = sort_for_write(rows, ranking_order("revenue"))
    return workspace.write(OUTPUTS["revenue_by_product"], sorted_df, delimited=as_text)


def write_segment(workspace: Workspace, segment: str, rows: DataFrame) -> TableMetadata:
    """Write one of `SEGMENT_TABLES` as delimited text, sorted by price descending."""
    return workspace.write(
        OUTPUTS[segment], sort_for_write(rows, ranking_order("price")), delimited=True
    )


def verify(
    workspace: Workspace, records: Iterable[TableMetadata] | None = None
) -> DataFrame:
    """Read back each output and fail if it is missing or its row count differs from the count written.

    `records` is the metadata of newly written outputs, and defaults to that of the workspace's published outputs.
    """
    metadata = {
        table.name: table
        for table in records or filter(None, map(workspace.record, OUTPUTS.values()))
    }

    def check_output(
        output: str, name: str
    ) -> tuple[str, bool, int | None, int | None]:
        if name not in metadata or not workspace.files.exists(workspace.path(name)):
            return output, False, None, None
        return output, True, metadata[name].rows, workspace.open(metadata[name]).count()

    results = run_concurrently(
        workspace.spark,
        [partial(check_output, output, name) for output, name in OUTPUTS.items()],
    )
    validator = StageValidator("export", Checks())
    for output, is_present, rows_written, rows_read in results:
        validator.require(
            f"{output}_present",
            is_present,
            "its files",
            "some" if is_present else "none",
        )
        validator.require(
            f"{output}_records", rows_read == rows_written, rows_written, rows_read
        )
    validator.enforce()
    schema = (
        "output_name string, is_present boolean, rows_written bigint, rows_read bigint"
    )
    return create_small_df(workspace.spark, results, schema)


def published_products(workspace: Workspace) -> DataFrame:
    """Return the union of both segment outputs, with revenue computed from price and sales."""
    premium, ordinary = (workspace.read(OUTPUTS[name]) for name in SEGMENT_TABLES)
    *product_cols, zscore_col, flag_col = premium.columns
    return with_revenue(premium.unionByName(ordinary)).select(
        *product_cols, "revenue", zscore_col, flag_col
    )


def count_published(workspace: Workspace, output: str) -> int | None:
    """Count the rows in one of `OUTPUTS` directly from its files, or return None if there are no files."""
    path = workspace.path(OUTPUTS[output])
    if not (file_names := workspace.files.names(path)):
        return None
    is_csv = any(name.endswith(".csv") for name in file_names)
    return (
        read_delimited(workspace.spark, path)
        if is_csv
        else workspace.spark.read.parquet(path)
    ).count()
