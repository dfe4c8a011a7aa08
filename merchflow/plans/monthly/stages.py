"""Entry points that run a single stage of the monthly close directly from the sources.

Upstream stages are computed but not stored, so only the requested stage's tables are written.
`expected` holds control metrics in the same format as `settings.CONTROL_METRICS`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_amounts
from merchflow.operators.checks import Checks, return_empty_on_check_failure
from merchflow.operators.ordered import number_records
from merchflow.operators.stacking import union_all
from merchflow.plans.catalogue.products import (
    REVENUE_COLUMNS,
    SEGMENT_COLUMNS,
    SEGMENT_INPUTS,
    is_premium,
    read_products_with_spread,
    build_product_schema,
    with_revenue,
)
from merchflow.plans.monthly import deliverables
from merchflow.plans.monthly.close import (
    MonthlyClose,
    build_clean_tables,
    build_segment_tables,
)
from merchflow.plans.monthly.deliverables import OUTPUTS, SEGMENT_TABLES, Summary
from merchflow.session import run_concurrently, create_small_df
from merchflow.sources.tables import EXTRACT_NAMES, read_extracts, get_source_key
from merchflow.storage.workspace import Workspace

ExpectedMetrics = Mapping[str, float] | None

_CLEAN_TABLES_BY_SOURCE = {
    "raw_erp": ["erp_clean"],
    "raw_liaison": ["liaison_clean"],
    "raw_web": ["web_without_missing_sku", "web_clean"],
}


def open_close(
    spark: SparkSession, output_dir: str | None, expected: ExpectedMetrics
) -> MonthlyClose:
    """Create a `MonthlyClose` in `output_dir` with the default checks and any `expected` metrics."""
    return MonthlyClose(Workspace(spark, output_dir), Checks(expected or {}))


def load_staging(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Overwrite the staging tables with the three extracts and check that every row was loaded.

    The only transformation is converting blanks to null. Returns each table's row, column and null counts.
    """
    pipeline = open_close(spark, output_dir, expected)
    pipeline.load(source_dir)
    stats = [
        (table.name, table.rows, len(table.figures), sum(table.figures.values()))
        for table in map(pipeline.workspace.record, EXTRACT_NAMES)
    ]
    return create_small_df(
        spark,
        stats,
        "table_name string, row_count bigint, column_count int, null_cells bigint",
    )


def clean_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Write the four cleaned tables and reconcile their row counts with the sources.

    Returns each table's source row count, broken down into rows with a missing key, rows dropped as
    duplicates, and rows written.
    """
    pipeline = open_close(spark, output_dir, expected)
    workspace = pipeline.workspace
    workspace.bind(dict(zip(EXTRACT_NAMES, read_extracts(spark, source_dir))))
    pipeline.clean()

    def count_rows(source: str, tables: list[str]) -> DataFrame:
        source_counts = (
            workspace.read(source)
            .agg(F.count("*"), F.count(get_source_key(source)))
            .toDF("source_rows", "keyed")
        )
        clean_counts = F.map_from_arrays(
            F.lit(tables),
            F.lit(list(map(workspace.count, tables))).cast("array<bigint>"),
        )
        return source_counts.select(
            "*", F.explode(clean_counts).alias("table_name", "row_count")
        )

    return union_all(
        count_rows(source, tables) for source, tables in _CLEAN_TABLES_BY_SOURCE.items()
    ).selectExpr(
        "table_name",
        "source_rows",
        "source_rows - keyed AS missing_key_rows",
        "keyed - row_count AS repeated_key_rows",
        "row_count",
    )


@return_empty_on_check_failure(build_product_schema(REVENUE_COLUMNS))
def merge_and_compute_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Write the merged products, revenue by product and total revenue.

    Returns revenue by product, or an empty DataFrame if products share a SKU or an expected metric does not match.
    """
    pipeline = open_close(spark, output_dir, expected)
    pipeline.workspace.bind(build_clean_tables(read_extracts(spark, source_dir)))
    pipeline.merge()
    return pipeline.workspace.read("revenue_by_product")


@return_empty_on_check_failure(build_product_schema(SEGMENT_COLUMNS))
def segment_by_price_zscore(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Split products into premium and ordinary segments by price z-score and write both tables.

    Returns the union of both tables with their z-scores. The result is empty if there are no prices to score,
    all prices are equal or an expected metric does not match.
    """
    pipeline = open_close(spark, output_dir, expected)
    products, price_stats = read_products_with_spread(spark, source_dir, SEGMENT_INPUTS)
    pipeline.workspace.bind({"products_merged": products})
    pipeline.segment(price_stats)
    return union_all(map(pipeline.workspace.read, SEGMENT_TABLES))


def _prepare_for_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    expected: ExpectedMetrics,
) -> MonthlyClose:
    pipeline = open_close(spark, output_dir, expected)
    products, price_stats = read_products_with_spread(spark, source_dir, SEGMENT_INPUTS)
    revenue = with_revenue(products).select(*REVENUE_COLUMNS)
    total = revenue.agg(sum_amounts(F.col("revenue")).alias("total_revenue"))
    pipeline.workspace.bind(
        {
            "revenue_by_product": revenue,
            "total_revenue": total,
            **build_segment_tables(products, price_stats),
        }
    )
    return pipeline


def export_deliverables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Publish the revenue report and both segment files.

    Returns the report summary: total revenue and the total, premium and ordinary product counts.
    """
    pipeline = _prepare_for_export(spark, source_dir, output_dir, expected)
    pipeline.export()
    return pipeline.workspace.read(OUTPUTS["summary"])


def verify_outputs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the outputs and verify their row counts by reading the files back.

    Returns the written and read row counts for each output. Fails if an output is missing or the counts differ.
    """
    return _prepare_for_export(spark, source_dir, output_dir, None).export()


def export_revenue_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the revenue report: the summary and the products sorted by revenue descending.

    Returns the products with `record_no`, their row position in the output files.
    """
    workspace = Workspace(spark, output_dir)
    revenue, price_stats = read_products_with_spread(spark, source_dir, REVENUE_COLUMNS)
    metrics = revenue.agg(
        sum_amounts(F.col("revenue")), F.count_if(is_premium(price_stats))
    )
    workspace.discard([OUTPUTS["summary"]])
    report, (total, premium_count) = run_concurrently(
        spark, [partial(deliverables.write_revenue, workspace, revenue), metrics.first]
    )
    summary = deliverables.write_summary(
        workspace,
        Summary(total, report.rows, premium_count, report.rows - premium_count),
    )
    workspace.commit([report, summary])
    return number_records(workspace.open(report), "record_no")


def export_segment_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the premium and ordinary segments, as delimited text sorted by price descending.

    Returns the rows read back from the files, with `record_no` giving their position within the segment.
    """
    workspace = Workspace(spark, output_dir)
    segments = build_segment_tables(
        *read_products_with_spread(spark, source_dir, SEGMENT_INPUTS)
    )

    def publish_segment(name: str) -> DataFrame:
        metadata = deliverables.write_segment(workspace, name, segments[name])
        workspace.commit([metadata])
        return number_records(workspace.open(metadata), "record_no")

    return union_all(
        run_concurrently(spark, [partial(publish_segment, name) for name in segments])
    )
