"""End-to-end monthly close, plus failure and recovery simulations. Simulations reject a directory already in use."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from merchflow.errors import CheckFailedError, MissingTablesError
from merchflow.operators.checks import NO_CHECKS, Checks, return_empty_on_check_failure
from merchflow.plans.catalogue.products import SEGMENT_INPUTS, build_product_schema
from merchflow.plans.monthly.close import EXPORT_INPUTS, STAGES, MonthlyClose
from merchflow.plans.monthly.deliverables import (
    SEGMENT_TABLES,
    count_published,
    published_products,
)
from merchflow.plans.monthly.stages import ExpectedMetrics, open_close
from merchflow.plans.settings import CONTROL_METRICS
from merchflow.session import run_concurrently, create_small_df
from merchflow.storage.workspace import Workspace

log = logging.getLogger(__name__)


@return_empty_on_check_failure(
    build_product_schema([*SEGMENT_INPUTS, "revenue", "price_zscore", "is_premium"])
)
def monthly_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Run the monthly close, building the revenue report and both segment files from the three raw extracts.

    Each stage is written and validated before the next starts. Returns the published products with their
    revenue, z-score and segment, or an empty DataFrame if a check fails.
    """
    pipeline = open_close(spark, output_dir, expected)
    pipeline.run(source_dir)
    return published_products(pipeline.workspace)


def stop_on_failed_check(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics = None,
) -> DataFrame:
    """Run the monthly close against expected metrics and report the status of each stage.

    A stage is 'passed', 'failed' (with its first failed check), or 'skipped' after an earlier failure.
    `expected` defaults to the premium count in `CONTROL_METRICS`.
    """
    if expected is None:
        expected = {"premium_wines": CONTROL_METRICS["premium_wines"]}
    pipeline = open_close(spark, output_dir, expected)
    failed_checks = {}
    try:
        pipeline.run(source_dir)
    except CheckFailedError as error:
        log.error("%s", error)
        failed_checks[error.stage] = error.failures[0].check

    def get_status(stage: str) -> str:
        if stage in failed_checks:
            return "failed"
        return (
            "passed" if all(map(pipeline.workspace.has, STAGES[stage])) else "skipped"
        )

    results = [
        (stage_no, stage, get_status(stage), failed_checks.get(stage))
        for stage_no, stage in enumerate(STAGES, 1)
    ]
    return create_small_df(
        spark,
        results,
        "stage_no int, stage_name string, status string, failed_check string",
    )


def resume_after_stop(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop the close after cleaning, then resume using only the stored stage tables.

    Returns each stage table's row count and the attempt that wrote it, showing that no stage was recomputed.
    """
    workspace = Workspace.fresh(spark, output_dir)
    MonthlyClose(workspace, NO_CHECKS).run(source_dir, until="clean")
    MonthlyClose(Workspace(spark, workspace.root), NO_CHECKS).resume()
    metadata = [
        workspace.record(name)
        for stage, tables in STAGES.items()
        if stage != "export"
        for name in tables
    ]
    table_stats = [
        (table.name, table.labels["attempt"], table.rows) for table in metadata
    ]
    return create_small_df(
        spark, table_stats, "table_name string, attempt int, row_count bigint"
    )


def recover_failed_close(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failed rerun and its recovery, using four attempts in the same workspace.

    A successful close is followed by a rerun with a higher threshold and an expected premium count. The rerun is
    resumed with no overrides, then again with only the expected count removed. Returns each attempt's threshold,
    its failed check, and the published row counts of the report and both segment files after that attempt.
    """
    workspace = Workspace.fresh(spark, output_dir)

    def run_attempt(
        pipeline: MonthlyClose, action: Callable[[MonthlyClose, str], None]
    ) -> tuple:
        failed_check = None
        try:
            action(pipeline, source_dir)
        except CheckFailedError as error:
            log.error("%s", error)
            failed_check = error.failures[0].check
        count_tasks = [
            partial(count_published, workspace, name)
            for name in ("revenue_by_product", *SEGMENT_TABLES)
        ]
        return pipeline.threshold, failed_check, *run_concurrently(spark, count_tasks)

    def build_checks(premium_count: int | None) -> Checks:
        return Checks({"premium_wines": premium_count}, structural=False)

    results = [
        run_attempt(MonthlyClose(workspace, NO_CHECKS), MonthlyClose.run),
        run_attempt(
            MonthlyClose(
                workspace, build_checks(CONTROL_METRICS["premium_wines"]), threshold=3.0
            ),
            MonthlyClose.run,
        ),
        run_attempt(MonthlyClose(workspace), MonthlyClose.resume),
        run_attempt(MonthlyClose(workspace, build_checks(None)), MonthlyClose.resume),
    ]
    return create_small_df(
        spark,
        [(attempt_no, *result) for attempt_no, result in enumerate(results, 1)],
        "attempt int, threshold double, failed_check string, report_rows long, premium_rows long, ordinary_rows long",
    )


def required_tables_check(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a missing-input failure by running the export before segmentation.

    The export reports the missing tables and writes nothing. Returns whether each required table is
    present, along with its row count.
    """
    workspace = Workspace.fresh(spark, output_dir)
    pipeline = MonthlyClose(workspace, NO_CHECKS)
    pipeline.run(source_dir, until="merge")
    try:
        pipeline.export()
    except MissingTablesError as error:
        log.warning("%s", error)
    row_counts = {
        name: workspace.read(name).count()
        for name in workspace.tables()
        if name in EXPORT_INPUTS
    }
    table_stats = [
        (name, name in row_counts, row_counts.get(name)) for name in EXPORT_INPUTS
    ]
    return create_small_df(
        spark, table_stats, "table_name string, is_present boolean, row_count bigint"
    )
