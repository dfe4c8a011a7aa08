"""Ingestion of the ERP text files sent by depots."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.numbers import parse_number
from merchflow.functions.text import normalise_key
from merchflow.operators.dedup import keep_first
from merchflow.operators.joins import lookup_join
from merchflow.plans.catalogue.cleaning import clean_master
from merchflow.session import cached, run_concurrently, create_small_df
from merchflow.sources.erp_lines import (
    NUMBER_COLUMNS,
    get_accepted_rows,
    extract_product_id,
    parse_lines,
    parse_cells,
    get_rejected_lines,
    parse_string_rows,
)
from merchflow.sources.schemas import ERP_COLUMNS
from merchflow.sources.tables import read_source
from merchflow.storage.workspace import Workspace

log = logging.getLogger(__name__)

# Product columns present in both sources, keyed by short name and listed in comparison order.
_COMPARED_COLUMNS = {
    "price": "price",
    "stock": "stock_quantity",
    "onsale": "onsale_web",
    "status": "stock_status",
}

_PROFILE_SCHEMA = (
    "column_name string, row_count bigint, missing_count bigint, unreadable_count bigint, blocking_count bigint, "
    "first_blocking_row_no bigint, first_blocking_text string"
)


def load_readable_lines(
    lines_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to `erp_staged` and malformed lines to `erp_quarantine`, and return both tables."""
    with cached(parse_lines(lines_df)) as parsed_df:
        staged_df, quarantine_df = run_concurrently(
            workspace.spark,
            [
                lambda: workspace.store("erp_staged", get_accepted_rows(parsed_df)),
                lambda: workspace.store(
                    "erp_quarantine", get_rejected_lines(parsed_df)
                ),
            ],
        )
    return staged_df, quarantine_df


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's malformed lines by error type and flag error-free files as loadable."""
    error_cols = [f"bad_{check}" for check in ("cell_count", *NUMBER_COLUMNS)]
    counts_df = (
        parse_cells(lines_df)
        .groupBy("file_name")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            *[F.count_if(name).alias(name) for name in error_cols],
        )
    )
    return counts_df.withColumn("is_loadable", F.greatest(*error_cols) == 0)


def load_valid_files(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write rows from valid files to `erp_staged`; write and return the validation results, `erp_file_verdicts`."""
    validation_df = workspace.store("erp_file_verdicts", validate_files(lines_df))
    loadable_df = lookup_join(
        lines_df,
        validation_df.where("is_loadable").select("file_name"),
        ["file_name"],
        "left_semi",
    )
    workspace.store("erp_staged", get_accepted_rows(parse_lines(loadable_df)))
    return validation_df


def ingest_erp_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load depot ERP files permissively: stage valid lines and quarantine malformed lines unchanged.

    Returns every data line with its typed values or its `reject_reason`: 'cell_count', or the first column
    that is not a plain decimal number or does not fit its data type.
    """
    lines_df = read_source(spark, source_dir, "erp_files")
    staged_df, quarantine_df = load_readable_lines(
        lines_df, Workspace(spark, output_dir)
    )
    return staged_df.unionByName(
        quarantine_df.drop("line_text"), allowMissingColumns=True
    )


def erp_file_verdicts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load depot ERP files strictly: each file is either staged in full or rejected.

    Returns each file's data line count and error counts by type, so the sender knows what to correct.
    """
    return load_valid_files(
        read_source(spark, source_dir, "erp_files"), Workspace(spark, output_dir)
    )


def _parse_column(name: str) -> Column:
    return (
        parse_number(F.col(name), ERP_COLUMNS[name])
        if name in NUMBER_COLUMNS
        else F.col(name)
    )


def _is_unreadable(name: str) -> Column:
    return F.isnotnull(name) & _parse_column(name).isNull()


def screen_text_delivery(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the depot files as one batch before casting, and load it if all deduplicated rows can be parsed.

    Values are staged as strings in `erp_uncast`. Deduplication keeps the first row per raw product ID string,
    so only a parse error in one of those rows blocks the typed table `erp_typed`. Returns each column's
    missing, unparseable and blocking value counts, and its first blocking value.
    """
    workspace = Workspace(spark, output_dir)
    workspace.discard(["erp_typed"])
    staged_df = workspace.store(
        "erp_uncast", parse_string_rows(read_source(spark, source_dir, "erp_files"))
    )
    deduped_df = keep_first(
        staged_df.where("product_id IS NOT NULL"), ["product_id"], ["row_no"]
    )

    def count_invalid_values(name: str) -> Column:
        return F.struct(F.count_if(F.isnull(name)), F.count_if(_is_unreadable(name)))

    def summarise_blocking_errors(name: str) -> Column:
        row_no = F.when(_is_unreadable(name), F.col("row_no"))
        return F.struct(F.count(row_no), F.min(row_no), F.min_by(name, row_no))

    profiles = staged_df.agg(*map(count_invalid_values, ERP_COLUMNS)), deduped_df.agg(
        *map(summarise_blocking_errors, ERP_COLUMNS)
    )
    invalid_counts, blocking_errors = run_concurrently(
        spark, [profile.first for profile in profiles]
    )
    error_messages = [
        f"{name} in row {row_no} is {text!r}"
        for name, (error_count, row_no, text) in zip(ERP_COLUMNS, blocking_errors)
        if error_count
    ]
    if error_messages:
        log.error("The delivery is not loaded: %s", "; ".join(error_messages))
    else:
        workspace.store(
            "erp_typed",
            deduped_df.withColumns(
                {name: _parse_column(name) for name in NUMBER_COLUMNS}
            ),
        )
    row_count = workspace.count("erp_uncast")
    return create_small_df(
        spark,
        [
            (name, row_count, *invalid_counts[i], *blocking_errors[i])
            for i, name in enumerate(ERP_COLUMNS)
        ],
        _PROFILE_SCHEMA,
    )


def depot_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that differ between the depot files and the ERP extract, to reconcile before month-end close.

    Uses the first valid line per product. `finding` is the first match among 'only_in_erp', 'unreadable_line'
    (all of the product's depot lines were rejected), 'only_in_depots', 'price_differs', 'stock_differs',
    'onsale_differs' and 'status_differs'. The output includes all four compared values from both sources.
    """
    lines_df = parse_lines(read_source(spark, source_dir, "erp_files"))
    keyed_df = lines_df.withColumn(
        "product_id",
        F.nvl2("reject_reason", extract_product_id("line_text"), "product_id"),
    )
    depot_df = keep_first(
        keyed_df.where("product_id IS NOT NULL"),
        ["product_id"],
        [F.isnotnull("reject_reason"), "row_no"],
    )
    # Depot values are already trimmed, so trim the ERP status too to avoid false mismatches.
    erp_df = clean_master(spark, source_dir).withColumn(
        "stock_status", normalise_key("stock_status")
    )

    finding = (
        F.when(F.isnull("file_name"), "only_in_erp")
        .when(F.isnotnull("reject_reason"), "unreadable_line")
        .when(F.isnull("erp.product_id"), "only_in_depots")
    )
    for short_name, name in _COMPARED_COLUMNS.items():
        finding = finding.when(
            F.expr(f"erp.{name} IS DISTINCT FROM depot.{name}"), f"{short_name}_differs"
        )
    value_exprs = [
        f"{side}.{name} AS {side}_{short_name}"
        for short_name, name in _COMPARED_COLUMNS.items()
        for side in ("erp", "depot")
    ]
    joined_df = (
        erp_df.alias("erp")
        .join(depot_df.alias("depot"), "product_id", "full")
        .withColumn("finding", finding)
    )
    return joined_df.where("finding IS NOT NULL").selectExpr(
        "product_id", "finding", *value_exprs, "file_name", "reject_reason"
    )
