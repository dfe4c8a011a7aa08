"""Readers for the tables in a source directory.

A table is stored as `<name>.parquet` or as a spreadsheet export, `<name>.csv`.
Each may be a single file or a directory of files, optionally partitioned by any column.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.errors import SourceError
from merchflow.functions.text import normalise_key
from merchflow.operators.ordered import number_records
from merchflow.session import run_concurrently
from merchflow.sources.conform import cast_to_schema, require_columns
from merchflow.sources.schemas import SCHEMAS, to_ddl
from merchflow.storage.delimited import read_sheet_export
from merchflow.storage.files import HadoopFileSystem

EXTRACT_NAMES = ("raw_erp", "raw_liaison", "raw_web")
ARCHIVE_NAMES = ("erp_archive", "liaison_archive", "web_archive")

_FORMATS = ("parquet", "csv")


class Extracts(NamedTuple):
    """The three tables to reconcile, either raw or cleaned."""

    erp: DataFrame
    bridge: DataFrame
    web: DataFrame


def get_source_key(name: str) -> Column:
    """Return a source's product key: the normalised sku for shop tables, otherwise the product id."""
    return normalise_key("sku") if "sku" in SCHEMAS[name] else F.col("product_id")


def has_source(spark: SparkSession, source_dir: str, name: str) -> bool:
    return any(
        HadoopFileSystem(spark, str(source_dir)).exists(f"{source_dir}/{name}.{suffix}")
        for suffix in _FORMATS
    )


def resolve_source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a source's path. Raise a `SourceError` listing the paths if it is missing or exists in both formats."""
    candidate_paths = [f"{source_dir}/{name}.{suffix}" for suffix in _FORMATS]
    existing_paths = list(
        filter(HadoopFileSystem(spark, str(source_dir)).exists, candidate_paths)
    )
    if not existing_paths:
        raise SourceError(
            f"Source {name} is missing: there is no {' or '.join(candidate_paths)}"
        )
    if len(existing_paths) > 1:
        raise SourceError(
            f"Source {name} is ambiguous: there are {' and '.join(existing_paths)}"
        )
    return existing_paths[0]


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema. Parquet files are assumed to match it, so they trigger no Spark job."""
    path = resolve_source_path(spark, source_dir, name)
    if path.endswith(".parquet"):
        return (
            spark.read.schema(to_ddl(SCHEMAS[name]))
            .parquet(path)
            .selectExpr(*SCHEMAS[name])
        )
    return read_checked_source(spark, source_dir, name)


def read_raw_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source without casting. All declared columns except `row_no` are required."""
    path = resolve_source_path(spark, source_dir, name)
    df = (
        read_sheet_export(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(
        df, [column for column in SCHEMAS[name] if column != "row_no"], path
    )
    return df


def cast_source_columns(
    df: DataFrame, name: str, columns: Iterable[str]
) -> list[Column]:
    """Cast source columns strictly. Extract rows without a key may hold invalid values, since cleaning drops them."""
    schema = SCHEMAS[name]
    key = "sku" if "sku" in SCHEMAS[name] else "product_id"
    is_extract = name in (*EXTRACT_NAMES, *ARCHIVE_NAMES)
    return cast_to_schema(
        df, {column: schema[column] for column in columns}, key if is_extract else None
    )


def read_checked_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw source and enforce its declared schema.

    CSV fields are read as strings to preserve leading zeros in ids, then cast strictly.
    If `row_no` is declared but missing, rows are numbered in storage order.
    """
    df = read_raw_source(spark, source_dir, name)
    if "row_no" in SCHEMAS[name] and "row_no" not in df.columns:
        df = number_records(df, "row_no")
    return df.select(*cast_source_columns(df, name, SCHEMAS[name]))


def read_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """Read the current month's ERP, bridge and shop extracts."""
    return Extracts(*(read_source(spark, source_dir, name) for name in EXTRACT_NAMES))


def read_validated_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """Read the current month's extracts with schema validation, for new data whose columns and types are untrusted."""
    return Extracts(
        *run_concurrently(
            spark,
            [partial(read_checked_source, spark, source_dir, n) for n in EXTRACT_NAMES],
        )
    )


def read_archive(spark: SparkSession, source_dir: str) -> Extracts:
    """Read the extracts of all previous months, each identified by `extract_date`."""
    return Extracts(*(read_source(spark, source_dir, name) for name in ARCHIVE_NAMES))
