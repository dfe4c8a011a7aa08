"""Parse the ERP rows sent by depots as lines of unquoted, semicolon-delimited fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions.numbers import parse_number
from merchflow.functions.text import has_key, normalise_key
from merchflow.sources.schemas import ERP_COLUMNS

HEADER = ";".join(ERP_COLUMNS)
NUMBER_COLUMNS = [
    name for name, data_type in ERP_COLUMNS.items() if data_type != "string"
]


def parse_cells(lines: DataFrame) -> DataFrame:
    """Add the five typed ERP columns and validation flags to each line. Also supports streaming DataFrames.

    `is_data` is false for blank and header lines. `bad_cell_count` flags data lines without exactly
    five fields; on the others, `bad_<column>` flags each numeric field that cannot be parsed.
    """
    is_data = has_key("line_text") & (F.col("line_text") != HEADER)
    split_lines = lines.withColumns(
        {"is_data": is_data, "_cells": F.when(is_data, F.split("line_text", ";"))}
    )
    has_valid_field_count = F.size("_cells") == len(ERP_COLUMNS)
    untyped = split_lines.withColumns(
        {
            f"_{name}": F.when(
                has_valid_field_count, normalise_key(F.get("_cells", index))
            )
            for index, name in enumerate(ERP_COLUMNS)
        }
    )
    typed_columns = [
        (
            F.col(f"_{name}")
            if data_type == "string"
            else parse_number(F.col(f"_{name}"), data_type)
        ).alias(name)
        for name, data_type in ERP_COLUMNS.items()
    ]
    # The generator blocks predicate pushdown, so downstream filters reuse these values instead of parsing again.
    typed = untyped.select("*", F.inline(F.array(F.struct(*typed_columns))))
    return typed.select(
        *lines.columns,
        "is_data",
        *ERP_COLUMNS,
        (F.col("is_data") & ~has_valid_field_count).alias("bad_cell_count"),
        *[
            (F.col(f"_{name}").isNotNull() & F.col(name).isNull()).alias(f"bad_{name}")
            for name in NUMBER_COLUMNS
        ],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with either its typed values or the first applicable `reject_reason`."""
    reject_reason = F.coalesce(
        *[
            F.when(F.col(f"bad_{check}"), check)
            for check in ("cell_count", *NUMBER_COLUMNS)
        ]
    )
    validated = (
        parse_cells(lines).where("is_data").withColumn("reject_reason", reject_reason)
    )
    is_valid = F.col("reject_reason").isNull()
    return validated.select(
        *lines.columns,
        *[F.when(is_valid, F.col(name)).alias(name) for name in ERP_COLUMNS],
        "reject_reason",
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, for quarantine."""
    return parsed.where("reject_reason IS NOT NULL").select(
        "row_no", "file_name", "line_text", "reject_reason"
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed ERP rows."""
    return parsed.where("reject_reason IS NULL").select(
        "row_no", "file_name", *ERP_COLUMNS
    )


def parse_string_rows(lines: DataFrame) -> DataFrame:
    """Parse data lines with exactly five fields into trimmed string columns, converting empty fields to null."""
    split_lines = lines.where(F.col("line_text") != HEADER).withColumn(
        "_cells", F.split("line_text", ";")
    )
    fields = [
        normalise_key(F.get("_cells", index)).alias(name)
        for index, name in enumerate(ERP_COLUMNS)
    ]
    return split_lines.where(F.size("_cells") == len(ERP_COLUMNS)).select(
        "row_no", "file_name", *fields
    )


def extract_product_id(column_name: str) -> Column:
    """Extract the product id from a line whose first field is an integer, even if the rest is malformed."""
    return F.regexp_extract(column_name, r"\A *(-?[0-9]+)(\.0+)? *(;|\z)", 1).try_cast(
        "bigint"
    )
