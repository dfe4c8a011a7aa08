"""Data profiling for missing values and key uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since both represent empty spreadsheet cells."""
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    rows = rows.replace("", None)
    return rows.replace(float("nan"), None, float_cols) if float_cols else rows


def profile_missing_values(rows: DataFrame) -> DataFrame:
    """Return each column's position, total row count and missing value count, computed in a single scan."""
    counts_df = blanks_to_null(rows).agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, rows.columns)).alias("filled"),
    )
    column_counts_df = counts_df.select(
        "row_count", F.posexplode("filled").alias("index", "filled")
    )
    return column_counts_df.select(
        F.get(F.lit(rows.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("missing_count"),
    )


def profile_key_uniqueness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and duplicate keys separately for each column. A column is unique only if it has neither."""
    key_stats = [
        F.struct(
            F.lit(name).alias("name"),
            F.count(name).alias("keys"),
            F.count_distinct(name).alias("different"),
        )
        for name in columns
    ]
    counts_df = rows.agg(
        F.count("*").alias("total_rows"), F.array(*key_stats).alias("figures")
    )
    return counts_df.select("total_rows", F.inline("figures")).selectExpr(
        "name AS column_name",
        "total_rows",
        "total_rows - keys AS null_keys",
        "different AS distinct_keys",
        "keys - different AS repeated_rows",
        "total_rows = different AS is_unique",
    )


def aggregate_to_long_format(
    rows: DataFrame, aggregates: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute named aggregates as doubles in one pass and unpivot them into (`name_col`, `value_col`) rows."""
    wide_df = rows.agg(
        *[expr.cast("double").alias(label) for label, expr in aggregates.items()]
    )
    return wide_df.unpivot([], list(aggregates), name_col, value_col)
