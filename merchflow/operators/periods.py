"""Operators for comparing dated snapshots of a table.

Snapshot dates are calendar days, so the set of dates stays small regardless of snapshot size:
it is safe to sort in a single task and to broadcast, and each key has at most one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_calendar(df: DataFrame, date: str) -> DataFrame:
    """Return the distinct dates in `df`, each with its `previous_date` and `next_date` in that set."""
    date_window = Window.orderBy(date)
    adjacent_dates = {
        "previous_date": F.lag(date).over(date_window),
        "next_date": F.lead(date).over(date_window),
    }
    return df.select(date).distinct().withColumns(adjacent_dates)


def align_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Full outer join two snapshots, packing `value_cols` into `old` and `new` structs (null for a missing side)."""
    value_struct = F.struct(*value_cols)
    return old_df.select(*join_keys, value_struct.alias("old")).join(
        new_df.select(*join_keys, value_struct.alias("new")), list(join_keys), "full"
    )


def align_consecutive_snapshots(
    df: DataFrame,
    key: str,
    date: str,
    value_cols: Sequence[str],
    calendar_df: DataFrame,
) -> DataFrame:
    """Align each snapshot with the one at its `previous_date`, like `align_snapshots`, in a single shuffle.

    `calendar_df` is the output of `build_calendar`.
    """
    key_window = Window.partitionBy(key).orderBy(date)
    window_exprs = {
        "_before": F.lag("new"),
        "_last_seen": F.lag(date),
        "_seen_again": F.lead(date),
    }
    windowed_df = (
        df.select(key, date, F.struct(*value_cols).alias("new"))
        .withColumns(
            {name: expr.over(key_window) for name, expr in window_exprs.items()}
        )
        .join(F.broadcast(calendar_df), date)
    )
    old_values = F.when(F.col("_last_seen") == F.col("previous_date"), F.col("_before"))
    current_record = F.struct(date, "previous_date", old_values.alias("old"), "new")
    deletion_record = F.expr(
        f"named_struct('{date}', next_date, 'previous_date', {date}, 'old', new, 'new', NULL)"
    )
    is_deleted_next = ~F.col("_seen_again").eqNullSafe(F.col("next_date"))
    return windowed_df.select(
        key, F.inline(F.array(current_record, F.when(is_deleted_next, deletion_record)))
    ).where("previous_date IS NOT NULL")


def build_validity_periods(
    df: DataFrame, key: str, date: str, value_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Build SCD Type 2 periods: one row per run of consecutive snapshots containing a key with the same value.

    `calendar_df` is the output of `build_calendar`. `valid_to` is exclusive, and null for a period that
    includes the latest date.
    """
    key_window = Window.partitionBy(key).orderBy(date)
    is_consecutive = F.lag(date).over(key_window) == F.col("previous_date")
    is_unchanged = F.lag(value_col).over(key_window).eqNullSafe(F.col(value_col))
    return (
        df.join(F.broadcast(calendar_df), date)
        .withColumn("_starts", F.when(is_consecutive & is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("_starts").over(key_window).cast("int"))
        .groupBy(key, "version_no")
        .agg(
            F.min(date).alias("valid_from"),
            F.max_by("next_date", date).alias("valid_to"),
            F.min(value_col).alias(value_col),
        )
        .select(key, "valid_from", "valid_to", "version_no", value_col)
    )
