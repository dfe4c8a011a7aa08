"""Ranks, running sums and lags over ordered data too large for a single task.

A window function sends each window partition to one task. These operators instead range-partition the
rows evenly, regardless of key skew. Each partition is scanned independently, then adjusted with a
one-row summary of the preceding partitions. There is one summary per shuffle partition.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchflow.session import create_small_df
from merchflow.storage.scratch import materialise

_HELPER_COLUMNS = ("_range", "_position", "_carried")

# Spark pads the partition number in a file's name to five digits.
_MAX_ORDERED_FILES = 100_000


def _materialise_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialise `df`. Boundaries are sampled, so they could otherwise change on recomputation."""
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialise(df.orderBy(*order_by).withColumns(helper_cols))


def _join_carry_over(
    df: DataFrame, carry_over: list[tuple], schema: StructType
) -> DataFrame:
    return df.join(
        F.broadcast(create_small_df(df.sparkSession, carry_over, schema)), "_range"
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], exprs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, object]]:
    """Add a global running sum of each non-null expression in `exprs`, and also return the grand totals.

    `order_by` must leave no ties. The running sum of a literal 1 is the rank.
    """
    sorted_df = _materialise_range_partitions(df, order_by)
    range_sums = F.struct(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
    subtotals = sorted_df.groupBy("_range").agg(range_sums.alias("_carried"))
    totals, carry_over = dict.fromkeys(exprs, 0), []
    for range_id, subtotal in sorted(subtotals.collect()):
        carry_over.append((range_id, totals))
        totals = {name: total + subtotal[name] for name, total in totals.items()}

    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(expr).over(window) + F.col("_carried")[name]
        for name, expr in exprs.items()
    }
    joined = _join_carry_over(sorted_df, carry_over, subtotals.schema).repartitionById(
        max(len(carry_over), 1), "_range"
    )
    return joined.withColumns(running_sums).drop(*_HELPER_COLUMNS), totals


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[Column | str], value: str, alias: str
) -> DataFrame:
    """Add column `alias` with the last non-null `value` from preceding rows with the same non-null `key`.

    This works as a lag or, over a union of two tables, as an as-of join.
    """
    sorted_df = _materialise_range_partitions(df, [key, *order_by])
    last_rows = (
        sorted_df.where(F.col(value).isNotNull())
        .groupBy("_range")
        .agg(F.max_by(F.struct(key, value), "_position").alias("_carried"))
    )
    last_row_by_range = {
        range_id: row.asDict() for range_id, row in last_rows.collect()
    }
    # All partitions after the last one with a non-null value get the same carry-over, so they share one summary.
    last_range = max(last_row_by_range, default=-1) + 1
    carry_over, latest = [], None
    for range_id in range(last_range + 1):
        carry_over.append((range_id, latest))
        latest = last_row_by_range.get(range_id, latest)

    window = (
        Window.partitionBy("_range", key)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged = sorted_df.withColumn(alias, F.last(value, ignorenulls=True).over(window))
    carried_value = F.when(
        F.col("_carried")[key] == F.col(key), F.col("_carried")[value]
    )
    return (
        _join_carry_over(
            lagged.withColumn("_range", F.least("_range", F.lit(last_range))),
            carry_over,
            last_rows.schema,
        )
        .withColumn(alias, F.coalesce(alias, carried_value))
        .drop(*_HELPER_COLUMNS)
    )


def exact_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float]
) -> list[Decimal] | None:
    """Return linearly interpolated quantiles of the non-null values, or None if there are none.

    Spark's built-in exact percentile collects every distinct value in one task. This uses a
    cumulative count to look up only the values it needs.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).count()
    cumulative, totals = with_running_sums(counts, [value], {"up_to": F.col("count")})
    num_rows = totals["up_to"]
    if not num_rows:
        return None
    positions = [
        Decimal(str(probability)) * (num_rows - 1) for probability in probabilities
    ]
    indices = sorted(
        {
            min(int(position) + step, num_rows - 1)
            for position in positions
            for step in (0, 1)
        }
    )
    order_stats = cumulative.agg(
        *[F.min(F.when(F.col("up_to") > index, F.col(value))) for index in indices]
    ).first()
    value_by_index = {
        index: Decimal(repr(number)) for index, number in zip(indices, order_stats)
    }

    def interpolate(position: Decimal) -> Decimal:
        lower = value_by_index[int(position)]
        upper = value_by_index[min(int(position) + 1, num_rows - 1)]
        return lower + (upper - lower) * (position - int(position))

    return [interpolate(position) for position in positions]


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with `rank_no` as the first column. Each task keeps only its top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def sort_for_write(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` so that its output files are globally ordered when read in file name order."""
    conf = df.sparkSession.conf
    adaptive_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(adaptive_partitions or conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_ORDERED_FILES
    ):
        return df.orderBy(*order_by)
    return df.repartitionByRange(_MAX_ORDERED_FILES, *order_by).sortWithinPartitions(
        *order_by
    )


def with_file_metadata(records: DataFrame) -> DataFrame:
    """Add each record's source path (`_file`) and split offset (`_split`) to a batch or streaming file scan."""
    metadata = records.metadataColumn("_metadata")
    return records.withColumns(
        {"_file": metadata["file_path"], "_split": metadata["file_block_start"]}
    )


def number_records(records: DataFrame, alias: str, first: int = 1) -> DataFrame:
    """Assign sequential numbers to the records of a file scan, ordered by file name and then position in the file.

    No records are shuffled. Only the list of splits, which Spark already holds to plan the scan, is sorted on the
    driver. Text formats have no row index, so their records are materialised once with their parse positions.
    """
    if "_file" not in records.columns:
        metadata = records.metadataColumn("_metadata")
        has_index = "row_index" in records.select(metadata).schema[0].dataType.names
        records = with_file_metadata(
            records.withColumn("_position", metadata["row_index"])
            if has_index
            else records
        )
    if "_position" not in records.columns:
        records = materialise(
            records.withColumn("_position", F.monotonically_increasing_id())
        )

    offsets = []
    splits = records.groupBy("_file", "_split").agg(F.min("_position"), F.count("*"))
    for path, split, min_position, num_rows in sorted(splits.collect()):
        offsets.append((path, split, first - min_position))
        first += num_rows
    offsets_df = create_small_df(
        records.sparkSession, offsets, "_file string, _split bigint, _offset bigint"
    )
    numbered = records.join(offsets_df, ["_file", "_split"]).select(
        F.expr("_offset + _position").alias(alias), "*"
    )
    return numbered.drop("_file", "_split", "_position", "_offset")
