"""Deduplication by key, with reporting on dropped rows and conflicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.operators.joins import lookup_join


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key under `order_by`, which should leave no ties between distinct rows.

    Spark applies the rank filter both before and after the shuffle, so each input partition
    shuffles at most one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def keep_best_and_count(
    rows: DataFrame, key: str, rank: Column, count: str
) -> DataFrame:
    """Return the row with the greatest `rank` for each key, with `count` summed over all rows of that key.

    Results are mergeable: applying this to a union of partial results is the same as applying it to all rows.
    """
    value_cols = [name for name in rows.columns if name not in (key, count)]
    best = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), rank).alias("_best"), F.sum(count).alias(count)
    )
    return best.select(key, "_best.*", count)


def find_dropped_duplicates(
    rows: DataFrame, key: str, row_id: str, rank: Column
) -> DataFrame:
    """Return the rows dropped by keeping the greatest `rank` per non-null key, with the `reason` and kept row ID."""
    kept_id = f"kept_{row_id}"
    keyed = rows.where(F.isnotnull(key))
    key_stats = keyed.groupBy(key).agg(
        F.max_by(row_id, rank).alias(kept_id), F.count("*").alias("_rows")
    )
    duplicates = lookup_join(keyed, key_stats.where("_rows > 1"), [key]).where(
        F.col(row_id) != F.col(kept_id)
    )
    null_key_rows = rows.where(F.isnull(key)).select(
        row_id, F.lit("missing_key").alias("reason")
    )
    return duplicates.select(
        row_id, F.lit("repeated_key").alias("reason"), kept_id
    ).unionByName(null_key_rows, allowMissingColumns=True)


def find_conflicting_keys(
    rows: DataFrame, key: str, values: Sequence[str], ranks: Sequence[Column] = ()
) -> DataFrame:
    """Return the non-null keys, as strings, whose candidate rows conflict on `values`.

    A key's candidates are its rows with the greatest `ranks`, or all its rows if `ranks` is empty.
    `contenders` counts the candidates and `variants` counts their distinct combinations of `values`.
    """
    rank_cols = {f"_merit_{index}": column for index, column in enumerate(ranks)}
    counts = (
        rows.where(F.isnotnull(key))
        .groupBy(
            key, *[column.alias(name) for name, column in rank_cols.items()], *values
        )
        .count()
        .groupBy(key, *rank_cols)
        .agg(F.sum("count").alias("contenders"), F.count("*").alias("variants"))
    )
    if rank_cols:
        counts = keep_first(counts, [key], [F.desc(name) for name in rank_cols])
    return counts.where("variants > 1").select(
        F.col(key).cast("string").alias("key_value"), "contenders", "variants"
    )
