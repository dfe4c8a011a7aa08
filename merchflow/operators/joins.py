"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on any key or on null, to a `lookup_df` with at most one row per key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. The result has the columns of `df`, then the lookup columns.

    Adaptive query execution (AQE) splits a skewed partition of `df` across tasks, but only if both sides
    come directly from a shuffle and nothing downstream relies on the join's partitioning. A lookup table
    that was just deduplicated by key needs no shuffle, so a plain join would send a hot key to a single
    task. Adding a hash of the key to the join condition meets both requirements. Spark still decides
    whether either side is small enough to broadcast instead.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    for name in on:
        if df_types[name] != lookup_types[name]:
            raise TypeError(
                f"Key {name} is {df_types[name]} on one side and {lookup_types[name]} on the other."
            )

    lookup_keys = {name: f"_table_{name}" for name in on}
    # A per-join seed also prevents a later lookup on the same key from reusing this join's partitioning.
    seed = F.lit(str(df.semanticHash()))
    same_hash = F.xxhash64(seed, *on) == F.xxhash64(seed, *lookup_keys.values())
    same_key = [
        F.col(name) == F.col(lookup_key) for name, lookup_key in lookup_keys.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(lookup_keys), [same_hash, *same_key], how
    ).drop(*lookup_keys.values())


def nullable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` in which rows with a null join key bypass the join, since they cannot match."""
    has_null_key = reduce(or_, map(F.isnull, on))
    joined = lookup_join(df.where(~has_null_key), lookup_df, on, "left")
    return joined.unionByName(df.where(has_null_key), allowMissingColumns=True)
