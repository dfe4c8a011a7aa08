"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Per-task frequency sketches are merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def approximate_cumulative_distinct(
    df: DataFrame, key: str, group_col: str, date: str
) -> DataFrame:
    """Return exact `row_count` and approximate `distinct_keys` and `distinct_keys_to_date` per group and date."""
    sketches_df = df.groupBy(group_col, date).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key, _REGISTER_BITS).alias("_sketch"),
    )
    cumulative_sketch = F.hll_union_agg("_sketch").over(
        Window.partitionBy(group_col).orderBy(date)
    )
    sketch_cols = {
        "distinct_keys": F.col("_sketch"),
        "distinct_keys_to_date": cumulative_sketch,
    }
    return sketches_df.select(
        group_col,
        date,
        "row_count",
        *[
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketch_cols.items()
        ]
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    group_col: str,
    probabilities: Sequence[float],
    error: float,
) -> DataFrame:
    """Return the approximate quantile and `count` of non-null values per group and `quantile_level`.

    The relative rank error is at most `error`.
    """
    quantiles = F.percentile_approx(
        value_col, list(probabilities), math.ceil(1 / error)
    )
    grouped_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(group_col)
        .agg(F.count("*").alias("count"), quantiles.alias(value_col))
    )
    quantile_map = F.map_from_arrays(F.lit(list(probabilities)), value_col)
    return grouped_df.select(
        group_col, "count", F.explode(quantile_map).alias("quantile_level", value_col)
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that account for more than `min_share` of `keyed_rows`, with their `estimated_rows`.

    There are no false negatives, and no key below half of `min_share` is returned. The estimation error is at
    most a quarter of `min_share`: half from the sketches and half from keys outside a merge group's top k.
    """
    k = math.ceil(8 / min_share)
    top_k = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(3 * k))
    grouped_df = (
        df.where(F.isnotnull(key))
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), top_k.alias("_frequent"))
        .withColumn("keyed_rows", F.sum("_rows").over(Window.partitionBy()))
    )
    return (
        grouped_df.select("keyed_rows", F.inline("_frequent").alias(key, "_count"))
        .groupBy(key, "keyed_rows")
        .agg(F.sum("_count").alias("estimated_rows"))
        .where(F.col("estimated_rows") > F.col("keyed_rows") * (0.75 * min_share))
        .select(key, "estimated_rows", "keyed_rows")
    )
