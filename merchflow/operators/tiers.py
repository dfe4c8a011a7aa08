"""One-dimensional k-means on a log scale, with a guaranteed error bound.

Spark aggregates the values into a bounded number of narrow bins, and the optimal split between bins is then
solved exactly. Given the sum of squared errors inside the bins (`within_sse`) and of the split (`between_sse`),
no split of the raw values has an error below (sqrt(between_sse) - sqrt(within_sse))^2. The coarsest bins are
refined until the split is provably close to that bound. Typical prices converge in the first pass.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS_PER_PASS = 1024
_BINS_SPLIT_PER_PASS = 32
_MAX_ERROR_RATIO = 1.05


class Tier(NamedTuple):
    """A cluster of values above the previous tier and up to `high`, with geometric mean `centre`."""

    high: float
    centre: float


class _Bin(NamedTuple):
    low: float
    high: float
    size: int
    log_mean: float
    error: float


def fit_tiers(
    df: DataFrame, value_col: str, low: float, high: float, count: int
) -> list[Tier]:
    """Cluster positive values from `low` to `high` into `count` tiers, capped at the number of distinct values."""
    bins = _split_into_bins(df, value_col, [(low, high)])
    while True:
        boundaries, between_sse = _find_optimal_split(bins, min(count, len(bins)))
        splittable_bins = sorted(
            (bin_ for bin_ in bins if bin_.low < bin_.high),
            key=lambda bin_: -bin_.error,
        )
        within_sse = sum(bin_.error for bin_ in splittable_bins)
        sse_lower_bound = max(math.sqrt(between_sse) - math.sqrt(within_sse), 0.0) ** 2
        if (
            not splittable_bins
            or between_sse + within_sse < _MAX_ERROR_RATIO * sse_lower_bound
        ):
            return [
                _bins_to_tier(bins[start:end]) for start, end in pairwise(boundaries)
            ]
        bins_to_split = splittable_bins[:_BINS_SPLIT_PER_PASS]
        refined_bins = _split_into_bins(
            df, value_col, [(bin_.low, bin_.high) for bin_ in bins_to_split]
        )
        bins = sorted([*set(bins).difference(bins_to_split), *refined_bins])


def _split_into_bins(
    df: DataFrame, value_col: str, ranges: Sequence[tuple[float, float]]
) -> list[_Bin]:
    """Split each range into log-spaced bins. The maximum gets its own bin, so a range always splits."""
    bins_per_range = _BINS_PER_PASS // len(ranges)
    value = F.col(value_col)
    log_value = F.ln(value_col)
    bin_exprs = []
    for range_index, (low, high) in enumerate(ranges):
        width = (math.log(high) - math.log(low)) / bins_per_range or 1.0
        capped_index = F.least(
            ((log_value - math.log(low)) / width).cast("int"), F.lit(bins_per_range - 1)
        )
        bin_index = F.when(value == high, bins_per_range).otherwise(capped_index)
        bin_exprs.append(
            F.when(
                value.between(low, high), bin_index + range_index * (bins_per_range + 1)
            )
        )
    bins_df = (
        df.withColumn("_bin", F.coalesce(*bin_exprs))
        .where("_bin IS NOT NULL")
        .groupBy("_bin")
        .agg(
            F.min(value_col),
            F.max(value_col),
            F.count("*"),
            F.avg(log_value),
            F.var_pop(log_value) * F.count("*"),
        )
    )
    return sorted(_Bin(*row) for row in bins_df.drop("_bin").collect())


def _find_optimal_split(bins: Sequence[_Bin], count: int) -> tuple[list[int], float]:
    """Return the boundaries of the `count` contiguous bin clusters that minimise squared error, and that error."""
    sizes, means = np.array([(bin_.size, bin_.log_mean) for bin_ in bins]).T
    min_sse = np.full((count + 1, len(bins) + 1), np.inf)
    min_sse[0, 0] = 0.0
    backpointers = np.zeros(min_sse.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        offsets = means[:end] - means[end - 1]
        size, offset_sum, offset_sq_sum = (
            np.cumsum((sizes[:end] * offsets**power)[::-1])[::-1] for power in range(3)
        )
        candidate_sse = min_sse[:-1, :end] + np.maximum(
            offset_sq_sum - offset_sum * offset_sum / size, 0.0
        )
        min_sse[1:, end] = candidate_sse.min(axis=1)
        # Break ties within rounding error by taking the first split, so that reruns are deterministic.
        backpointers[1:, end] = (
            candidate_sse <= min_sse[1:, [end]] * (1 + 1e-9)
        ).argmax(axis=1)
    boundaries = [len(bins)]
    for num_clusters in range(count, 0, -1):
        boundaries.append(int(backpointers[num_clusters, boundaries[-1]]))
    return boundaries[::-1], float(min_sse[count, -1])


def _bins_to_tier(bins: Sequence[_Bin]) -> Tier:
    log_mean = np.average(
        [bin_.log_mean for bin_ in bins], weights=[bin_.size for bin_ in bins]
    )
    return Tier(bins[-1].high, min(max(math.exp(log_mean), bins[0].low), bins[-1].high))
