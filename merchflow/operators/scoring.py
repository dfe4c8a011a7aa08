"""Population z-scores.

Summary statistics are computed in a separate pass, so scoring is a simple projection.
An unpartitioned window would instead shuffle every row to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.storage.scratch import materialise, materialise_with_metrics

# A score this close to its threshold differs from it only because of floating-point summation order.
ZSCORE_TOLERANCE = 1e-10


def spread_aggregates(value_col: str) -> dict[str, Column]:
    """Return the aggregate expressions for a `Spread`. A constant column gets `std` 0, with no rounding error."""
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    return {
        "rows": F.count("*"),
        "count": F.count(value_col),
        "mean": F.when(min_value == max_value, min_value).otherwise(F.avg(value_col)),
        "std": F.when(min_value == max_value, 0.0).otherwise(F.stddev_pop(value_col)),
        "low": min_value,
        "high": max_value,
    }


def zscore(value: Column, mean: Column, std: Column, threshold: float) -> Column:
    """Return the z-score, or null if `std` is 0. Scores within tolerance of `threshold` are snapped to it."""
    score = F.try_divide(value - mean, std)
    return F.when(
        F.abs(score - threshold) < ZSCORE_TOLERANCE, float(threshold)
    ).otherwise(score)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Flag scores strictly above the threshold. Never null, so splitting a table on the flag loses no rows."""
    return F.coalesce(score > threshold, F.lit(False))


@dataclass(frozen=True)
class Spread:
    """Summary statistics for a column: counts, mean, population standard deviation, minimum and maximum.

    All but the counts are None if the column has no non-null values.
    """

    rows: int
    count: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> "Spread":
        """Compute statistics for a stored table, reading only `value_col`."""
        return cls(*df.agg(*spread_aggregates(value_col).values()).first())

    @classmethod
    def of_histogram(
        cls,
        histogram_df: DataFrame,
        value_col: str,
        weight_col: str,
        centre: float = 0.0,
    ) -> "Spread":
        """Compute statistics from non-null values weighted by the row counts in `weight_col`.

        Moments are computed about `centre`. If it is far enough from the mean that cancellation would
        lose precision, they are recomputed about the estimated mean.
        """
        offset = F.col(value_col) - centre
        weight = F.col(weight_col)
        count, offset_sum, offset_sq_sum, min_value, max_value = histogram_df.agg(
            F.sum(weight),
            F.sum(offset * weight),
            F.sum(offset * offset * weight),
            F.min(value_col),
            F.max(value_col),
        ).first()
        if min_value == max_value:
            return cls(
                count or 0,
                count or 0,
                min_value,
                0.0 if count else None,
                min_value,
                max_value,
            )
        shift = offset_sum / count
        mean = centre + shift
        variance = offset_sq_sum / count - shift * shift
        if shift * shift > 100 * variance and mean != centre:
            return cls.of_histogram(histogram_df, value_col, weight_col, mean)
        return cls(count, count, mean, max(variance, 0.0) ** 0.5, min_value, max_value)

    def cutoff(self, threshold: float) -> float | None:
        """Return the value whose z-score equals `threshold`."""
        return None if self.mean is None else self.mean + threshold * self.std

    def score(self, value: Column, threshold: float) -> Column:
        return zscore(
            value,
            F.lit(self.mean).cast("double"),
            F.lit(self.std).cast("double"),
            threshold,
        )

    def exceeded_by(self, value: Column, threshold: float) -> Column:
        """Flag values, including out-of-sample ones, above the cutoff by more than the tolerance. Never null."""
        return (
            value.isNotNull() & (value > self.cutoff(threshold + ZSCORE_TOLERANCE))
            if self.count
            else F.lit(False)
        )


def materialise_with_spread(df: DataFrame, value_col: str) -> tuple[DataFrame, Spread]:
    """Materialise `df` to scratch storage and compute statistics for `value_col` in the same pass."""
    materialised_df, metrics = materialise_with_metrics(
        df, spread_aggregates(value_col)
    )
    return materialised_df, Spread(**metrics)


def with_period_spread(df: DataFrame, period_col: str, value_col: str) -> DataFrame:
    """Add `peer_count`, `peer_mean` and `peer_std`, computed over the rows in the same period.

    `period_col` holds a date or a year, and null is treated as its own period. The number of groups is
    therefore small, so their statistics are broadcast and even large periods are never shuffled.
    """
    aggregates = spread_aggregates(value_col)
    period_stats_df = df.groupBy(F.col(period_col).alias("_period")).agg(
        *[aggregates[name].alias(f"peer_{name}") for name in ("count", "mean", "std")]
    )
    return df.join(
        F.broadcast(period_stats_df), F.col(period_col).eqNullSafe(F.col("_period"))
    ).drop("_period")


def clip_outliers(
    df: DataFrame, value_col: str, num_std: float
) -> tuple[Spread, list[tuple[float, float]]]:
    """Apply sigma clipping: drop values over `num_std` standard deviations from the mean until convergence.

    Returns statistics for the remaining values and the bounds applied in each iteration. The input is
    read once; each iteration scans only its distinct values.
    """
    histogram_df = materialise(
        df.where(F.isnotnull(value_col)).groupBy(value_col).count()
    )
    stats = Spread.of_histogram(histogram_df, value_col, "count")
    bounds = []
    threshold = num_std + ZSCORE_TOLERANCE
    while stats.count:
        low = max(stats.low, stats.cutoff(-threshold))
        high = min(stats.high, stats.cutoff(threshold))
        if (low, high) == (stats.low, stats.high):
            break
        bounds.append((low, high))
        stats = Spread.of_histogram(
            histogram_df.where(F.col(value_col).between(low, high)),
            value_col,
            "count",
            stats.mean,
        )
    return stats, bounds
