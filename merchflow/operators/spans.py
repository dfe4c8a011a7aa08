"""Wall-clock time ranges, expressed as filters that support predicate pushdown."""

from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TICK = timedelta(microseconds=1)


class TimeSpan(NamedTuple):
    """An inclusive time range from `first` to `last`. Both are None for an empty span."""

    first: datetime | None
    last: datetime | None

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> "TimeSpan":
        return cls(*df.agg(F.min(timestamp_col), F.max(timestamp_col)).first())

    def ends(self) -> list[Column]:
        """Return both bounds as literals, cast from strings because a datetime would use the system time zone."""
        return [
            F.lit(bound and bound.isoformat()).cast("timestamp_ntz") for bound in self
        ]

    def holds(self, timestamp_col: str) -> Column:
        return F.col(timestamp_col).between(*self.ends())

    def split(self, num_splits: int) -> list["TimeSpan"]:
        """Split this span into at most `num_splits` consecutive spans of equal length."""
        if self.first is None:
            return []
        num_ticks = (self.last - self.first) // _TICK + 1
        boundaries = sorted(
            {num_ticks * i // num_splits for i in range(num_splits + 1)}
        )
        offsets = [
            (start * _TICK, (next_start - 1) * _TICK)
            for start, next_start in pairwise(boundaries)
        ]
        return [
            TimeSpan(self.first + start, self.first + end) for start, end in offsets
        ]
