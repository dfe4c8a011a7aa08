"""Exactly-once storage for feed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.operators.spans import TimeSpan
from merchflow.storage.workspace import Workspace


def _truncate_to_week(event_time: Column) -> Column:
    return F.trunc(event_time.cast("date"), "week")


class MessageLog:
    """An append-only table that deduplicates messages, however often or late they are delivered.

    Duplicates are identical, so they share the same non-null event time. The table is partitioned by week, and
    each batch is deduplicated only against the weeks it contains. This also makes appends idempotent when a
    batch is replayed after a restart.
    """

    def __init__(self, workspace: Workspace, name: str, key: str, time_column: str):
        self.workspace = workspace
        self.name = name
        self.key = key
        self.time = time_column

    def near(self, df: DataFrame) -> Column:
        """Return a filter for stored messages that `df` could duplicate. It prunes partitions and files by time."""
        event_time = F.col(self.time)
        weeks, *bounds = df.agg(
            F.collect_set(_truncate_to_week(event_time)),
            F.min(event_time),
            F.max(event_time),
        ).first()
        return F.col("week").isin(sorted(weeks)) & TimeSpan(*bounds).holds(self.time)

    def append(self, df: DataFrame, time_filter: Column) -> None:
        """Append the messages not yet stored. `time_filter` is the `near` filter for `df` or a superset of it."""
        new_df = df.distinct().withColumn("week", _truncate_to_week(F.col(self.time)))
        if self.workspace.has(self.name):
            new_df = new_df.join(
                self.read(time_filter).select(self.key), self.key, "left_anti"
            )
        # Register before writing, so that a replay of the first batch also sees the rows it already wrote.
        self.workspace.register(self.name, new_df.schema)
        new_df.write.parquet(
            self.workspace.path(self.name), mode="append", partitionBy="week"
        )

    def read(self, time_filter: Column | None = None) -> DataFrame:
        """Return the stored messages, optionally restricted by a filter from `near`."""
        stored_df = self.workspace.read(self.name)
        return (
            stored_df if time_filter is None else stored_df.where(time_filter)
        ).drop("week")
