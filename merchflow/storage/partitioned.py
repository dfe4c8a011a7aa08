"""A table that supports partition-level overwrites."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.errors import UnsafeOutputError
from merchflow.storage.workspace import Workspace


class PartitionedTable:
    """A table partitioned by `column`, such as a month or batch. Writing a partition leaves the others untouched."""

    def __init__(self, workspace: Workspace, name: str, column: str):
        self.workspace = workspace
        self.name = name
        self.column = column

    def replace(self, value: date | int, df: DataFrame) -> None:
        """Overwrite one partition with `df`, even if it is empty. `df` must not contain the partition column."""
        if type(value) not in (date, int):
            raise UnsafeOutputError(
                f"A partition is named by a date or a number, not by {value!r}"
            )
        self.workspace.replace_partitions(
            self.name, lambda path: df.write.parquet(f"{path}/{self.column}={value}")
        )
        self.workspace.register(
            self.name, df.select(F.lit(value).alias(self.column), "*").schema
        )

    def replace_found(self, df: DataFrame) -> None:
        """Overwrite every partition present in `df` in a single write (dynamic partition overwrite)."""
        self.workspace.replace_partitions(
            self.name, df.write.partitionBy(self.column).parquet
        )
        self.workspace.register(self.name, df.schema)

    def add_missing(self, df: DataFrame) -> None:
        """Write the partitions of `df` that the table lacks. The filter is pushed down to the source scan."""
        self.replace_found(df.where(~F.col(self.column).isin(self.stored_values())))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, which must already exist."""
        self.workspace.require([self.name])
        df.write.parquet(
            self.workspace.path(self.name), mode="append", partitionBy=self.column
        )

    def stored_values(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.column}="
        names = (
            self.workspace.files.names(self.workspace.path(self.name))
            if self.workspace.has(self.name)
            else []
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self) -> DataFrame:
        return self.workspace.read(self.name)
