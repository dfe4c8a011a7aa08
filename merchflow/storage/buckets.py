"""Hash bucketing by key, so that key lookups can prune partitions instead of scanning the whole table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.storage.workspace import Workspace

BUCKET_COLUMN = "bucket"


class Buckets(NamedTuple):
    """A table's bucketing spec: the key column and the number of buckets."""

    key: str
    count: int

    @classmethod
    def of(cls, workspace: Workspace, table_name: str, key: str) -> "Buckets":
        """Get or create a table's bucketing spec. The count is fixed to the shuffle partition count at first write."""
        if not (metadata := workspace.note(f"{table_name}_buckets")):
            metadata = {
                "count": int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
            }
            workspace.write_note(f"{table_name}_buckets", metadata)
        return cls(key, metadata["count"])

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` column and rebalance by it. Spark splits buckets that are skewed by a hot key."""
        return df.withColumn(BUCKET_COLUMN, self._number()).hint(
            "rebalance", BUCKET_COLUMN
        )

    def holding(self, keys_df: DataFrame) -> Column:
        """Return a partition filter for the buckets that contain the given keys."""
        return F.col(BUCKET_COLUMN).isin(
            sorted(
                bucket
                for (bucket,) in keys_df.select(self._number()).distinct().collect()
            )
        )
