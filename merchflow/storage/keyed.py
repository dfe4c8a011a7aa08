"""A table with one row per key that supports batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.errors import MissingTablesError
from merchflow.operators.stacking import union_all
from merchflow.storage.buckets import BUCKET_COLUMN, Buckets
from merchflow.storage.workspace import TableMetadata, Workspace

# Broadcast up to this many updated keys, as 8-byte hashes, to avoid shuffling unchanged rows.
MAX_BROADCAST_KEYS = 1_000_000


def _get_next_version(versions: list[TableMetadata]) -> int:
    return versions[-1].labels["version"] + 1 if versions else 0


def _is_batch_applied(versions: list[TableMetadata], batch_no: int | None) -> bool:
    return (
        bool(versions)
        and batch_no is not None
        and batch_no == versions[-1].labels["batch_no"]
    )


class KeyedTable:
    """A merge-on-read table: a snapshot and subsequent deltas, merged with `combine`.

    `combine` reduces its input to one row per key, and must give the same result when applied to a union of its
    own outputs. Each batch is written as a delta, so write cost scales with the batch and an interrupted write
    cannot corrupt the table. Every `snapshot_every` versions, the table is compacted into a new snapshot. Versions
    rotate through a fixed set of directories, so a run's storage stays bounded. In a `bucketed` table, every version
    is partitioned by a hash of the key, and `read_for` scans only the buckets of the requested keys.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
        bucketed: bool = False,
    ):
        self.workspace = workspace
        self.name = name
        self.key = key
        self.combine = combine
        self.snapshot_every = snapshot_every
        self.bucketed = bucketed

    def exists(self) -> bool:
        return bool(self._layers())

    def version_for(self, batch_no: int | None) -> int:
        """Return the version that `apply` will assign, or has already assigned, to a batch."""
        versions = self._layers()
        return (
            versions[-1].labels["version"]
            if _is_batch_applied(versions, batch_no)
            else _get_next_version(versions)
        )

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of `df`, which must have one row per key."""
        self._add(df, self._layers(), is_snapshot=True, batch_no=None)

    def apply(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Upsert `df` and return the rows written: the delta, or the whole table for a snapshot.

        Streaming jobs pass `batch_no` so that replaying the last batch after a restart is idempotent.
        """
        versions = self._layers()
        if _is_batch_applied(versions, batch_no):
            return self._open(versions[-1])
        is_snapshot = not versions or len(versions) >= self.snapshot_every
        if is_snapshot:
            df = union_all([*map(self._open, versions), df])
        return self._add(self.combine(df), versions, is_snapshot, batch_no)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        versions = self._layers()
        if not versions:
            raise MissingTablesError([self.name], self.workspace.root)
        snapshot_df, *delta_dfs = map(self._open, versions)
        if not delta_dfs:
            return snapshot_df
        updates_df = union_all(delta_dfs)
        if sum(delta.rows for delta in versions[1:]) > min(
            MAX_BROADCAST_KEYS, versions[0].rows / 10
        ):
            return self.combine(snapshot_df.unionByName(updates_df))
        updated_keys_df = F.broadcast(
            updates_df.select(F.xxhash64(self.key).alias("_touched"))
        )
        join_condition = F.xxhash64(self.key) == F.col("_touched")
        affected_df = snapshot_df.join(
            updated_keys_df, join_condition, "left_semi"
        ).unionByName(updates_df)
        return snapshot_df.join(
            updated_keys_df, join_condition, "left_anti"
        ).unionByName(self.combine(affected_df))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the rows for the given distinct keys in a `bucketed` table."""
        pruned_df = union_all(map(self.workspace.open, self._layers())).where(
            self._buckets().holding(keys_df)
        )
        return self.combine(
            pruned_df.drop(BUCKET_COLUMN).join(keys_df, self.key, "left_semi")
        )

    def _buckets(self) -> Buckets:
        return Buckets.of(self.workspace, self.name, self.key)

    def _open(self, metadata: TableMetadata) -> DataFrame:
        df = self.workspace.open(metadata)
        return df.drop(BUCKET_COLUMN) if self.bucketed else df

    def _add(
        self,
        df: DataFrame,
        versions: list[TableMetadata],
        is_snapshot: bool,
        batch_no: int | None,
    ) -> DataFrame:
        version = _get_next_version(versions)
        part_name = f"{self.name}/part_{version % (2 * self.snapshot_every)}"
        if self.bucketed:
            metadata = self.workspace.write(
                part_name, self._buckets().deal(df), partition_by=[BUCKET_COLUMN]
            )
        else:
            metadata = self.workspace.write(part_name, df)
        self.workspace.commit(
            [metadata], version=version, is_snapshot=is_snapshot, batch_no=batch_no
        )
        return self._open(metadata)

    def _layers(self) -> list[TableMetadata]:
        """Return the metadata of the latest snapshot and subsequent deltas, oldest first."""
        entries = self.workspace.files.names(self.workspace.path(self.name))
        part_dirs = [entry for entry in entries if entry.startswith("part_")]
        committed_parts = filter(
            None,
            (
                self.workspace.record(f"{self.name}/{part_dir}")
                for part_dir in part_dirs
            ),
        )
        versions = []
        for metadata in sorted(
            committed_parts, key=lambda metadata: metadata.labels["version"]
        ):
            versions = (
                [metadata] if metadata.labels["is_snapshot"] else [*versions, metadata]
            )
        return versions
