"""A directory of named tables that follows the write-audit-publish pattern.

Each table has a small metadata file and exists only while that file marks it as committed. A table that
is partially written, has failed validation or has been discarded is therefore invisible to all later jobs,
in this application or any that follows.

Discarded or overwritten data is removed from its path, so direct file readers cannot mistake it for current data.
The library deletes only data written by the current process; data from earlier ones is archived under `_superseded`.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchflow.errors import MissingTablesError, UnsafeOutputError
from merchflow.storage.delimited import read_delimited, write_delimited, write_header
from merchflow.storage.files import HadoopFileSystem
from merchflow.storage.scratch import create_scratch_dir, write_with_metrics

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*(/[a-z][a-z0-9_]*|\.parquet)?")

# Table and partition directories created by the current process.
_made_here: set[str] = set()


@dataclass(frozen=True)
class TableMetadata:
    """Metadata for a written table.

    `figures` holds the metrics observed during the write, and `labels` the properties supplied at commit time.
    `rows` is the row count, or None for a table that is updated in place.
    """

    name: str
    rows: int | None
    schema: dict
    delimited: bool = False
    figures: dict = field(default_factory=dict)
    labels: dict = field(default_factory=dict)


class Workspace:
    """Manages the tables under `root`, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_dir(spark)).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._views: dict[str, DataFrame] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Create an empty workspace. Raise if `root` already contains tables, to protect other jobs' output."""
        workspace = cls(spark, root)
        if tables := workspace.tables():
            raise UnsafeOutputError(
                f"{workspace.root} already holds {', '.join(tables)}. Choose a new folder."
            )
        return workspace

    def path(self, name: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise UnsafeOutputError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return the output path for `name`. Raise if it exists but is not managed by a workspace."""
        path = self.path(name)
        if not self.files.exists(self._record_path(name)):
            if self.files.exists(path):
                raise UnsafeOutputError(
                    f"{path} exists but is not a table of this workspace."
                )
            self.files.write_text(self._record_path(name), "")
        return path

    def write(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        *,
        delimited: bool = False,
        partition_by: Sequence[str] = (),
    ) -> TableMetadata:
        """Overwrite a table. It is unavailable until the returned metadata is committed."""
        self.discard([name])
        path = self.claim(name)
        _made_here.add(path)

        def write_files(output_df: DataFrame) -> None:
            if delimited:
                write_delimited(output_df, path)
            else:
                output_df.write.parquet(path, partitionBy=list(partition_by))

        observed = write_with_metrics(
            df, {"_rows": F.count("*"), **(metrics or {})}, write_files
        )
        if delimited and not observed["_rows"]:
            self.files.remove(path)
            write_header(self.spark, df.columns, path)
        return TableMetadata(
            name, observed.pop("_rows"), df.schema.jsonValue(), delimited, observed
        )

    def replace_partitions(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Stage partitions with `write_fn`, then move them into the table, replacing any matching partitions."""
        path = self.claim(name)
        staging_dir = f"{self.root}/_staging-{uuid.uuid4().hex}"
        self.files.create_temporary(staging_dir)
        try:
            write_fn(f"{staging_dir}/new")
            partitions = [
                entry
                for entry in self.files.names(f"{staging_dir}/new")
                if "=" in entry
            ]
            self._vacate(f"{path}/{partition}" for partition in partitions)
            for partition in partitions:
                self.files.move(f"{staging_dir}/new/{partition}", f"{path}/{partition}")
                _made_here.add(f"{path}/{partition}")
        finally:
            self.files.remove_temporary(staging_dir)

    def commit(self, tables: Iterable[TableMetadata], **labels: object) -> None:
        """Publish written tables by saving their metadata."""
        for table in tables:
            self.files.write_text(
                self._record_path(table.name),
                json.dumps(asdict(replace(table, labels=labels))),
            )

    def store(
        self,
        name: str,
        df: DataFrame,
        delimited: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write and commit a table that needs no validation, and read it back."""
        metadata = self.write(name, df, delimited=delimited, partition_by=partition_by)
        self.commit([metadata])
        return self.open(metadata)

    def register(self, name: str, schema: StructType) -> None:
        """Register a table that is updated in place, making it visible even before it has any rows."""
        if not self.has(name):
            self.files.create_folder(self.claim(name))
            self.commit([TableMetadata(name, None, schema.jsonValue())])

    def discard(self, names: Iterable[str]) -> None:
        """Drop tables, whether committed or not. Directories not managed by a workspace are left untouched."""
        self._vacate([self.path(name) for name in names if self._withdraw(name)])

    def _vacate(self, paths: Iterable[str]) -> None:
        """Delete each given directory under the root if this process created it; otherwise archive it."""
        archive_dir = f"{self.root}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for path in paths:
            if path in _made_here:
                self.files.remove(path)
                _made_here.discard(path)
            elif self.files.exists(path):
                self.files.move(path, archive_dir + path.removeprefix(self.root))

    def _withdraw(self, name: str) -> bool:
        """Unpublish a table and return whether this workspace manages its directory."""
        self._views.pop(name, None)
        is_managed = self.files.exists(self._record_path(name))
        if is_managed:
            self.files.write_text(self._record_path(name), "")
        return is_managed

    def note(self, name: str) -> dict | None:
        """Return the state that a job saved for later runs, or None if there is none."""
        path = f"{self.root}/_notes/{name}.json"
        return (
            json.loads(self.files.read_text(path)) if self.files.exists(path) else None
        )

    def write_note(self, name: str, content: Mapping[str, object]) -> None:
        self.files.write_text(f"{self.root}/_notes/{name}.json", json.dumps(content))

    def bind(self, views: Mapping[str, DataFrame]) -> None:
        """Register DataFrames as views for the lifetime of this object, without writing them."""
        self._views.update(views)

    def record(self, name: str) -> TableMetadata | None:
        """Return a table's metadata, or None if it is not committed."""
        path = self._record_path(name)
        if not (self.files.exists(path) and self.files.exists(self.path(name))):
            return None
        try:
            return TableMetadata(**json.loads(self.files.read_text(path)))
        except json.JSONDecodeError:
            return None

    def has(self, name: str) -> bool:
        return name in self._views or self.record(name) is not None

    def tables(self) -> list[str]:
        """List the names of all committed tables and views. A view hides its underlying stored parts."""
        entries = self.files.names(f"{self.root}/_records")
        managed_names = (
            entry.removesuffix(".json").replace("-", "/") for entry in entries
        )
        committed_names = [
            name
            for name in managed_names
            if name.split("/")[0] not in self._views and self.has(name)
        ]
        return sorted([*committed_names, *self._views])

    def require(self, names: Iterable[str]) -> None:
        """Check that the given tables exist, raising `MissingTablesError` with all that do not."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTablesError(missing, self.root)

    def open(self, metadata: TableMetadata) -> DataFrame:
        """Read a table's data files, whether committed or not."""
        path = self.path(metadata.name)
        schema = StructType.fromJson(metadata.schema)
        if metadata.delimited:
            return read_delimited(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path).select(schema.names)

    def read(self, name: str) -> DataFrame:
        if name in self._views:
            return self._views[name]
        metadata = self.record(name)
        if metadata is None:
            raise MissingTablesError([name], self.root)
        return self.open(metadata)

    def count(self, name: str) -> int:
        """Return a table's row count, using its metadata where possible to avoid a scan."""
        metadata = None if name in self._views else self.record(name)
        return (
            self.read(name).count()
            if metadata is None or metadata.rows is None
            else metadata.rows
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that references workspace tables by name, with '/' replaced by '_'.

        The names are scoped to this query as CTEs, so they neither conflict with nor replace the session's views.
        """
        names_by_alias = {
            name.removesuffix(".parquet").replace("/", "_"): name
            for name in self.tables()
        }
        dfs_by_alias = {
            alias: self.read(name)
            for alias, name in names_by_alias.items()
            if alias in query.lower()
        }
        if not dfs_by_alias:
            return self.spark.sql(f"({query}\n)")
        ctes = ", ".join(
            f"{alias} AS (SELECT * FROM {{_{alias}}})" for alias in dfs_by_alias
        )
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        placeholders = {f"_{alias}": df for alias, df in dfs_by_alias.items()}
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **placeholders)

    def _record_path(self, name: str) -> str:
        return f"{self.root}/_records/{name.replace('/', '-')}.json"
