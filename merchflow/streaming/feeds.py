"""Streaming source readers and a checkpointed job runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from merchflow.errors import SourceError
from merchflow.operators.ordered import number_records, with_file_metadata
from merchflow.session import create_small_df
from merchflow.sources.schemas import SCHEMAS, to_ddl
from merchflow.sources.tables import (
    read_raw_source,
    resolve_source_path,
    cast_source_columns,
)
from merchflow.storage.delimited import get_sheet_read_options
from merchflow.storage.files import HadoopFileSystem
from merchflow.storage.scratch import scratch_scope
from merchflow.storage.workspace import Workspace

# By default, Spark ignores new files that are more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Rows without a `row_no` are numbered within their batch. Each batch reserves a range of this size.
_ROWS_PER_BATCH = 10**12


@dataclass(frozen=True)
class Intake:
    """Ingestion settings for a streaming job.

    The job stops once all available files are processed, unless `every` sets a trigger interval such as '1 minute'.
    Each batch reads up to `batch_bytes` per feed, or a single larger file, and defers the remaining files to the
    next batch. Feeds are read from `feed_dir`, which defaults to the source directory.
    """

    every: str | None = None
    batch_bytes: int = 32 << 30
    feed_dir: str | None = None


class StreamJob:
    """A named streaming job that checkpoints to `output_dir` and resumes from there on restart."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source_dir: str,
        output_dir: str | None,
        intake: Intake,
    ):
        self.spark = spark
        self.name = name
        self.feed_dir = intake.feed_dir or source_dir
        self.workspace = Workspace(spark, output_dir)
        self.intake = intake
        self._single_files: list[str] = []

    def open(self, source: str, columns: list[str] | None = None) -> DataFrame:
        """Read a source in place as a stream with its declared schema, optionally selecting only `columns`.

        A directory of Parquet or text files is monitored for new files. A single-file source is read once,
        and the job fails if that file changes afterwards. All text files must have the same header as the first;
        if it has no `row_no`, that column is added to each batch instead of to the stream.
        """
        path = resolve_source_path(self.spark, self.feed_dir, source)
        schema = SCHEMAS[source]
        fs, columns = HadoopFileSystem(self.spark, path), columns or list(schema)
        path_glob = path
        if not fs.is_folder(path):
            self._single_files.append(path)
            # Spark streams only from directories and globs, so use a glob that matches just this file.
            path_glob = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=self.intake.batch_bytes
        )
        if path.endswith(".parquet"):
            return reader.schema(to_ddl(schema)).parquet(path_glob).select(columns)

        header = (
            read_raw_source(self.spark, self.feed_dir, source).columns
            if fs.size(path)
            else schema
        )
        string_schema = to_ddl({f"`{name}`": "string" for name in header})
        raw_df = reader.options(**get_sheet_read_options(self.spark)).csv(
            path_glob, string_schema
        )
        if "row_no" in header or "row_no" not in columns:
            return raw_df.select(*cast_source_columns(raw_df, source, columns))
        data_columns = [name for name in columns if name != "row_no"]
        return with_file_metadata(raw_df).select(
            *cast_source_columns(raw_df, source, data_columns), "_file", "_split"
        )

    def run(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Run the query, calling `batch_handler` with each micro-batch and its batch number.

        After a failure, Spark replays the unfinished batch with the same number, so the handler must be idempotent.
        If no file has arrived yet, an empty batch numbered -1 lets the job create its tables.
        """

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            self._require_unchanged_files()
            with scratch_scope(self.spark):
                if "_file" in batch_df.columns:
                    batch_df = number_records(
                        batch_df, "row_no", first=batch_no * _ROWS_PER_BATCH + 1
                    )
                batch_handler(batch_df, batch_no)

        self._require_unchanged_files()
        checkpoint = self.workspace.claim(f"checkpoints/{self.name}")
        trigger = (
            {"processingTime": self.intake.every}
            if self.intake.every
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.trigger(**trigger)
            .foreachBatch(process_batch)
            .start(checkpointLocation=checkpoint)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.workspace.files.names(f"{checkpoint}/offsets"):
            process_batch(create_small_df(self.spark, [], stream_df.schema), -1)

    def _require_unchanged_files(self) -> None:
        """Raise if a single-file source has changed.

        The checkpoint tracks files by name only, so rows appended to a file would be silently skipped.
        """
        state_key = f"{self.name}_files"
        tracked_files = self.workspace.note(state_key) or {}
        for path in self._single_files:
            fs = HadoopFileSystem(self.spark, path)
            file_status = {"bytes": fs.size(path), "modified": fs.modified(path)}
            if path not in tracked_files:
                tracked_files[path] = file_status
                self.workspace.write_note(state_key, tracked_files)
            elif tracked_files[path] != file_status:
                raise SourceError(
                    f"{path} has changed since it was read. Deliver new rows as new files in a folder."
                )
