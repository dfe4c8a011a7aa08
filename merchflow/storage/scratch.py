"""Intermediate results materialised in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from merchflow.errors import UnsafeOutputError
from merchflow.storage.files import HadoopFileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise UnsafeOutputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_create_temp_dir(spark, f"file:{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit."""
    return _create_temp_dir(spark, get_scratch_root(spark))


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir}/merchflow-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, temp_dir).create_temporary(temp_dir)
    return temp_dir


def write_with_metrics(
    rows: DataFrame,
    metrics: Mapping[str, Column],
    write_fn: Callable[[DataFrame], None],
) -> dict:
    """Call `write_fn` and return aggregate metrics for the rows it wrote, without a second pass.

    The metrics are computed in the write stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return observation.get


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted on context manager exit or else on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        HadoopFileSystem(self._spark, self._folder).remove_temporary(self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` for reuse. Parquet lets each consumer scan only the columns it needs."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_observing(
        self, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[DataFrame, dict]:
        """Like `keep`, but also return the metrics observed during the write."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        observed = write_with_metrics(rows, metrics, lambda df: df.write.parquet(path))
        return rows.sparkSession.read.schema(rows.schema).parquet(path), observed

    def keep_counting(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `keep`, but also return the row count."""
        materialised_df, metrics = self.keep_observing(rows, {"rows": F.count("*")})
        return materialised_df, metrics["rows"]


_active_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialised in the block. Long-running jobs need this to bound storage."""
    with ScratchSpace(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` until the active `scratch_scope` exits.

    Outside a scope, the files are retained until application exit, since a returned result may depend on them.
    """
    return (_active_scratch.get() or ScratchSpace(rows.sparkSession)).keep(rows)


def materialise_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Like `materialise`, but also return the metrics observed during the write."""
    return (_active_scratch.get() or ScratchSpace(rows.sparkSession)).keep_observing(
        rows, metrics
    )
