"""Helpers for running vectorised code in Spark tasks, on row blocks sized independently of the partition."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from merchflow.storage.files import HadoopFileSystem
from merchflow.storage.scratch import create_scratch_dir

BLOCK_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors. Skipped when running from an archive, which was already submitted."""
    if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark)
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    HadoopFileSystem(spark, scratch_dir).write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext)


def block_slices(
    texts: pa.Array, size: int = BLOCK_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Yield slices of at most `size` bytes, adding `row_bytes` of overhead per row. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into blocks with at most `size` bytes of `text`. An oversized text gets its own block."""
    return (
        batch[block_slice]
        for batch in batches
        for block_slice in block_slices(batch["text"], size)
    )


def make_block_udf(
    block_fn: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    size: int = BLOCK_BYTES,
    row_bytes: int = 0,
) -> Callable[..., Column]:
    """Wrap `block_fn` in an Arrow UDF that returns a struct with the schema `schema_ddl`.

    `block_fn` maps a block of texts to one array per struct field.
    """
    ship_package(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        slices = block_slices(columns[0], size, row_bytes)
        results = (
            block_fn(*(column[block_slice] for column in columns))
            for block_slice in slices
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return F.arrow_udf(apply_in_blocks, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def nest_row_with_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Nest each row in a `row` struct alongside its `text`, so columns added later cannot overwrite the originals."""
    return df.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))


def group_values_by_row(
    row_indices: np.ndarray, size: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into one list for each of `size` rows. The values must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(size + 1)).astype(np.int32), values
    )
