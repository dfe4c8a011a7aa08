"""Helpers for comparing rows and files, and for checking a job's result against its reference SQL in DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from merchflow.sources.schemas import SCHEMAS
from merchflow.statements import load_job_sql


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for change detection."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite `files` with null bytes so that the enclosed block fails if it reads any of them."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    )


def sort_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls last."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return found == wanted


def assert_same_rows(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Doubles may differ by summation error, which is far below a cent."""
    found = sort_rows(found)
    wanted = sort_rows(wanted)
    for actual_row, expected_row in zip(found, wanted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(found) == len(wanted), (len(found), len(wanted))


def assert_matches_job_sql(
    job: Callable, source_dir: str, result_df: DataFrame
) -> None:
    """Assert that `result_df` has the same column names, types and rows as the job's reference SQL returns."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, load_job_sql(job))
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(actual, expected)
