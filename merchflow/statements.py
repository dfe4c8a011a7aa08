"""Load the DuckDB reference queries that tests use to verify each Spark job's result independently."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).parent / "plans" / "shared_tables.sql"


def with_shared_tables(query: str) -> str:
    """Prefix a query with the shared definitions of the cleaned, merged and updated tables."""
    return f"{_SHARED_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_job_sql(job: Callable) -> str | None:
    """Load `<job name>.sql` from the job's module directory and add the shared tables. Return None if it is missing."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return (
        with_shared_tables(path.read_text(encoding="utf-8")) if path.exists() else None
    )
