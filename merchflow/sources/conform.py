"""Cast loosely typed tables to their declared schemas without silent data loss."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.errors import SourceError
from merchflow.functions.numbers import (
    fail_on_invalid_cast,
    parse_number,
    round_to_integer,
)
from merchflow.functions.text import normalise_key

_INTEGER_TYPES = ("int", "bigint")
_FLOAT_TYPES = ("float", "double")


def require_columns(df: DataFrame, required_columns: Iterable[str], path: str) -> None:
    """Raise a `SourceError` listing any required columns missing from the table at `path`."""
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise SourceError(f"{path} lacks the columns {', '.join(missing_columns)}")


def cast_to_schema(
    df: DataFrame, schema: Mapping[str, str], key: str | None = None
) -> list[Column]:
    """Return expressions that cast the columns of `df` listed in `schema` to their declared types.

    An invalid value fails the job with an error naming its column, or becomes null if the row's `key` is blank.
    """
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    is_strict = (
        _blank_to_null(key, source_types[key]).isNotNull() if key else F.lit(True)
    )
    return [
        _cast_column(name, source_types[name], data_type, is_strict)
        for name, data_type in schema.items()
    ]


def _blank_to_null(name: str, source_type: str) -> Column:
    """Return the column with strings trimmed, and blanks and NaN converted to null."""
    if source_type == "string":
        return normalise_key(name)
    return (
        F.when(~F.isnan(name), F.col(name))
        if source_type in _FLOAT_TYPES
        else F.col(name)
    )


def _cast_column(
    name: str, source_type: str, target_type: str, is_strict: Column
) -> Column:
    if source_type == target_type:
        return F.col(name)
    source_value = _blank_to_null(name, source_type)
    if target_type in _INTEGER_TYPES and source_type == "string":
        cast_value = parse_number(source_value, target_type)
    elif target_type in _INTEGER_TYPES and source_type.startswith(
        (*_FLOAT_TYPES, "decimal")
    ):
        cast_value = round_to_integer(source_value, target_type)
    elif target_type == "string" and source_type in _FLOAT_TYPES:
        # An id stored as 4711.0 has lost its original format and would match no join key. Only blanks are valid.
        cast_value = F.lit(None).cast(target_type)
    else:
        cast_value = source_value.try_cast(target_type)
    return (
        F.when(is_strict, fail_on_invalid_cast(cast_value, source_value, name))
        .otherwise(cast_value)
        .alias(name)
    )
