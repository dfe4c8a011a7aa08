"""Validated numeric casts. Integer conversions round half to even, whereas a plain cast would truncate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain decimal string as `data_type` ('int', 'bigint' or 'double'); null if malformed or out of range."""
    if data_type == "double":
        return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    # Rounding depends only on the first fractional digit and whether any later digit is non-zero, so a
    # fraction of any length can be shortened to two digits before casting to a fixed-precision decimal.
    shortened = F.regexp_replace(text, r"(\.[0-9])0*([1-9]?)[0-9]*", "$1$2")
    rounded = F.bround(shortened.try_cast("decimal(22,2)")).try_cast(data_type)
    integer_value = F.when(text.contains("."), rounded).otherwise(
        text.try_cast(data_type)
    )
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), integer_value)


def round_to_integer(number: Column, data_type: str) -> Column:
    """Round half to even and cast to `data_type` ('int' or 'bigint'); null if NaN or out of range."""
    return F.bround(number).try_cast(data_type)


def fail_on_invalid_cast(
    converted: Column, original: Column, column_name: str
) -> Column:
    """Return `converted`, failing the job if the cast turned a non-null `original` value into null."""
    message = F.concat(
        F.lit(f"Cannot convert column {column_name}: "), original.cast("string")
    )
    return F.when(original.isNotNull(), F.coalesce(converted, F.raise_error(message)))
