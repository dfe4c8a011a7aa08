"""Normalisation of identifiers and titles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invisible characters that copy-pasting can leave in spreadsheet cells.
INVISIBLE_CHARS = " \t\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}"


def normalise_key(column: Column | str) -> Column:
    """Return the key as a string with spaces trimmed, or null if empty. Preserves case, tabs and leading zeros."""
    return F.nullif(F.trim(column), F.lit(""))


def has_key(column: Column | str) -> Column:
    """Check that the normalised key is not null, in a form that allows predicate pushdown of the null check."""
    return F.isnotnull(column) & (F.trim(column) != "")


def normalise_spreadsheet_id(column: Column | str) -> Column:
    """Lowercase ASCII letters and strip spreadsheet artefacts: invisible characters, trailing '.0' and leading zeros."""
    cleaned = F.translate(column, ascii_uppercase + INVISIBLE_CHARS, ascii_lowercase)
    return F.nullif(
        F.ltrim(F.regexp_replace(cleaned, r"\.0\z", ""), F.lit("0")), F.lit("")
    )


def normalise_nfc(column: Column | str) -> Column:
    """Normalise text to Unicode NFC, treating null as an empty string.

    Spark has no built-in function for this, but calling its bundled ICU library avoids a Python UDF.
    """
    text = F.coalesce(column, F.lit(""))
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )


def normalise_title(column: Column | str) -> Column:
    """Normalise a title to lowercase NFC, collapsing and trimming ASCII whitespace. Null becomes an empty string."""
    return F.trim(F.regexp_replace(F.lower(normalise_nfc(column)), r"\s+", " "))


def words(column: Column | str) -> Column:
    """Tokenise text into distinct lowercase words and numbers after stripping HTML tags and entities."""
    plain_text = F.regexp_replace(
        F.lower(normalise_nfc(column)), r"</?[a-z][^<>]*>|&#?\w+;", " "
    )
    return F.array_distinct(
        F.regexp_extract_all(plain_text, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
