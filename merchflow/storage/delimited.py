"""Spreadsheet-compatible CSV I/O: UTF-8, a header in every file, ';' as delimiter, quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from merchflow.storage.files import HadoopFileSystem

# Set this session option to false if no source field contains a line break. Files can then be split across tasks.
MULTILINE_CONF_KEY = "spark.merchflow.csv.lineBreaksInCells"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
}

# Without the last option, the reader treats U+0000 as an escape character and drops it from quoted text.
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def _format_header(columns: Sequence[str]) -> str:
    return ";".join('"' + name.replace('"', '""') + '"' for name in columns)


def _format_cell(column: StructField) -> Column:
    text = F.col(column.name).cast("string")
    quote = F.lit('"')
    if not isinstance(column.dataType, NumericType | BooleanType):
        text = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.coalesce(text, F.lit('""'))


def _write_lines(lines_df: DataFrame, path: str) -> None:
    lines_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
    fs = HadoopFileSystem(lines_df.sparkSession, path)
    for name in fs.names(path):
        if name.endswith(".txt"):
            fs.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.csv")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to `path`. Text is quoted; numbers and booleans are not.

    Spark's CSV writer cannot quote by data type, so the lines are formatted here.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    header = F.when(
        F.monotonically_increasing_id() % (1 << 33) == 0, _format_header(df.columns)
    )
    _write_lines(
        df.select(
            F.concat_ws("\n", header, F.concat_ws(";", *map(_format_cell, df.schema)))
        ),
        path,
    )


def write_header(spark: SparkSession, columns: Sequence[str], path: str) -> None:
    """Write a single header-only file for an empty table."""
    _write_lines(
        spark.range(1, numPartitions=1).select(F.lit(_format_header(columns))), path
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `write_delimited` output, preserving spaces, quotes and line breaks. Malformed records fail the read."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        **_STRICT_READ_OPTIONS,
        **_CSV_OPTIONS,
    )


def get_sheet_read_options(spark: SparkSession) -> dict[str, object]:
    """Return the CSV options for batch and streaming reads of spreadsheet exports."""
    return {
        "multiLine": spark.conf.get(MULTILINE_CONF_KEY, "true"),
        **_STRICT_READ_OPTIONS,
        **_CSV_OPTIONS,
    }


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a spreadsheet export with any line endings as string columns named by its header."""
    return spark.read.csv(path, **get_sheet_read_options(spark))
