"""Tests for reading source files in each format. All rows, including the malformed ones, are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from merchflow.errors import SourceError
from merchflow.plans.catalogue.cleaning import inspect_sources
from merchflow.plans.catalogue.depot_files import (
    erp_file_verdicts,
    ingest_erp_files,
    screen_text_delivery,
)
from merchflow.plans.monthly.stages import load_staging
from merchflow.sources.erp_lines import HEADER
from merchflow.sources.tables import read_checked_source, read_raw_source, read_source
from merchflow.storage.delimited import MULTILINE_CONF_KEY
from tests.comparing import sort_rows
from tests.made_up import to_arrow_table, write_sources


def test_missing_source_error_includes_path(spark, tmp_path):
    with pytest.raises(SourceError, match=f"{tmp_path}/raw_web.parquet"):
        read_source(spark, str(tmp_path), "raw_web")


def test_source_in_two_formats_is_rejected(spark, tmp_path):
    (tmp_path / "raw_web.csv").touch()
    with pytest.raises(SourceError, match="raw_web is ambiguous"):
        read_source(spark, write_sources(tmp_path), "raw_web")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    pq.write_table(
        pa.table({"row_no": [1], "product_id": [1]}), tmp_path / "raw_liaison.parquet"
    )
    with pytest.raises(SourceError, match="lacks the columns id_web"):
        read_checked_source(spark, str(tmp_path), "raw_liaison")


def test_loosely_typed_parquet_is_cast_to_schema_and_assigned_row_numbers(
    spark, tmp_path
):
    source_data = {
        "id_web": [15, None, 17, 18],
        "remark": list("abcd"),
        "product_id": [2.5, 3.5, math.nan, None],
    }
    pq.write_table(pa.table(source_data), tmp_path / "raw_liaison.parquet")
    df = read_checked_source(spark, str(tmp_path), "raw_liaison")
    assert df.dtypes == [
        ("row_no", "bigint"),
        ("product_id", "bigint"),
        ("id_web", "string"),
    ]
    assert sort_rows(df) == [
        (1, 2, "15"),
        (2, 4, None),
        (3, None, "17"),
        (4, None, "18"),
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [("product_id", "twelve"), ("product_id", 1e30), ("id_web", 4711.0)],
)
def test_invalid_cast_fails_job(spark, tmp_path, column, value):
    source_data = {"row_no": [1], "product_id": [1], "id_web": ["a"], column: [value]}
    pq.write_table(pa.table(source_data), tmp_path / "raw_liaison.parquet")
    with pytest.raises(PySparkException, match=f"Cannot convert column {column}"):
        read_checked_source(spark, str(tmp_path), "raw_liaison").collect()


def test_csv_source_preserves_string_ids_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    csv_dir = tmp_path / "raw_liaison.csv"
    csv_dir.mkdir()
    (csv_dir / "b.csv").write_bytes(b"id_web;product_id\n;3\n")
    (csv_dir / "a.csv").write_bytes(
        'id_web;product_id\r\n004711; 12.0 \r\n"é;""x""";\r\n'.encode("utf-8-sig")
    )
    df = read_source(spark, str(tmp_path), "raw_liaison")
    assert sort_rows(df) == [(1, 12, "004711"), (2, None, 'é;"x"'), (3, 3, None)]


def test_single_csv_file_is_split_across_partitions_and_numbered_without_shuffle(
    spark, tmp_path, configure, capsys
):
    lines = "".join(f"{key};w{key}\n" for key in range(1, 3_001))
    (tmp_path / "raw_liaison.csv").write_text(f"product_id;id_web\n{lines}")
    spark.conf.set(MULTILINE_CONF_KEY, "true")
    configure({MULTILINE_CONF_KEY: "false", "spark.sql.files.maxPartitionBytes": "8k"})
    assert (
        read_raw_source(spark, str(tmp_path), "raw_liaison").rdd.getNumPartitions() > 3
    )
    df = read_source(spark, str(tmp_path), "raw_liaison")
    assert sort_rows(df) == [(key, key, f"w{key}") for key in range(1, 3_001)]
    df.explain()
    assert " Exchange" not in capsys.readouterr().out


def test_non_numeric_value_is_profiled_and_fails_staging_unless_key_is_missing(
    spark, tmp_path
):
    def write_erp_csv(*lines: str) -> str:
        (tmp_path / "raw_erp.csv").write_text("\n".join([HEADER, *lines]))
        return str(tmp_path)

    for name in ("raw_liaison", "raw_web"):
        pq.write_table(to_arrow_table(name, []), tmp_path / f"{name}.parquet")
    profile_df = inspect_sources(
        spark, write_erp_csv("1;1;dear;3;instock", "2;1;;3;instock")
    ).where("column_name = 'price'")
    assert sort_rows(profile_df) == [("raw_erp", "price", 3, 2, 1)]
    with pytest.raises(PySparkException, match="Cannot convert column price: dear"):
        load_staging(spark, str(tmp_path))
    assert load_staging(
        spark, write_erp_csv(" ;1;dear;3;instock", "2;1;;3;instock")
    ).first()[:2] == ("raw_erp", 2)


@pytest.fixture
def depot_sources(tmp_path) -> str:
    lines_by_file = {
        "sound.csv": [HEADER, " 1 ;1;9.5;2.5;instock", ""],
        "faulty.csv": [HEADER, "2;0;12;3;", " 3;x;1,5;3;instock", "4;1"],
    }
    rows = [
        {"file_name": name, "line_text": line}
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    return write_sources(tmp_path / "sources", erp_files=rows)


def test_lenient_load_quarantines_malformed_lines_unchanged(
    spark, depot_sources, workspace
):
    ingest_erp_files(spark, depot_sources, workspace.root)
    assert sort_rows(workspace.read("erp_staged")) == [
        (2, "sound.csv", 1, 1, 9.5, 2, "instock"),
        (5, "faulty.csv", 2, 0, 12.0, 3, None),
    ]
    assert sort_rows(workspace.read("erp_quarantine")) == [
        (6, "faulty.csv", " 3;x;1,5;3;instock", "onsale_web"),
        (7, "faulty.csv", "4;1", "cell_count"),
    ]


def test_strict_load_rejects_entire_file_with_malformed_lines(
    spark, depot_sources, workspace
):
    validation_df = erp_file_verdicts(spark, depot_sources, workspace.root)
    assert sort_rows(validation_df) == [
        ("faulty.csv", 3, 1, 0, 1, 1, 0, False),
        ("sound.csv", 1, 0, 0, 0, 0, 0, True),
    ]
    assert sort_rows(
        workspace.read("erp_staged").select("file_name", "product_id")
    ) == [("sound.csv", 1)]


def test_only_cast_failures_in_retained_rows_block_load(
    spark, tmp_path, workspace, caplog
):
    def validate_lines(*lines: str) -> tuple:
        source_dir = write_sources(
            tmp_path,
            erp_files=[{"file_name": "a.csv", "line_text": line} for line in lines],
        )
        return tuple(
            screen_text_delivery(spark, source_dir, workspace.root)
            .where("column_name = 'price'")
            .first()
        )

    non_blocking_lines = [
        HEADER,
        "12;1;9.5;2.5;instock",
        "12;1;dear;1;",
        ";1;dear;1;",
        "12.0;1;;1;",
        "13;dear",
    ]
    assert validate_lines(*non_blocking_lines) == ("price", 4, 1, 2, 0, None, None)
    assert sort_rows(
        workspace.read("erp_typed").select("product_id", "stock_quantity")
    ) == [(12, 1), (12, 2)]

    assert validate_lines(*non_blocking_lines, "14;1; 9,5 ;1;") == (
        "price",
        5,
        1,
        3,
        1,
        7,
        "9,5",
    )
    assert "price in row 7 is '9,5'" in caplog.text and workspace.tables() == [
        "erp_uncast"
    ]
