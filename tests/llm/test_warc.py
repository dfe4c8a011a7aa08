"""Tests for writing and reading WARC archives. All pages, URLs and corrupt records are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from merchflow.errors import UnsafeOutputError
from merchflow.llm.warc import read_warc, resolve_revisits, write_warc
from merchflow.session import create_small_df
from tests.comparing import sort_rows


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def build_gzip_member(
    record_id: str, payload: bytes, compression_level: int = 6
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", compression_level)


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    shared_html = "é" * 500
    short_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_by_id = {
        1: shared_html,
        9: shared_html,
        None: shared_html,
        3: short_html,
        4: short_html,
        5: None,
        6: "",
        7: warc_like_html,
        8: "long " * 1_000_000,
    }
    rows = [
        (page_id, page_id and f"http://example.com/{page_id} é\r\nPage-ID: 0", html)
        for page_id, html in html_by_id.items()
    ]
    rows += rows[:2]
    output_dir = str(tmp_path / "with a space")
    write_warc(
        create_pages_df(spark, rows).withColumns(
            {"digest": F.lit(1), "payload": F.lit(2)}
        ),
        output_dir,
    )

    records_df = read_warc(spark, output_dir, split_bytes=2_000).withColumn(
        "page_id", F.expr("bigint(headers['page-id'])")
    )
    resolved = resolve_revisits(records_df, ["page_id", "payload"]).collect()
    actual = [
        (row.page_id, bytes((row.original or row).payload).decode()) for row in resolved
    ]
    assert sort_rows(actual) == sort_rows(
        (page_id, html or "") for page_id, _, html in rows
    )
    revisits = [
        (row.page_id, row.original.page_id, row.payload)
        for row in resolved
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == [(1, 9, b""), (1, 9, b""), (None, 9, b"")]
    assert {"about:blank", "http://example.com/3%20%C3%A9%0D%0APage-ID:%200"} <= {
        row.url for row in resolved
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in Path(output_dir).iterdir()
    )


@pytest.mark.parametrize("beyond_boundary", [-1, 0, 1, 2])
def test_reads_each_record_once_regardless_of_split_boundary(
    spark, tmp_path, beyond_boundary
):
    members = [
        build_gzip_member(f"<urn:test:{index}>", b"\x1f\x8b\x08" * index, 0)
        for index in range(6)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(
        spark, str(tmp_path), len(members[0]) + beyond_boundary
    ).select("offset", "record_id")
    assert sort_rows(records_df) == [
        (len(b"".join(members[:index])), f"<urn:test:{index}>") for index in range(6)
    ]


def test_archive_nested_in_payload_is_not_parsed_as_records(spark, tmp_path):
    rng = random.Random(1)
    nested_archive = b"".join(
        build_gzip_member("<urn:test:inner>", rng.randbytes(900)) for _ in range(150)
    )
    payloads = {
        "<urn:test:1>": b"first",
        "<urn:test:2>": nested_archive,
        "<urn:test:3>": b"last",
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            build_gzip_member(record_id, payload, 0)
            for record_id, payload in payloads.items()
        )
    )
    assert (
        dict(
            read_warc(spark, str(tmp_path), 20_000)
            .select("record_id", "payload")
            .collect()
        )
        == payloads
    )


@pytest.mark.parametrize("damaged", [0, 70, 149])
def test_read_raises_on_corrupt_record(spark, tmp_path, damaged):
    rng = random.Random(2)
    members = [
        build_gzip_member(f"<urn:test:{index}>", rng.randbytes(1_000))
        for index in range(150)
    ]
    members[damaged] = members[damaged][:-30]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path), 40_000).count()


def test_write_handles_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    write_warc(create_pages_df(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()
    (tmp_path / "notes.txt").touch()
    with pytest.raises(UnsafeOutputError):
        write_warc(create_pages_df(spark, []), str(tmp_path))
