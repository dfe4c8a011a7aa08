"""WARC archive I/O: a writer that deduplicates payloads and a reader that splits files across tasks.

Each record is a separate gzip member. A task scans its byte range for the gzip magic bytes and validates candidates
by decompressing them and parsing the WARC header. It reads every record that starts in its range, wherever it ends.

Tasks open files through `pyarrow.fs`, so the archives must be on a file system shared by all executors.
"""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from merchflow.errors import SourceError, UnsafeOutputError
from merchflow.llm.blocks import BLOCK_BYTES, block_slices, ship_package
from merchflow.operators.joins import lookup_join
from merchflow.storage.files import HadoopFileSystem
from merchflow.storage.scratch import ScratchSpace

MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, url string, "
    "headers map<string, string>, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 14
_SMALLEST_SPLIT = 128 << 10
_LARGEST_SPLIT = 128 << 20

# Maximum size of a deflate stored block, which holds incompressible data (such as a nested archive) verbatim.
_STORED_BLOCK_BYTES = 65_535


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record_id(*columns: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = F.sha1(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _encode_record(page: dict, date: str) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    block += page["payload"]
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if page["refers_to"] else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it, so a failed task leaves no partial archive."""
    pages = (
        page
        for batch in batches
        for part in block_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(_encode_record(page, date))
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page to a new or empty folder, with the integer `key` in the `Page-ID` header.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest key becomes the
    response record and the rest become revisit records. Null keys sort lowest. Null payloads are written as empty and
    null URLs as 'about:blank'. Duplicate rows are each written with the same record ID. Other columns are not read.
    Empty input produces no files.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.names(folder):
        raise UnsafeOutputError(f"{folder} is not empty.")
    fs.create_folder(folder)
    ship_package(spark)

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        content.alias("payload"),
    )
    records = records.withColumns(
        {"digest": F.sha1("payload"), "size": F.length("payload")}
    )
    records = records.withColumn(
        "record_id", _record_id(F.lit(date), *map(F.col, ("page_id", "url", "digest")))
    )
    original = F.max(F.struct("page_id", "record_id"))["record_id"].alias("original")
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, F.expr("count(*) n"))
    )

    with ScratchSpace(spark) as scratch:
        joined = lookup_join(
            records,
            scratch.keep(originals.where("n > 1").drop("n")),
            ["digest"],
            "left",
        )
        joined = joined.withColumn("refers_to", F.nullif("original", "record_id"))
        joined = joined.withColumn(
            "payload", F.nvl2("refers_to", F.lit(b""), "payload")
        )
        write_partition = partial(_write_archive, folder=fs.uri(folder), date=date)
        joined.mapInArrow(write_partition, "archive string").write.save(
            format="noop", mode="append"
        )


class _Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def _decompress_member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """Return the content and end offset of the gzip member at `start`, or None if corrupt, truncated or not WARC."""
    file.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not b"WARC/".startswith(content[:5]):
            return None
    return bytes(content), file.tell() - len(decompressor.unused_data)


def _read_record_at(file: BinaryIO, start: int) -> _Record | None:
    """Parse the record at `start`. Return None unless it has a type, an ID and a correct Content-Length."""
    if not (member := _decompress_member(file, start)):
        return None
    head, _, body = member[0].partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not ({"warc-type", "warc-record-id"} <= headers.keys() and length.isdecimal()):
        return None
    return (
        _Record(start, member[1], headers, body[: int(length)])
        if body[int(length) :] == _BLANK_LINE
        else None
    )


def _is_record_boundary(file: BinaryIO, start: int, size: int) -> bool:
    """Check that valid records run from `start` to EOF or beyond one stored block, ruling out a nested archive."""
    position = start
    while position < size and position - start <= _STORED_BLOCK_BYTES:
        if not (record := _read_record_at(file, position)):
            return False
        position = record.end
    return True


def _find_candidate_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _read_split_records(uri: str, size: int, start: int, end: int) -> Iterator[_Record]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
        boundaries = (
            pos
            for pos in _find_candidate_offsets(file, start, end)
            if _is_record_boundary(file, pos, size)
        )
        if (position := next(boundaries, None) if start else 0) is None:
            return
        while position < end and (record := _read_record_at(file, position)):
            yield record
            position = record.end
        # The next split skips offsets that fail this check, so corruption must be reported here.
        if not _is_record_boundary(file, position, size):
            raise SourceError(
                f"{uri} is damaged, or not compressed record by record, at or after byte {position}."
            )


def _record_to_row(uri: str, record: _Record) -> dict[str, object]:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return {
        "path": uri,
        "offset": record.start,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": record.block.partition(_BLANK_LINE)[2] if is_http else record.block,
    }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_split_records(**split):
            rows.append(_record_to_row(split["uri"], record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read each record of the `.warc.gz` files under `path` exactly once, with one task per `split_bytes` of a file.

    The default split size targets a few splits per core and is capped at 128 MB.

    Each row contains `path`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, `headers` (keyed by
    lowercase name) and `payload` (the raw body for HTTP messages). A corrupt file fails the read with its path
    and byte offset. An empty folder returns no rows.
    """
    ship_package(spark)
    listing = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.where("length > 0").select(
        F.col("_metadata.file_path").alias("uri"), F.col("length").alias("size")
    )
    if split_bytes is None:
        target_bytes = (files.agg(F.sum("size")).first()[0] or 0) // (
            4 * spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(target_bytes, _SMALLEST_SPLIT), _LARGEST_SPLIT)
    splits = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    )
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    read_partition = partial(
        _read_ranges, schema=to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    )
    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an `original` struct with `columns` from the response each revisit refers to, or null if there is none."""
    records = records.drop("original")
    record_type = F.col("record_type")
    responses = records.where(record_type == "response").dropDuplicates(["record_id"])
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    resolved = lookup_join(
        records.where(record_type == "revisit"), originals, ["refers_to"], "left"
    )
    return resolved.unionByName(
        records.where(~record_type.eqNullSafe("revisit")), allowMissingColumns=True
    )
