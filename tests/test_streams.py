"""Tests for how streaming jobs handle failures, restarts and late-arriving files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from merchflow.errors import SourceError
from merchflow.outputs import open_output
from merchflow.sources.schemas import SCHEMAS
from merchflow.sources.tables import read_source
from merchflow.statements import with_shared_tables
from merchflow.streaming.catalogue import stream_clean_listing, stream_ingest_erp_files
from merchflow.streaming.feeds import Intake, StreamJob
from merchflow.streaming.kpis import stream_live_kpis
from merchflow.streaming.messages import (
    stream_feed_quality,
    stream_land_changes,
    stream_premium_alerts,
)
from merchflow.streaming.stockouts import stream_stockout_periods
from tests.comparing import assert_matches_job_sql, assert_same_rows, sort_rows, run_sql
from tests.made_up import (
    EdgeCaseGenerator,
    to_arrow_table,
    make_catalogue_extracts,
    write_sources,
)

# Jobs that write a table besides the one they return: (table name, column to check, SQL for its expected values).
SIDE_TABLES = {
    stream_ingest_erp_files: (
        "depot_quarantine",
        "row_no",
        "SELECT row_no FROM judged_lines WHERE reject_reason > ''",
    ),
    stream_land_changes: (
        "quarantined_changes",
        "change_id",
        "SELECT DISTINCT change_id FROM erp_changes WHERE product_id IS NULL",
    ),
    stream_live_kpis: ("live_kpis", "batch_no", "FROM range(3)"),
}


def write_posts_file(
    source_dir: Path, file_name: str, posts: list[dict], days_old: int = 0
) -> None:
    """Write posts to a Parquet file and move it atomically into the watched directory."""
    watched_dir = source_dir / "raw_web.parquet"
    temp_path = source_dir / file_name
    watched_dir.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table("raw_web", posts), temp_path)
    os.utime(temp_path, (time.time() - days_old * 86_400,) * 2)
    temp_path.rename(watched_dir / file_name)


@pytest.fixture(scope="module")
def three_files(tmp_path_factory) -> Intake:
    """Split each edge-case feed into three files and return options that ingest one file per micro-batch."""
    feed_dir = tmp_path_factory.mktemp("feeds")
    tables = EdgeCaseGenerator(seed=1).tables()
    for name in ("erp_files", "raw_web", "erp_changes", "web_changes"):
        (feed_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, tables[name][part::3]),
                feed_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return Intake(batch_bytes=1, feed_dir=str(feed_dir))


@pytest.mark.parametrize(
    "job",
    [
        *SIDE_TABLES,
        stream_clean_listing,
        stream_feed_quality,
        stream_premium_alerts,
        stream_stockout_periods,
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_sources, three_files, workspace, monkeypatch, job
):
    processed_batch_ids = []
    original_run = StreamJob.run

    def run_with_one_failure(stream_job, stream, handle):
        def handle_then_fail_once(batch_df, batch_id):
            handle(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("stopped before the checkpoint was written")

        original_run(stream_job, stream, handle_then_fail_once)

    monkeypatch.setattr(StreamJob, "run", run_with_one_failure)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job(spark, odd_sources, workspace.root, three_files)
    result_df = job(spark, odd_sources, workspace.root, three_files)

    assert processed_batch_ids == [0, 1, 1, 2]
    assert_matches_job_sql(job, odd_sources, result_df)
    if job in SIDE_TABLES:
        table, column, query = SIDE_TABLES[job]
        assert_same_rows(
            workspace.read(table).select(column),
            run_sql(odd_sources, with_shared_tables(query)),
        )


def test_each_run_ingests_only_unprocessed_files_regardless_of_age(
    spark, tmp_path, workspace
):
    def run_listing_job() -> list[tuple]:
        return sort_rows(
            stream_clean_listing(spark, str(tmp_path), workspace.root).select(
                "sku", "row_no", "rows_seen"
            )
        )

    write_posts_file(
        tmp_path,
        "first.parquet",
        [{"row_no": 1, "sku": "a", "post_type": "attachment"}],
    )
    assert run_listing_job() == [("a", 1, 1)]
    write_posts_file(
        tmp_path,
        "forgotten.parquet",
        [{"row_no": 2, "sku": " a", "post_type": "product"}],
        days_old=400,
    )
    assert run_listing_job() == [("a", 2, 2)]
    assert run_listing_job() == [("a", 2, 2)]


@pytest.mark.parametrize("numbered", [True, False])
def test_csv_file_arriving_between_runs_is_ingested_once(
    spark, tmp_path, workspace, numbered
):
    def run_ingest_job() -> list[tuple]:
        master_df = stream_ingest_erp_files(spark, str(tmp_path), workspace.root)
        return sort_rows(master_df.select("product_id", "price", "accepted_lines"))

    def write_erp_file(name: str, lines: dict[int, str]) -> None:
        rows = [
            ("row_no", "file_name", "line_text"),
            *((str(row_no), name, f'"{line}"') for row_no, line in lines.items()),
        ]
        (tmp_path / "erp_files.csv" / name).write_text(
            "\n".join(";".join(row[not numbered :]) for row in rows)
        )

    (tmp_path / "erp_files.csv").mkdir()
    assert run_ingest_job() == []
    write_erp_file("south.csv", {1: "7;1;1.5;1;instock"})
    assert run_ingest_job() == [(7, 1.5, 1)]
    write_erp_file(
        "north.csv",
        {2: "7;1;2.5;1;instock", 3: "8;1;3.5;1;instock", 4: "8;1;4.5;1;instock"},
    )
    assert run_ingest_job() == run_ingest_job() == [(7, 1.5, 2), (8, 3.5, 2)]


def test_modified_single_file_source_fails_next_run(spark, tmp_path, workspace):
    messages = [
        {"change_id": key, "product_id": key, "sent_at": datetime(2026, 8, 1)}
        for key in range(3)
    ]
    source_dir = write_sources(tmp_path, erp_changes=messages[:1])
    assert [
        stream_land_changes(spark, source_dir, workspace.root).count() for _ in range(2)
    ] == [1, 1]
    with pytest.raises(SourceError, match="erp_changes.parquet has changed"):
        stream_land_changes(
            spark, write_sources(tmp_path, erp_changes=messages), workspace.root
        )


@pytest.mark.parametrize("backlog", [4, 12])
def test_batch_size_does_not_grow_with_backlog(spark, tmp_path, backlog):
    for file_index in range(backlog):
        write_posts_file(tmp_path, f"{file_index}.parquet", [{"sku": "a"}])
    batch_bytes = 2 * (tmp_path / "raw_web.parquet" / "0.parquet").stat().st_size
    job = StreamJob(
        spark, "sizes", str(tmp_path), None, Intake(batch_bytes=batch_bytes)
    )
    batch_sizes = []
    job.run(
        job.open("raw_web"), lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [2] * (backlog // 2)


def test_late_message_splits_published_stockout_period(spark, tmp_path, workspace):
    def ingest_and_get_periods(*changes: tuple) -> list[tuple]:
        rows = [
            {
                "change_id": day,
                "product_id": 1,
                "changed_at": datetime(2026, 8, day),
                **fields,
            }
            for day, fields in changes
        ]
        pq.write_table(
            to_arrow_table("erp_changes", rows), feed_dir / f"{changes[0][0]}.parquet"
        )
        periods = sort_rows(
            stream_stockout_periods(spark, str(tmp_path), workspace.root)
        )
        return [
            (key, period_no, start and start.day, end and end.day, reason)
            for key, period_no, start, end, reason in periods
        ]

    (feed_dir := tmp_path / "erp_changes.parquet").mkdir()
    sold_out = [{"product_id": key, "stock_quantity": 0} for key in (1, 2)]
    pq.write_table(to_arrow_table("raw_erp", sold_out), tmp_path / "raw_erp.parquet")
    unsplit_period = (1, 1, None, 9, "removed")
    open_period = (2, 1, None, None, None)
    assert ingest_and_get_periods(
        (5, {"stock_quantity": -1}), (9, {"is_deleted": True})
    ) == [unsplit_period, open_period]
    corrected_periods = [
        (1, 1, None, 3, "restocked"),
        (1, 2, 5, 9, "removed"),
        open_period,
    ]
    assert (
        ingest_and_get_periods((3, {"stock_quantity": 6}), (7, {})) == corrected_periods
    )


def test_feed_can_be_partitioned_by_column_not_in_schema(spark, tmp_path):
    partition_dir = tmp_path / "erp_changes.parquet" / "depot=north"
    partition_dir.mkdir(parents=True)
    message = {
        "change_id": 1,
        "product_id": 7,
        "changed_at": datetime(2026, 8, 1),
        "sent_at": datetime(2026, 8, 2),
    }
    pq.write_table(
        to_arrow_table("erp_changes", [message]), partition_dir / "first.parquet"
    )
    for df in (
        stream_land_changes(spark, str(tmp_path)),
        read_source(spark, str(tmp_path), "erp_changes"),
    ):
        assert (df.columns, df.count()) == (list(SCHEMAS["erp_changes"]), 1)


def test_live_kpis_match_monthly_extracts_when_feeds_are_empty(spark, tmp_path):
    for name, rows in make_catalogue_extracts([1.0, 2.5]).items():
        pq.write_table(to_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    for feed in ("erp_changes", "web_changes"):
        (tmp_path / f"{feed}.parquet").mkdir()
    assert sort_rows(stream_live_kpis(spark, str(tmp_path))) == [(7.0, 2, 0, 2)]
    assert stream_land_changes(spark, str(tmp_path)).isEmpty()


def test_job_with_trigger_interval_keeps_polling_for_new_files(
    spark, tmp_path, workspace
):
    write_posts_file(tmp_path, "first.parquet", [{"row_no": 1, "sku": "a"}])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_clean_listing,
            spark,
            str(tmp_path),
            workspace.root,
            Intake("100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert open_output(spark, workspace.root).count("streamed_listing") == 1
            write_posts_file(tmp_path, "second.parquet", [{"row_no": 2, "sku": "b"}])
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert sort_rows(future.result().select("sku")) == [("a",), ("b",)]
