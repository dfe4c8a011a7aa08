"""Tests for workspaces and the table types they store. The edge-case strings are synthetic."""

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from merchflow.errors import MissingTablesError, UnsafeOutputError
from merchflow.session import create_small_df
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.message_log import MessageLog
from merchflow.storage.partitioned import PartitionedTable
from merchflow.storage.scratch import materialise, scratch_scope, get_scratch_root
from merchflow.storage.workspace import Workspace
from tests.comparing import get_file_mtimes, sort_rows, unreadable
from tests.made_up import EDGE_CASE_TEXTS


def sum_per_key(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def create_amounts_df(spark, rows):
    return create_small_df(spark, rows, "key int, amount bigint")


def test_table_is_visible_only_between_commit_and_discard(spark, workspace):
    record = workspace.write("numbers", spark.range(3))
    assert workspace.tables() == []

    workspace.commit([record])
    reopened = Workspace(spark, workspace.root)
    assert (reopened.tables(), reopened.count("numbers")) == (["numbers"], 3)

    workspace.discard(["numbers", "never_written"])
    with pytest.raises(MissingTablesError, match="numbers"):
        reopened.read("numbers")


def test_sql_resolves_tables_by_name_without_changing_session_views(spark, workspace):
    spark.range(100).createTempView("wanted")
    workspace.store("report/numbers", spark.range(4))
    workspace.bind({"wanted": spark.range(2, 9)})
    query = "WITH common AS (FROM report_numbers JOIN wanted USING (id)) SELECT id, '{x}' FROM common ORDER BY id DESC"
    result_df = workspace.sql(query)
    views = [view.name for view in spark.catalog.listTables()]
    spark.catalog.dropTempView("wanted")
    assert views == ["wanted"]
    assert list(map(tuple, result_df.collect())) == [(3, "{x}"), (2, "{x}")]


def test_unmanaged_directory_is_not_overwritten(spark, workspace):
    unmanaged_file = Path(workspace.path("photos")) / "cellar.jpg"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(UnsafeOutputError):
        workspace.store("photos", spark.range(1))
    assert unmanaged_file.exists()


@pytest.mark.parametrize("name", ["", "..", "../other", "/absolute", "_records", "a*"])
def test_unsafe_table_name_is_rejected(spark, workspace, name):
    with pytest.raises(UnsafeOutputError):
        workspace.store(name, spark.range(1))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    assert all(
        get_scratch_root(spark) in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(rows) -> bool:
        return all(
            Path(file.removeprefix("file:")).exists() for file in rows.inputFiles()
        )

    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialise(spark.range(3))
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)


def test_csv_round_trip_preserves_arbitrary_text(spark, workspace):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices('";\\\n\r \t#,\0é', k=rng.randrange(1, 7)))
        for _ in range(3_000)
    ]
    rows = [
        (text, index, index / 7, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, *random_texts, None])
    ]
    df = create_small_df(
        spark, rows, "first string, place int, share double, last string"
    )
    assert sort_rows(
        workspace.store("texts", df.repartition(3), delimited=True)
    ) == sort_rows(rows)

    records = []
    for path in Path(workspace.path("texts")).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, delimiter=";", strict=True)
    assert {int(record["place"]): record["last"] or None for record in records} == {
        row[1]: row[0] for row in rows
    }


def test_empty_csv_table_is_written_with_header(spark, workspace):
    assert (
        workspace.store("nothing", create_amounts_df(spark, []), delimited=True).count()
        == 0
    )
    assert [
        file.read_text() for file in Path(workspace.path("nothing")).glob("*.csv")
    ] == ['"key";"amount"\n']


def test_keyed_table_stays_correct_with_bounded_storage_across_snapshots(
    spark, workspace
):
    table = KeyedTable(workspace, "sums", "key", sum_per_key, snapshot_every=3)
    expected = dict.fromkeys(range(100), 1)
    table.reset(create_amounts_df(spark, expected.items()))
    for batch_id in range(8):
        batch = [(batch_id, 5), (batch_id, 5), (100 + batch_id, 7)]
        table.apply(create_amounts_df(spark, batch), batch_id)
        table.apply(create_amounts_df(spark, batch), batch_id)
        expected |= {batch_id: 11, 100 + batch_id: 7}
        assert sort_rows(table.read()) == sorted(expected.items())
    assert len(list(Path(workspace.path("sums")).iterdir())) == 6


def test_snapshot_is_unchanged_by_failed_and_successful_batches(spark, workspace):
    table = KeyedTable(workspace, "sums", "key", sum_per_key)
    table.reset(create_amounts_df(spark, [(1, 1)]))
    snapshot_mtimes = get_file_mtimes(workspace.path("sums"))

    with pytest.raises(Exception, match="lost executor"):
        table.apply(
            spark.range(4).selectExpr(
                "1 AS key", "if(id = 3, raise_error('lost executor'), id) AS amount"
            )
        )
    assert sort_rows(table.read()) == [(1, 1)]

    table.apply(create_amounts_df(spark, [(1, 2)]))
    assert sort_rows(table.read()) == [(1, 3)]
    assert snapshot_mtimes.items() <= get_file_mtimes(workspace.path("sums")).items()


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, workspace):
    june, july = date(2026, 6, 15), date(2026, 7, 15)
    history = PartitionedTable(workspace, "history", "month")
    history.replace(june, spark.range(1))
    history.replace(july, spark.range(5))
    june_mtimes = get_file_mtimes(f"{workspace.path('history')}/month={june}")

    history.replace(july, spark.range(0))
    assert sort_rows(history.read()) == [(june, 0)]
    assert get_file_mtimes(f"{workspace.path('history')}/month={june}") == june_mtimes
    with pytest.raises(UnsafeOutputError):
        history.replace("x/../..", spark.range(1))


def test_message_log_deduplicates_arbitrarily_late_redeliveries(spark, workspace):
    log = MessageLog(workspace, "messages", "id", "time")
    old = (1, datetime(2019, 1, 6, 23, 59, 59, 999_999))
    new = (2, datetime(2026, 3, 29, 2, 30))
    for batch in ([old, old], [new], [], [old], [old, new]):
        messages_df = create_small_df(spark, batch, "id int, time timestamp_ntz")
        log.append(messages_df, log.near(messages_df))
    assert sort_rows(log.read()) == [old, new]


def test_late_redelivery_does_not_scan_intervening_week_partitions(spark, workspace):
    log = MessageLog(workspace, "messages", "id", "time")
    rows = [(day, datetime(2026, 8, day)) for day in (3, 10, 17, 18)]
    messages_df = create_small_df(spark, rows, "id int, time timestamp_ntz")
    log.append(messages_df.where("id != 18"), log.near(messages_df))
    batch_df = messages_df.where("id IN (3, 18)")
    with unreadable(Path(workspace.path("messages")).glob("week=2026-08-10/*.parquet")):
        log.append(batch_df, log.near(batch_df))
    assert sort_rows(log.read()) == sort_rows(messages_df)


@pytest.mark.parametrize("way", ["store", "replace", "replace_found"])
def test_overwrite_deletes_own_files_but_archives_files_from_earlier_process(
    spark, workspace, monkeypatch, way
):
    table = PartitionedTable(workspace, "months", "month")
    write = {
        "store": lambda rows: workspace.store(table.name, rows),
        "replace": lambda rows: table.replace(7, rows),
        "replace_found": lambda rows: table.replace_found(
            rows.withColumn("month", F.lit(7))
        ),
    }[way]
    write(spark.range(1, 2))
    monkeypatch.setattr("merchflow.storage.workspace._made_here", set())
    write(spark.range(2, 3))
    write(spark.range(3, 4))

    all_files_df = spark.read.parquet(
        *map(str, Path(workspace.root).rglob("*.parquet"))
    )
    assert sort_rows(table.read().select("id")) == [(3,)]
    assert sort_rows(
        all_files_df.select("id", F.input_file_name().contains("_superseded"))
    ) == [(1, True), (3, False)]


def test_failed_write_leaves_partition_unchanged(spark, workspace):
    table = PartitionedTable(workspace, "months", "month")
    table.replace(7, spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            7,
            spark.range(1).select(
                F.raise_error("made-up failure").cast("long").alias("id")
            ),
        )
    assert sort_rows(table.read()) == [(7, 0)]
    assert workspace.files.names(workspace.root) == ["_records", "months"]
