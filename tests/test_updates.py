"""Stored tables under late, repeated and differently batched messages."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from merchflow.outputs import open_output
from merchflow.plans.catalogue.cleaning import clean
from merchflow.plans.updates.live_revenue import live_revenue, refresh_revenue
from merchflow.plans.updates.price_in_force import sales_at_price_in_force
from merchflow.plans.updates.upserts import upsert_listing, upsert_master
from merchflow.sources.tables import read_extracts, read_source
from merchflow.statements import with_shared_tables
from tests.comparing import (
    assert_matches_job_sql,
    assert_same_rows,
    sort_rows,
    run_sql,
    unreadable,
)
from tests.made_up import make_catalogue_extracts, write_sources


def day(number: int) -> datetime:
    return datetime(2026, 8, number)


def test_a_late_message_undoes_neither_a_newer_change_nor_a_removal(spark, tmp_path):
    changes = [
        {
            "change_id": 1,
            "product_id": 1,
            "is_deleted": True,
            "changed_at": day(2),
            "sent_at": day(2),
        },
        {
            "change_id": 2,
            "product_id": 2,
            "price": 22.0,
            "changed_at": day(2),
            "sent_at": day(2),
        },
        {
            "change_id": 3,
            "product_id": 1,
            "price": 11.0,
            "changed_at": day(1),
            "sent_at": day(9),
        },
        {
            "change_id": 4,
            "product_id": 2,
            "price": 21.0,
            "changed_at": day(1),
            "sent_at": day(9),
        },
    ]
    master = upsert_master(
        spark,
        write_sources(
            tmp_path, erp_changes=changes, **make_catalogue_extracts([10.0, 20.0, 30.0])
        ),
    )
    assert sort_rows(master.select("product_id", "price", "last_change_id")) == [
        (2, 22.0, 2),
        (3, 30.0, None),
    ]


@pytest.mark.parametrize("job", [upsert_master, upsert_listing])
def test_applying_a_feed_again_in_other_batches_changes_nothing(
    spark, odd_sources, workspace, job
):
    for batches in (1, 4):
        assert_matches_job_sql(
            job, odd_sources, job(spark, odd_sources, workspace.root, batches)
        )


def test_refreshed_revenue_equals_a_recomputation_and_then_stays(
    spark, odd_sources, workspace
):
    rows = "SELECT product_id, sku, post_title, price, total_sales, revenue::DOUBLE FROM updated_merged"
    total = "SELECT sum(revenue)::DOUBLE FROM updated_merged"
    for is_repeat in (False, True):
        assert (
            refresh_revenue(spark, odd_sources, workspace.root).isEmpty() == is_repeat
        )
        stored = open_output(spark, workspace.root)
        assert_same_rows(
            stored.read("live_revenue"), run_sql(odd_sources, with_shared_tables(rows))
        )
        assert_same_rows(
            stored.read("live_total_revenue"),
            run_sql(odd_sources, with_shared_tables(total)),
        )


def test_one_message_reads_only_the_buckets_of_its_sku_and_its_product(
    spark, tmp_path, workspace
):
    sale = {
        "change_id": 1,
        "sku": "w7",
        "post_type": "product",
        "total_sales": 5,
        "post_modified": day(1),
    }
    sources = write_sources(
        tmp_path, web_changes=[sale], **make_catalogue_extracts([10.0] * 200)
    )
    live = live_revenue(workspace)
    live.start_from(clean(read_extracts(spark, sources)))
    stored = list(Path(workspace.path(live.name)).rglob("*.parquet"))
    others = [
        path
        for path in stored
        if 7 not in pq.read_table(path)["product_id"].to_pylist()
    ]
    assert (len(stored), len(others)) == (16, 14)
    with unreadable(others):
        revised = live.apply_messages(
            *(
                read_source(spark, sources, feed)
                for feed in ("erp_changes", "web_changes")
            )
        )
        assert sort_rows(
            revised.select("product_id", "old.revenue", "new.revenue")
        ) == [(7, 20.0, 50.0)]


def test_a_sale_takes_the_price_set_at_or_before_its_moment(spark, tmp_path):
    readings = {day(1): 10, day(2): 11, day(3): 13, day(5): 17}
    posts = [
        {
            "change_id": counter,
            "sku": "w1",
            "post_type": "product",
            "total_sales": counter,
            "post_modified": time,
        }
        for time, counter in readings.items()
    ]
    prices = [
        {"change_id": 1, "product_id": 1, "price": 100.0, "changed_at": day(3)},
        {
            "change_id": 2,
            "product_id": 1,
            "price": 7.0,
            "changed_at": day(4),
            "is_deleted": True,
        },
        {"change_id": 3, "product_id": 1, "price": 9.0, "changed_at": day(6)},
    ]
    sources = write_sources(
        tmp_path,
        web_changes=posts,
        erp_changes=prices,
        **make_catalogue_extracts([1.5])
    )
    assert sort_rows(sales_at_price_in_force(spark, sources)) == [(1, 7, 601.5)]


@pytest.mark.usefixtures("as_if_large")
def test_prices_in_force_hold_for_a_sku_that_spans_partitions(spark, odd_sources):
    assert_matches_job_sql(
        sales_at_price_in_force,
        odd_sources,
        sales_at_price_in_force(spark, odd_sources),
    )
