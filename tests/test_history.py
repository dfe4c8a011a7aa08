"""Tests for the archive and history jobs, using three months of synthetic extracts."""

from datetime import date

import pytest

from merchflow.errors import UnsafeOutputError
from merchflow.plans.history.archive import archive_extracts
from merchflow.plans.history.backfill import (
    append_history_month,
    backfill_monthly_kpis,
    monthly_release_gate,
    quarantine_shared_skus,
)
from merchflow.plans.history.changes import mistyped_prices
from merchflow.plans.history.counters import sales_counter_falls
from merchflow.plans.history.relinks import bridge_paste_shifts
from merchflow.plans.reports.stock import stock_cover
from merchflow.sources.tables import ARCHIVE_NAMES
from tests.comparing import get_file_mtimes, sort_rows
from tests.made_up import make_archive_tables, make_catalogue_extracts, write_sources

APRIL, MAY, JUNE, JULY = (date(2026, month, 15) for month in range(4, 8))


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    """Write the archived and current extracts. In May, products 1 and 2 share a SKU."""
    monthly_extracts = {
        APRIL: make_catalogue_extracts([10.0, 20.0]),
        MAY: make_catalogue_extracts([10.0, 20.0, 30.0]),
        JUNE: make_catalogue_extracts([10.0, 25.0]),
    }
    monthly_extracts[MAY]["raw_liaison"][1]["id_web"] = "w1"
    return write_sources(
        tmp_path_factory.mktemp("history"),
        **make_archive_tables(monthly_extracts),
        **make_catalogue_extracts([11.0, 21.0]),
    )


def test_backfill_reads_incrementally_archived_months(spark, tmp_path, workspace):
    for month, prices in [(MAY, [1.0, 2.0]), (JUNE, [9.0] * 5), (JUNE, [4.0])]:
        row_counts_df = archive_extracts(
            spark,
            write_sources(tmp_path / "sources", **make_catalogue_extracts(prices)),
            workspace.root,
            month,
        )
    assert sort_rows(row_counts_df) == [
        (name, *monthly_count)
        for name in ARCHIVE_NAMES
        for monthly_count in [(MAY, 2), (JUNE, 1)]
    ]
    history_df = backfill_monthly_kpis(spark, workspace.root)
    assert sort_rows(history_df.select("extract_date", "total_revenue")) == [
        (MAY, 6.0),
        (JUNE, 8.0),
    ]


def test_archive_includes_earlier_months_without_modifying_source_archive(
    spark, sources, workspace
):
    mtimes_before = get_file_mtimes(sources)
    for _ in range(2):
        row_counts_df = archive_extracts(spark, sources, workspace.root)
    expected_counts = [(APRIL, 2), (MAY, 3), (JUNE, 2), (JULY, 2)]
    assert sort_rows(row_counts_df) == [
        (name, *monthly_count)
        for name in ARCHIVE_NAMES
        for monthly_count in expected_counts
    ]
    assert [
        row[1] for row in sort_rows(backfill_monthly_kpis(spark, workspace.root))
    ] == [60.0, 120.0, 70.0, 64.0]
    assert get_file_mtimes(sources) == mtimes_before


def test_externally_managed_archive_is_not_overwritten(spark, tmp_path):
    source_dir = write_sources(tmp_path, **make_catalogue_extracts([1.0]))
    mtimes_before = get_file_mtimes(source_dir)
    with pytest.raises(UnsafeOutputError):
        archive_extracts(spark, source_dir, source_dir)
    assert get_file_mtimes(source_dir) == mtimes_before


def test_only_released_months_are_published(spark, sources, workspace):
    release_status_df = monthly_release_gate(spark, sources, workspace.root)
    assert sort_rows(release_status_df) == [
        (APRIL, "released", 2, 0, APRIL),
        (MAY, "duplicate_sku", 3, 1, APRIL),
        (JUNE, "released", 2, 0, JUNE),
    ]
    published_df = workspace.read("released_revenue").select("extract_date", "revenue")
    assert sort_rows(published_df) == [
        (APRIL, 20.0),
        (APRIL, 40.0),
        (JUNE, 20.0),
        (JUNE, 50.0),
    ]


def test_release_gate_reports_first_failed_check_per_month(spark, tmp_path):
    monthly_extracts = {
        APRIL: make_catalogue_extracts([5.0]),
        MAY: make_catalogue_extracts([5.0]),
        JUNE: make_catalogue_extracts([5.0, 5.0]),
        JULY: make_catalogue_extracts([None]),
    }
    monthly_extracts[APRIL]["raw_liaison"] = []
    monthly_extracts[MAY]["raw_web"][0]["sku"] = "other"
    release_status_df = monthly_release_gate(
        spark, write_sources(tmp_path, **make_archive_tables(monthly_extracts))
    )
    assert [row[1] for row in sort_rows(release_status_df)] == [
        "missing_source",
        "empty_merge",
        "no_price_spread",
        "released",
    ]


def test_all_products_sharing_a_sku_are_quarantined(spark, sources, workspace):
    quarantine_shared_skus(spark, sources, workspace.root)
    quarantined_df = workspace.read("quarantined_products").select(
        "extract_date", "product_id", "sku"
    )
    published_df = workspace.read("published_revenue").select(
        "extract_date", "product_id"
    )
    assert sort_rows(quarantined_df) == [(MAY, 1, "w1"), (MAY, 2, "w1")]
    assert sort_rows(published_df) == [
        (APRIL, 1),
        (APRIL, 2),
        (MAY, 3),
        (JUNE, 1),
        (JUNE, 2),
    ]


def test_backfill_overwrites_only_selected_months(spark, sources, workspace, tmp_path):
    backfill_monthly_kpis(spark, sources, workspace.root)
    corrected_dir = write_sources(
        tmp_path,
        **make_archive_tables(
            {APRIL: make_catalogue_extracts([1.0]), MAY: make_catalogue_extracts([2.0])}
        ),
    )
    history_df = backfill_monthly_kpis(
        spark, corrected_dir, workspace.root, months=[MAY]
    )
    assert sort_rows(history_df.select("extract_date", "total_revenue")) == [
        (APRIL, 60.0),
        (MAY, 4.0),
        (JUNE, 70.0),
    ]

    history_df = backfill_monthly_kpis(
        spark, corrected_dir, workspace.root, months=[JUNE]
    )
    assert sort_rows(history_df.select("extract_date")) == [(APRIL,), (MAY,)]


def test_backfill_removes_kpis_for_month_with_missing_source(
    spark, sources, workspace, tmp_path
):
    backfill_monthly_kpis(spark, sources, workspace.root)
    monthly_extracts = {
        APRIL: make_catalogue_extracts([1.0]),
        MAY: make_catalogue_extracts([2.0]) | {"raw_liaison": []},
    }
    history_df = backfill_monthly_kpis(
        spark,
        write_sources(tmp_path, **make_archive_tables(monthly_extracts)),
        workspace.root,
    )
    assert sort_rows(history_df.select("extract_date", "total_revenue")) == [
        (APRIL, 2.0),
        (JUNE, 70.0),
    ]


def test_append_history_includes_months_archived_after_first_run(
    spark, sources, workspace, tmp_path
):
    append_history_month(
        spark,
        write_sources(
            tmp_path, **make_archive_tables({APRIL: make_catalogue_extracts([1.0])})
        ),
        workspace.root,
    )
    history_df = append_history_month(spark, sources, workspace.root)
    assert sort_rows(history_df.groupBy("extract_date").count()) == [
        (APRIL, 1),
        (MAY, 3),
        (JUNE, 2),
        (JULY, 2),
    ]


def test_rerunning_a_month_overwrites_only_its_partition(
    spark, sources, workspace, tmp_path
):
    append_history_month(spark, sources, workspace.root, attempts=1)
    june_mtimes = get_file_mtimes(
        f"{workspace.path('revenue_history')}/extract_date={JUNE}"
    )

    history_df = append_history_month(
        spark,
        write_sources(tmp_path, **make_catalogue_extracts([12.0])),
        workspace.root,
    )
    assert sort_rows(
        history_df.where(history_df.extract_date == JULY).select(
            "product_id", "revenue"
        )
    ) == [(1, 24.0)]
    assert history_df.count() == 8
    assert (
        june_mtimes
        and get_file_mtimes(f"{workspace.path('revenue_history')}/extract_date={JUNE}")
        == june_mtimes
    )


@pytest.mark.usefixtures("as_if_large")
def test_paste_shifts_detects_shift_and_repair_but_ignores_swap(spark, tmp_path):
    monthly_extracts = {
        month: make_catalogue_extracts([5.0] * 40) for month in (APRIL, MAY, JUNE)
    }
    bridge_rows = monthly_extracts[MAY]["raw_liaison"]
    for product_id, source_id in [
        *((key, key - 1) for key in range(3, 31)),
        (35, 36),
        (36, 35),
    ]:
        bridge_rows[product_id - 1]["id_web"] = f"w{source_id}"
    shifts_df = bridge_paste_shifts(
        spark, write_sources(tmp_path, **make_archive_tables(monthly_extracts))
    )
    assert sort_rows(shifts_df) == [
        (MAY, "down", 43, 70, 3, 30, 28, False),
        (JUNE, "up", 83, 110, 3, 30, 28, True),
    ]


def test_blank_ids_do_not_split_shifted_block_or_link_it_to_distant_change(
    spark, tmp_path
):
    monthly_extracts = {
        month: make_catalogue_extracts([5.0] * 20) for month in (APRIL, MAY)
    }
    old_rows, new_rows = (
        monthly_extracts[month]["raw_liaison"] for month in (APRIL, MAY)
    )
    for product_id in (1, 4, 8, 12):
        old_rows[product_id - 1]["id_web"] = " "
    for index in range(3, 17):
        new_rows[index]["id_web"] = old_rows[max(index - 1, 3)]["id_web"]
    shifts_df = bridge_paste_shifts(
        spark, write_sources(tmp_path, **make_archive_tables(monthly_extracts))
    )
    assert sort_rows(shifts_df) == [(MAY, "down", 25, 37, 5, 17, 13, False)]


def test_mistyped_prices_distinguishes_misplaced_decimal_from_price_increase(
    spark, tmp_path
):
    monthly_extracts = {
        APRIL: make_catalogue_extracts([19.9] * 4),
        MAY: make_catalogue_extracts([199.0] * 4),
        JUNE: make_catalogue_extracts([19.9] * 4),
    }
    source_dir = write_sources(
        tmp_path,
        **make_archive_tables(monthly_extracts),
        **make_catalogue_extracts([215.0, 0.2, 19.9, 80.0, 5.0]),
    )
    assert sort_rows(mistyped_prices(spark, source_dir)) == [
        (1, 215.0, 19.9, 3, 1, 21.5),
        (2, 0.2, 19.9, 3, -2, 20.0),
    ]


def test_classifies_stock_cover_and_sales_counter_decreases(spark, tmp_path):
    stock_and_counter = [(0, 15), (9, 15), (10, 15), (4, 10), (4, 9), (4, 4), (4, -1)]
    may, june, july = (
        make_catalogue_extracts([5.0] * len(stock_and_counter)) for _ in range(3)
    )
    for index, (stock, counter) in enumerate(stock_and_counter):
        may["raw_web"][index]["total_sales"] = 10
        june["raw_web"][index]["total_sales"] = counter
        july["raw_erp"][index]["stock_quantity"] = stock
    source_dir = write_sources(
        tmp_path, **make_archive_tables({MAY: may, JUNE: june}), **july
    )

    outlooks = [row[-2:] for row in sort_rows(stock_cover(spark, source_dir))]
    assert outlooks[:5] == [
        (0.0, "sold_out"),
        (1.8, "reorder"),
        (2.0, "covered"),
        (None, "dormant"),
        (None, "unknown"),
    ]
    assert sort_rows(
        sales_counter_falls(spark, source_dir).select("sku", "units_lost", "fall_type")
    ) == [
        ("w5", 1, "refund"),
        ("w6", 6, "reset"),
        ("w7", 11, "below_zero"),
    ]


def test_sales_rate_handles_skipped_months_and_missing_counters(spark, tmp_path):
    april, june, july = (make_catalogue_extracts([5.0] * size) for size in (2, 3, 3))
    april["raw_web"][1]["total_sales"] = None
    for post, product, counter in zip(
        june["raw_web"], july["raw_erp"], [22, 5_000, 30]
    ):
        post["total_sales"], product["stock_quantity"] = counter, 25
    stock_cover_df = stock_cover(
        spark,
        write_sources(
            tmp_path, **make_archive_tables({APRIL: april, JUNE: june}), **july
        ),
    )
    actual = sort_rows(stock_cover_df.select("product_id", "monthly_units", "outlook"))
    assert actual == [(1, 10.0, "covered"), (2, None, "unknown"), (3, 15.0, "reorder")]
