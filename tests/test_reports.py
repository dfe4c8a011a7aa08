"""Tests for reports and audits, using small synthetic datasets and hand-calculated expected values."""

import random
from datetime import date, datetime
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from merchflow.jobs import JOBS
from tests.comparing import sort_rows
from tests.made_up import make_archive_tables, make_catalogue_extracts, write_sources

APRIL, MAY, JUNE = (date(2026, month, 15) for month in (4, 5, 6))


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job_name: str, tables: dict, **job_kwargs: object) -> list[tuple]:
        return sort_rows(
            JOBS[job_name](spark, write_sources(tmp_path, **tables), **job_kwargs)
        )

    return run_job


def make_price_lists(*rows: tuple) -> dict[str, list[dict]]:
    """Build 2026 price lists from (product_id, month, purchase_price) tuples."""
    records = [
        {
            "product_id": product_id,
            "price_month": date(2026, month, 1),
            "purchase_price": price,
        }
        for product_id, month, price in rows
    ]
    return {"purchase_prices": records}


def test_depot_discrepancies_compares_all_four_erp_fields(report):
    erp_values = {
        "onsale_web": 1,
        "price": 5.0,
        "stock_quantity": 3,
        "stock_status": "instock ",
    }
    lines = [
        "1;1;x;3;",
        "1;1;5;3;instock",
        "1;0;9;9;",
        "2;1;6;4;instock",
        "3;1;5;;instock",
        "4;0;5;3;outofstock",
    ]
    lines += ["5;1;5;3;outofstock", "6;1;5,0;3;instock", "7;1", "9;1;5;3;instock"]
    tables = {
        "raw_erp": [
            {"product_id": product_id, **erp_values} for product_id in range(1, 9)
        ],
        "erp_files": [{"file_name": "a.csv", "line_text": line} for line in lines],
    }
    assert [(*row[:2], row[-1]) for row in report("depot_discrepancies", tables)] == [
        (2, "price_differs", None),
        (3, "stock_differs", None),
        (4, "onsale_differs", None),
        (5, "status_differs", None),
        (6, "unreadable_line", "price"),
        (7, "unreadable_line", "cell_count"),
        (8, "only_in_erp", None),
        (9, "only_in_depots", None),
    ]


def test_reconciles_all_units_sold_and_reports_orphan_listings(report):
    tables = make_catalogue_extracts([5.0, 5.0, 5.0, None, 5.0])
    tables["raw_liaison"][2]["id_web"] = "w2"
    del tables["raw_erp"][4]
    for post, units in zip(tables["raw_web"], [1, 20, 300, 4_000, 50_000]):
        post["total_sales"] = units
    assert report("sales_reconciliation", tables) == [
        ("counted_once", 1, 1, 1),
        ("counted_repeatedly", 1, 20, 40),
        ("not_in_bridge", 1, 300, 0),
        ("not_in_master", 1, 50_000, 0),
        ("unpriced", 1, 4_000, 0),
    ]
    assert report("orphan_listings", tables) == [
        ("w3", "not_in_bridge", "product", None, 300),
        ("w5", "not_in_master", "product", None, 50_000),
    ]


def test_stock_conflicts_reports_each_violated_rule(report):
    stock_states = [
        (3, "instock"),
        (0, "outofstock"),
        (-1, "instock"),
        (2, "outofstock"),
        (None, "InStock"),
    ]
    rows = [
        {"product_id": product_id, "stock_quantity": quantity, "stock_status": status}
        for product_id, (quantity, status) in enumerate(stock_states)
    ]
    assert [row[:2] for row in report("stock_conflicts", {"raw_erp": rows})] == [
        (2, "in_stock_without_bottles"),
        (2, "negative_stock"),
        (3, "out_of_stock_with_bottles"),
        (4, "missing_stock"),
        (4, "unknown_status"),
    ]


def test_source_drift_flags_change_above_ten_percent_or_missing_extract(report):
    monthly_extracts = {
        APRIL: make_catalogue_extracts([5.0] * 10),
        MAY: make_catalogue_extracts([5.0] * 11) | {"raw_liaison": []},
    }
    monthly_extracts[MAY]["raw_web"].append({"sku": " "})
    assert [
        row
        for row in report("source_drift", make_archive_tables(monthly_extracts))
        if row[1] == MAY
    ] == [
        ("erp_archive", MAY, 11, 0, 0.0, 10, 0.1, False),
        ("liaison_archive", MAY, 0, 0, None, 10, -1.0, True),
        ("web_archive", MAY, 12, 1, 1 / 12, 10, 0.2, True),
    ]


def test_duplicates_conflict_only_when_equally_ranked_rows_differ(report):
    tables = make_catalogue_extracts([5.0, 5.0])
    tables["raw_erp"] += [
        tables["raw_erp"][0],
        tables["raw_erp"][1],
        {"product_id": 2, "price": 6.0},
    ]
    tables["raw_liaison"] += [{"product_id": 1, "id_web": " w1 "}]
    newer_values = {"post_modified": datetime(2026, 1, 1), "total_sales": 9}
    tables["raw_web"] += [
        tables["raw_web"][0] | {"total_sales": 9},
        tables["raw_web"][1] | newer_values,
    ]
    assert report("conflicting_duplicates", tables) == [
        ("raw_erp", "2", 3, 2),
        ("raw_web", "w1", 2, 2),
    ]


def test_revenue_change_breaks_down_into_price_volume_gains_and_losses(report):
    monthly_extracts = {
        APRIL: make_catalogue_extracts([7.0, 10.0]),
        MAY: make_catalogue_extracts([12.0, 50.0], first_id=2),
    }
    monthly_extracts[MAY]["raw_web"][0]["total_sales"] = 5
    assert report(
        "revenue_change_breakdown", make_archive_tables(monthly_extracts)
    ) == [(MAY, APRIL, 4.0, 36.0, 100.0, 14.0, 126.0)]


def test_audit_sample_selects_lowest_hashes_per_segment(report):
    sampled_ids = sorted(
        sorted(
            range(1, 10),
            key=lambda product_id: sha256(str(product_id).encode()).digest(),
        )[:2]
    )
    assert report(
        "audit_sample", make_catalogue_extracts([*[10.0] * 9, 110.0]), size=2
    ) == [
        *(
            (product_id, "ordinary", f"w{product_id}", 10.0, 2, 4.5)
            for product_id in sampled_ids
        ),
        (10, "premium", "w10", 110.0, 2, 1.0),
    ]


def test_total_revenue_raises_with_product_id_for_out_of_range_price(report):
    with pytest.raises(
        PySparkException, match="revenue_in_range: product 2 has the price 1.0E27"
    ):
        report("total_revenue", make_catalogue_extracts([5.0, 1e27]))


def test_long_chain_of_shared_ids_forms_one_group(report):
    chain = random.Random(1).sample(range(1, 301), 300)
    links = [
        {"product_id": product_id, "id_web": f"w{pair[0]}"}
        for pair in pairwise(chain)
        for product_id in pair
    ]
    groups = report(
        "linked_identifier_groups", {"raw_liaison": [*links, {"product_id": 0}]}
    )
    assert groups == [
        (0, 0, 1, 0),
        *((product_id, 1, 300, 299) for product_id in range(1, 301)),
    ]


def test_margins_use_effective_cost_and_segment_totals_exclude_unknown_margins(report):
    price_lists = make_price_lists(
        (1, 6, 1.0),
        (1, 7, None),
        (1, 7, 4.005),
        (1, 7, 5.0),
        (1, 8, 9.0),
        (10, 1, 120.0),
    )
    actual = report(
        "gross_margin_by_segment",
        make_catalogue_extracts([*[10.0] * 9, 110.0]) | price_lists,
    )
    assert actual[:2] == [
        ("ordinary", 1, 20.0, 8.01, 11.99),
        ("ordinary", 2, 20.0, None, None),
    ]
    assert actual[-3:] == [
        ("ordinary", None, 20.0, 8.01, 11.99),
        ("premium", 10, 220.0, 240.0, -20.0),
        ("premium", None, 220.0, 240.0, -20.0),
    ]


def test_stock_rolls_forward_from_last_count_with_same_sku(report):
    monthly_extracts = {
        month: make_catalogue_extracts([5.0, 5.0]) for month in (APRIL, MAY, JUNE)
    }
    for tables, stock, counter in zip(
        monthly_extracts.values(), [10, 99, 12], [100, 105, 107]
    ):
        tables["raw_erp"][0]["stock_quantity"], tables["raw_web"][0]["total_sales"] = (
            stock,
            counter,
        )
    monthly_extracts[MAY]["raw_liaison"][0]["id_web"] = "w2"
    actual = report(
        "stock_roll_forward",
        make_archive_tables(monthly_extracts)
        | make_price_lists((1, 4, 2.0), (1, 6, 2.5), (1, 7, 3.0)),
    )
    assert actual == [(JUNE, 1, "w1", APRIL, 10, 12, 7, 9, 22.5)]


def test_cost_pass_through_matches_cost_increase_to_first_higher_price(report):
    monthly_extracts = {
        APRIL: make_catalogue_extracts([10.0]),
        MAY: make_catalogue_extracts([9.0]),
        JUNE: make_catalogue_extracts([11.0]),
    }
    price_lists = make_price_lists(
        (1, 1, 3.0), (1, 2, 4.0), (1, 3, 0.0), (1, 5, 5.0), (1, 6, 4.5), (1, 8, 6.0)
    )
    assert report(
        "cost_pass_through", make_archive_tables(monthly_extracts) | price_lists
    ) == [
        (1, date(2026, 2, 1), 3.0, 4.0, None, None, None),
        (1, date(2026, 5, 1), 4.0, 5.0, 10.0, JUNE, 11.0),
        (1, date(2026, 8, 1), 4.5, 6.0, 11.0, None, None),
    ]


def test_colour_and_vintage_use_last_match_in_title(report):
    tables = make_catalogue_extracts([1.0, 10.0])
    tables["raw_web"][0][
        "post_title"
    ] = "Cheval Blanc 1947, ROSE\N{COMBINING ACUTE ACCENT}-2019 (1500) rouges"
    assert report("revenue_by_colour_and_vintage", tables) == [
        ("all", "2019", 1, 2, 2.0),
        ("all", "all", 2, 4, 22.0),
        ("all", "unknown", 1, 2, 20.0),
        ("rosé", "2019", 1, 2, 2.0),
        ("rosé", "all", 1, 2, 2.0),
        ("unknown", "all", 1, 2, 20.0),
        ("unknown", "unknown", 1, 2, 20.0),
    ]
