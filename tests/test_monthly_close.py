"""Tests for monthly close stages, checks, deliverables and recovery, using synthetic extracts."""

import csv
from pathlib import Path
from shutil import copytree

import pytest

from merchflow.errors import (
    CheckFailedError,
    MerchflowError,
    MissingTablesError,
    SourceError,
    UnsafeOutputError,
)
from merchflow.operators.checks import Checks
from merchflow.plans.monthly import deliverables
from merchflow.plans.monthly.close import STAGES, MonthlyClose
from merchflow.plans.monthly.deliverables import OUTPUTS
from merchflow.plans.monthly.runs import (
    monthly_close,
    required_tables_check,
    resume_after_stop,
    stop_on_failed_check,
)
from merchflow.plans.monthly.stages import (
    export_revenue_report,
    export_segment_files,
    load_staging,
)
from merchflow.plans.quality.controls import quality_check_report
from merchflow.plans.settings import CONTROL_METRICS
from merchflow.storage.workspace import Workspace
from tests.comparing import assert_matches_job_sql, get_file_mtimes, sort_rows
from tests.made_up import make_catalogue_extracts, write_sources


def get_stage_tables(*stages: str) -> list[str]:
    return sorted(table for stage in stages for table in STAGES[stage])


@pytest.fixture(scope="module")
def control_month(tmp_path_factory) -> str:
    """Write extracts that match every control metric."""
    tables = make_catalogue_extracts([*[300.0] * 30, *[38.4] * 683, 57.1])
    tables["raw_erp"] += [
        {"product_id": product_id, "price": 9_999.0}
        for product_id in range(1_000, 1_111)
    ]
    tables["raw_liaison"] += [
        {"product_id": product_id, "id_web": " "} for product_id in range(1_000, 1_111)
    ]
    attachments = [
        {**post, "post_type": "attachment", "total_sales": 50}
        for post in tables["raw_web"]
    ]
    tables["raw_web"] = [*attachments, *tables["raw_web"], *[{"total_sales": 9}] * 85]
    return write_sources(tmp_path_factory.mktemp("control"), **tables)


@pytest.fixture(scope="module")
def finished_run(spark, control_month, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("closed")
    MonthlyClose(Workspace(spark, str(output_dir)), Checks(CONTROL_METRICS)).run(
        control_month
    )
    return output_dir


@pytest.fixture
def closed(spark, finished_run, tmp_path) -> Workspace:
    """Return a per-test copy of the workspace from the control month's completed close."""
    return Workspace(spark, str(copytree(finished_run, tmp_path / "closed")))


def test_close_writes_all_tables_when_control_metrics_match(
    spark, control_month, closed
):
    assert closed.tables() == get_stage_tables(*STAGES)
    assert [tuple(row) for row in closed.read(OUTPUTS["summary"]).collect()] == [
        ("total_revenue", 70568.60),
        ("products_count", 714),
        ("premium_wines_count", 30),
        ("ordinary_wines_count", 684),
    ]
    assert closed.record("raw_web").figures["sku"] == 85
    assert [
        row.passed for row in quality_check_report(spark, control_month).collect()
    ] == [True] * 12


@pytest.mark.parametrize(
    ("stage", "figures", "checks"),
    [
        ("load", ["raw_erp", "raw_web"], ["raw_erp_rows", "raw_web_rows"]),
        (
            "clean",
            ["erp_clean", "web_without_missing_sku"],
            ["erp_clean_rows", "web_without_missing_sku_rows"],
        ),
        (
            "merge",
            ["total_revenue", "products_merged"],
            ["total_revenue", "products_merged_rows"],
        ),
        ("segment", ["premium_wines"], ["premium_count"]),
        (
            "export",
            ["ordinary_wines", "total_revenue"],
            ["ordinary_wines_rows", "total_revenue"],
        ),
    ],
)
def test_metric_mismatch_fails_stage_and_keeps_only_upstream_tables(
    control_month, closed, stage, figures, checks
):
    expected = {name: CONTROL_METRICS[name] + 0.01 for name in figures}
    with pytest.raises(CheckFailedError) as exc_info:
        MonthlyClose(closed, Checks(expected)).run(control_month, start=stage)
    assert (
        exc_info.value.stage,
        [failure.check for failure in exc_info.value.failures],
    ) == (stage, checks)
    assert closed.tables() == get_stage_tables(
        *list(STAGES)[: list(STAGES).index(stage)]
    )


def test_segment_and_export_validate_before_writing(closed):
    mtimes_before = get_file_mtimes(closed.root)
    pipeline = MonthlyClose(closed, Checks({"premium_wines": 29}))
    for stage in (pipeline.segment, pipeline.export):
        with pytest.raises(CheckFailedError, match="expected 29, found 30"):
            stage()
    assert get_file_mtimes(closed.root) == mtimes_before


def test_reversed_stage_range_raises_without_dropping_tables(closed):
    with pytest.raises(MerchflowError, match="nothing to run"):
        MonthlyClose(closed).run(start="export", until="clean")
    assert closed.tables() == get_stage_tables(*STAGES)


def test_unknown_metric_name_is_rejected(workspace):
    with pytest.raises(MerchflowError, match="premium_wine"):
        MonthlyClose(workspace, Checks({"premium_wine": 30}))


@pytest.mark.parametrize(
    ("prices", "shared_sku", "failure"),
    [
        ([5.0, 7.0], True, ("merge", "duplicate_sku")),
        ([], False, ("segment", "empty_merge")),
        ([19.9, 19.9, 19.9, None], False, ("segment", "no_price_spread")),
    ],
)
def test_invalid_data_fails_close_even_without_expected_metrics(
    spark, tmp_path, prices, shared_sku, failure
):
    tables = make_catalogue_extracts(prices)
    if shared_sku:
        tables["raw_liaison"][1]["id_web"] = " w1 "
    report_df = stop_on_failed_check(
        spark, write_sources(tmp_path, **tables), str(tmp_path / "output"), expected={}
    )
    assert sort_rows(
        report_df.where("status = 'failed'").select("stage_name", "failed_check")
    ) == [failure]
    assert not any(
        (tmp_path / "output" / table).exists()
        for table in get_stage_tables("segment", "export")
    )


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        ("clean", ["raw_erp", "raw_liaison", "raw_web"]),
        ("merge", ["erp_clean", "liaison_clean", "web_clean"]),
        ("segment", ["products_merged"]),
        (
            "export",
            ["revenue_by_product", "total_revenue", "premium_wines", "ordinary_wines"],
        ),
    ],
)
def test_stage_reports_missing_tables_without_writing(workspace, stage, missing):
    with pytest.raises(MissingTablesError) as exc_info:
        MonthlyClose(workspace).run(start=stage)
    assert exc_info.value.names == missing
    assert not get_file_mtimes(workspace.root)


def test_missing_source_fails_load_before_writing(spark, tmp_path, workspace):
    (tmp_path / "raw_erp.csv").write_text(
        "product_id;onsale_web;price;stock_quantity;stock_status\n"
    )
    with pytest.raises(SourceError, match="raw_liaison"):
        load_staging(spark, str(tmp_path), workspace.root)
    assert not get_file_mtimes(workspace.root)


def test_run_with_missing_sources_leaves_no_stale_tables(closed, tmp_path):
    with pytest.raises(SourceError):
        MonthlyClose(closed).run(str(tmp_path / "not_delivered"))
    assert closed.tables() == []


def test_rerun_replaces_previous_output_without_modifying_sources(
    spark, closed, tmp_path
):
    source_dir = write_sources(
        tmp_path / "sources",
        **make_catalogue_extracts([10.0, 30.0, None], first_id=5_000),
    )
    source_mtimes = get_file_mtimes(source_dir)
    old_part_files = {
        file for file in get_file_mtimes(closed.root) if "part-" in file.name
    }

    published_df = monthly_close(spark, source_dir, closed.root)
    assert sort_rows(
        published_df.select("product_id", "revenue", "price_zscore", "is_premium")
    ) == [
        (5_000, 20.0, -1.0, False),
        (5_001, 60.0, 1.0, False),
        (5_002, None, None, False),
    ]
    assert old_part_files.isdisjoint(get_file_mtimes(closed.root))
    assert get_file_mtimes(source_dir) == source_mtimes


def test_failed_rerun_removes_deliverables_and_preserves_unrelated_files(
    spark, tmp_path, workspace
):
    tables = make_catalogue_extracts([5.0, 7.0])
    root = Path(workspace.root)
    assert (
        monthly_close(
            spark, write_sources(tmp_path / "good", **tables), workspace.root
        ).count()
        == 2
    )
    (root / "segment_files" / "letter.txt").touch()
    tables["raw_liaison"][1]["id_web"] = "w1"
    assert monthly_close(
        spark, write_sources(tmp_path / "bad", **tables), workspace.root
    ).isEmpty()
    assert [
        path.name
        for path in [*root.rglob("segment_files/*"), *root.rglob("revenue_report/*")]
    ] == ["letter.txt"]


def test_output_of_previous_process_is_moved_to_superseded_dir(closed, tmp_path):
    published_files = {
        file.name for file in get_file_mtimes(closed.path(OUTPUTS["premium_wines"]))
    }
    with pytest.raises(SourceError):
        MonthlyClose(closed).run(str(tmp_path / "not_delivered"))
    assert not any(
        Path(closed.path(table)).exists() for table in get_stage_tables(*STAGES)
    )
    [superseded_dir] = Path(closed.root).glob(
        f"_superseded/*/{OUTPUTS['premium_wines']}"
    )
    assert {file.name for file in get_file_mtimes(superseded_dir)} == published_files


def test_export_removes_deliverables_when_verification_fails(closed, monkeypatch):
    original_verify = deliverables.verify
    monkeypatch.setattr(
        deliverables,
        "verify",
        lambda workspace, records: original_verify(workspace, records[1:]),
    )
    with pytest.raises(CheckFailedError):
        MonthlyClose(closed).export()
    assert not any(
        Path(closed.path(table)).exists() for table in get_stage_tables("export")
    )


@pytest.mark.parametrize("rehearsal", [required_tables_check, resume_after_stop])
def test_simulation_rejects_output_dir_of_real_close(
    spark, control_month, closed, rehearsal
):
    mtimes_before = get_file_mtimes(closed.root)
    with pytest.raises(UnsafeOutputError, match="already holds"):
        rehearsal(spark, control_month, closed.root)
    assert get_file_mtimes(closed.root) == mtimes_before


def test_resume_reuses_previous_settings_unless_overridden(closed):
    with pytest.raises(CheckFailedError, match="premium_count: expected 30, found 0"):
        MonthlyClose(closed, threshold=9.0, report_as_text=True).resume()
    with pytest.raises(CheckFailedError, match="premium_count: expected 30, found 0"):
        MonthlyClose(closed).resume()
    with pytest.raises(
        CheckFailedError, match="ordinary_wines_rows: expected 684, found 714"
    ):
        MonthlyClose(closed, Checks({"premium_wines": None})).resume()
    assert closed.tables() == get_stage_tables("load", "clean", "merge")

    MonthlyClose(closed, Checks({"ordinary_wines": 714})).resume()
    assert (
        closed.count(OUTPUTS["premium_wines"]) == 0
        and closed.record(OUTPUTS["summary"]).delimited
    )


def test_segment_files_quote_strings_but_not_numbers(closed):
    header, first_row, *_ = (
        min(Path(closed.path(OUTPUTS["premium_wines"])).glob("*.csv"))
        .read_text()
        .splitlines()
    )
    assert header.startswith('"product_id";"sku";') and first_row.startswith(
        '1;"w1";"";300.0;2;"";"";4.7'
    )


def test_resume_rebuilds_partially_written_stage_and_skips_completed_stages(
    spark, closed
):
    closed.write("revenue_by_product", spark.range(1))
    completed_mtimes = {
        table: get_file_mtimes(closed.path(table))
        for table in get_stage_tables("load", "clean")
    }

    MonthlyClose(closed).resume()
    assert {
        table: get_file_mtimes(closed.path(table)) for table in completed_mtimes
    } == completed_mtimes
    assert {
        closed.record(table).labels["attempt"]
        for table in get_stage_tables("merge", "segment", "export")
    } == {2}
    assert closed.read(OUTPUTS["revenue_by_product"]).count() == 714


def test_resume_requires_sources_when_load_is_incomplete(workspace):
    with pytest.raises(SourceError):
        MonthlyClose(workspace).resume()


def test_verify_reports_missing_and_corrupt_deliverables(closed):
    closed.discard([OUTPUTS["summary"]])
    premium_dir = Path(closed.path(OUTPUTS["premium_wines"]))
    (premium_dir / "copy.csv").write_bytes(
        next(premium_dir.glob("part-*.csv")).read_bytes()
    )
    with pytest.raises(CheckFailedError) as exc_info:
        deliverables.verify(closed)
    assert [failure.check for failure in exc_info.value.failures] == [
        "summary_present",
        "premium_wines_records",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_csv_deliverables_are_sorted_across_part_files(closed):
    MonthlyClose(closed, report_as_text=True).export()
    for output, sort_column, expected_count in [
        ("ordinary_wines", "price", 684),
        ("revenue_by_product", "revenue", 714),
    ]:
        files = sorted(Path(closed.path(OUTPUTS[output])).glob("*.csv"))
        records = [
            record
            for file in files
            for record in csv.DictReader(file.read_text().splitlines(), delimiter=";")
        ]
        sort_keys = [
            (-float(record[sort_column]), int(record["product_id"]))
            for record in records
        ]
        assert (
            len(files) > 1
            and len(sort_keys) == expected_count
            and sort_keys == sorted(sort_keys)
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [export_revenue_report, export_segment_files])
def test_records_are_numbered_across_files(spark, odd_sources, job):
    assert_matches_job_sql(job, odd_sources, job(spark, odd_sources))
