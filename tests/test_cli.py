"""CLI tests using a synthetic catalogue of nine ordinary products and one premium product."""

from datetime import date
from pathlib import Path

import pytest

from merchflow.cli import main
from merchflow.jobs import JOBS
from tests.comparing import sort_rows
from tests.made_up import make_catalogue_extracts, write_sources


@pytest.fixture
def sources(tmp_path) -> str:
    return write_sources(
        tmp_path / "sources", **make_catalogue_extracts([*[10.0] * 9, 110.0])
    )


def test_failed_close_exits_with_error_and_can_be_resumed(
    sources, workspace, capsys, caplog
):
    close_args = ["close", sources, workspace.root, "--expect", "total_revenue=400.00"]
    assert main([*close_args, "--expect", "premium_wines=2"]) == 1
    assert "premium_count: expected 2, found 1" in caplog.text
    assert main(["verify", workspace.root]) == 1

    assert main([*close_args, "--resume"]) == 1
    assert main([*close_args, "--resume", "--expect", "premium_wines=null"]) == 0
    assert "premium_wines_count" in capsys.readouterr().out
    assert main(["verify", workspace.root]) == 0
    assert main(["tables", workspace.root]) == 0
    assert "segment_files/ordinary_wines" in capsys.readouterr().out
    assert main(["sql", workspace.root, "SELECT max(sku) FROM premium_wines"]) == 0
    assert "w10" in capsys.readouterr().out
    assert main(["sql", workspace.root, "SELECT * FROM cheap_wines"]) == 1
    assert "`cheap_wines` cannot be found" in caplog.text


def test_job_accepts_parameters_and_saves_result(sources, workspace):
    assert (
        main(
            [
                "run",
                "top_revenue_products",
                sources,
                workspace.root,
                "--set",
                "size=2",
                "--save",
                "text",
            ]
        )
        == 0
    )
    assert sort_rows(
        workspace.read("results/top_revenue_products").select("rank_no", "product_id")
    ) == [(1, 10), (2, 1)]

    assert main(["run", "append_history_month", sources, workspace.root]) == 1
    assert (
        main(
            [
                "run",
                "append_history_month",
                sources,
                workspace.root,
                "--set",
                "extract_date=2026-08-15",
            ]
        )
        == 0
    )
    assert sort_rows(
        workspace.read("revenue_history").select("extract_date").distinct()
    ) == [(date(2026, 8, 15),)]


def test_streaming_job_reads_source_options_from_settings(sources, workspace):
    settings = [
        "--set",
        f"feed_dir={sources}",
        "--set",
        "batch_bytes=1000000",
        "--save",
        "parquet",
    ]
    assert (
        main(
            [
                "run",
                "stream_clean_listing",
                f"{sources}/elsewhere",
                workspace.root,
                *settings,
            ]
        )
        == 0
    )
    assert workspace.count("results/stream_clean_listing") == 10


def test_upserted_table_is_listed_as_single_table(sources, workspace, capsys):
    assert main(["run", "upsert_master", sources, workspace.root]) == 0
    capsys.readouterr()
    assert main(["tables", workspace.root]) == 0
    assert capsys.readouterr().out.split() == ["master", "10"]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("setting", ['expected={"products_merged": 11}', "colour=red"])
def test_failed_check_or_unknown_parameter_exits_with_error(sources, setting):
    assert main(["run", "merge_and_compute_revenue", sources, "--set", setting]) == 1


def test_every_job_is_listed_and_described(capsys):
    assert main(["list"]) == 0
    output_tokens = capsys.readouterr().out.split()
    assert all(name in output_tokens and main(["describe", name]) == 0 for name in JOBS)

    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
