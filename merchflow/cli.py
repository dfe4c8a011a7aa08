"""Run merchflow jobs. Exits with status 1 if a check fails or an input is missing, so schedulers can detect failures."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from merchflow.errors import MerchflowError
from merchflow.jobs import JOBS, JOBS_BY_TOPIC
from merchflow.operators.checks import Checks
from merchflow.outputs import open_output
from merchflow.plans.catalogue.products import ranking_order
from merchflow.plans.monthly import deliverables
from merchflow.plans.monthly.close import STAGES, MonthlyClose
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.session import build_session, build_session_for_source
from merchflow.storage.workspace import Workspace
from merchflow.streaming.feeds import Intake

log = logging.getLogger("merchflow")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except MerchflowError as error:
        log.error("%s", error)
        return 1
    except (AnalysisException, SparkRuntimeException) as error:
        log.error("%s", str(error).strip().splitlines()[0])
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="merchflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(
                argument, choices=JOBS if argument == "job" else None, metavar=argument
            )
        return subparser

    close_parser = add_command("close", _close, "source_dir", "output_dir")
    close_parser.add_argument(
        "--expect",
        type=_figure,
        help="a row count or total_revenue; null withdraws it",
        **repeatable,
    )
    close_parser.add_argument(
        "--start", choices=STAGES, default="load", help="the first stage to run"
    )
    close_parser.add_argument(
        "--until", choices=STAGES, default="export", help="the last stage to run"
    )
    close_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped run instead of choosing stages",
    )
    close_parser.add_argument(
        "--threshold",
        type=float,
        help=f"the premium z-score; {PREMIUM_THRESHOLD} in a new run",
    )
    close_parser.add_argument(
        "--report-as-text",
        action=argparse.BooleanOptionalAction,
        help="a report as delimited text",
    )

    run_parser = add_command("run", _run, "job", "source_dir")
    run_parser.add_argument(
        "output_dir",
        nargs="?",
        help="where the job keeps its tables; scratch space by default",
    )
    run_parser.add_argument(
        "--set", type=_setting, help="one of the job's parameters", **repeatable
    )
    run_parser.add_argument(
        "--save",
        choices=("parquet", "text"),
        help="store the result as results/<job> in output_dir",
    )

    add_command("list", _list)
    add_command("describe", _describe, "job")
    add_command("verify", _verify, "output_dir")
    add_command("tables", _tables, "output_dir")
    add_command("sql", _sql, "output_dir", "query")
    return parser


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    try:
        return name, _with_dates(json.loads(value))
    except json.JSONDecodeError:
        return name, _with_dates(value)


def _figure(text: str) -> tuple[str, float | None]:
    name, value = _setting(text)
    if not isinstance(value, int | float | None):
        raise argparse.ArgumentTypeError(f"{value} is not a number")
    return name, value


def _with_dates(value: object) -> object:
    if isinstance(value, list):
        return list(map(_with_dates, value))
    is_date = isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    return date.fromisoformat(value) if is_date else value


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=60)


def _close(options: argparse.Namespace) -> None:
    """Run the monthly close or a range of its stages."""
    workspace = Workspace(
        build_session_for_source(options.source_dir), options.output_dir
    )
    monthly_close = MonthlyClose(
        workspace,
        Checks(dict(options.expect)),
        options.threshold,
        options.report_as_text,
    )
    if options.resume:
        monthly_close.resume(options.source_dir)
    else:
        monthly_close.run(options.source_dir, options.start, options.until)

    for table, metric in {
        "revenue_by_product": "revenue",
        "premium_wines": "price",
    }.items():
        if workspace.has(table):
            _show(
                f"Highest {metric} in {table}",
                workspace.read(table).orderBy(*ranking_order(metric)).limit(10),
            )
    if workspace.has(deliverables.OUTPUTS["summary"]):
        _show("Published summary", workspace.read(deliverables.OUTPUTS["summary"]))


def _run(options: argparse.Namespace) -> None:
    """Run any job and show the first rows of its result."""
    job = inspect.unwrap(JOBS[options.job])
    settings = dict(options.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if "intake" in parameters:
        ingest_kwargs = {
            field.name: settings.pop(field.name)
            for field in fields(Intake)
            if field.name in settings
        }
        settings["intake"] = Intake(**ingest_kwargs)
    if unknown_params := settings.keys() - parameters:
        raise MerchflowError(
            f"{options.job} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if (
        "extract_date" in parameters
        and "output_dir" in parameters
        and "extract_date" not in settings
    ):
        raise MerchflowError(
            f"{options.job} replaces a stored month, so it needs --set extract_date=YYYY-MM-DD"
        )
    if options.save and not options.output_dir:
        raise MerchflowError("Saving the result needs an output_dir.")
    if "output_dir" in parameters:
        settings.setdefault("output_dir", options.output_dir)

    spark = build_session_for_source(options.source_dir)
    result_df = job(spark, options.source_dir, **settings)
    if options.save:
        workspace = Workspace(spark, options.output_dir)
        result_df = workspace.store(
            f"results/{options.job}", result_df, delimited=options.save == "text"
        )
    _show(options.job, result_df)


def _list(_options: argparse.Namespace) -> None:
    """List the available jobs by topic."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"\n{topic}")
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    """Show a job's description and parameters."""
    job = JOBS[options.job]
    print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}\n")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        print(f"  {parameter.name} = {parameter.default}")


def _verify(options: argparse.Namespace) -> None:
    """Verify that the published deliverables exist and are complete."""
    _show(
        "Deliverables",
        deliverables.verify(Workspace(build_session(), options.output_dir)),
    )


def _tables(options: argparse.Namespace) -> None:
    """List the tables in an output directory with their row counts."""
    workspace = open_output(build_session(), options.output_dir)
    for name in workspace.tables():
        print(f"{name:40}{workspace.count(name):>16,}")


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query on the tables in an output directory. Use '_' in place of '/' in table names."""
    _show(
        options.query,
        open_output(build_session(), options.output_dir).sql(options.query),
    )
