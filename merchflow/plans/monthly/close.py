"""Stages of the monthly close, each of which can also be run on its own.

A stage reads upstream tables, writes its outputs concurrently and commits them only after validation.
Counts and totals are collected during the writes, so most checks need no extra pass over the data.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.errors import MerchflowError, SourceError
from merchflow.functions.money import sum_amounts
from merchflow.operators.checks import Checks, StageValidator
from merchflow.operators.profile import blanks_to_null, profile_key_uniqueness
from merchflow.operators.scoring import Spread
from merchflow.plans.catalogue import cleaning, products
from merchflow.plans.monthly import deliverables
from merchflow.plans.monthly.deliverables import SEGMENT_TABLES, Summary
from merchflow.plans.settings import PREMIUM_THRESHOLD
from merchflow.session import run_concurrently, create_small_df
from merchflow.sources.tables import EXTRACT_NAMES, Extracts, read_validated_extracts
from merchflow.storage.workspace import TableMetadata, Workspace

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their output tables.
STAGES = {
    "load": EXTRACT_NAMES,
    "clean": ("erp_clean", "liaison_clean", "web_without_missing_sku", "web_clean"),
    "merge": ("products_merged", "revenue_by_product", "total_revenue"),
    "segment": SEGMENT_TABLES,
    "export": tuple(deliverables.OUTPUTS.values()),
}
EXPORT_INPUTS = ("revenue_by_product", "total_revenue", *SEGMENT_TABLES)

# Metrics that accept an expected value. A table's metric is its row count, except `total_revenue`, which is the amount.
METRIC_NAMES = (
    *STAGES["load"],
    *STAGES["clean"],
    *STAGES["merge"],
    *STAGES["segment"],
    "duplicate_skus",
)

_RUN_STATE_KEY = "monthly_close"
_DEFAULT_RUN_STATE = {
    "expected": {},
    "structural": True,
    "threshold": PREMIUM_THRESHOLD,
    "report_as_text": False,
    "attempt": 0,
}

# The first stage whose tables depend on each setting.
_STAGE_BY_SETTING = {"threshold": "segment", "report_as_text": "export"}


def validate_metric_names(names: Iterable[str]) -> None:
    """Raise on unknown metric names, since a misspelt metric would never be checked."""
    if unknown := [name for name in names if name not in METRIC_NAMES]:
        raise MerchflowError(
            f"No figure is called {', '.join(unknown)}. Choose from {', '.join(METRIC_NAMES)}."
        )


def _stages_between(start: str, until: str) -> list[str]:
    names = list(STAGES)
    return names[names.index(start) : names.index(until) + 1]


def build_clean_tables(raw: Extracts) -> dict[str, DataFrame]:
    """Build the output tables of the clean stage."""
    cleaned = cleaning.clean(raw)
    return {
        "erp_clean": cleaned.erp,
        "liaison_clean": cleaned.bridge,
        "web_without_missing_sku": blanks_to_null(
            cleaning.filter_posts_with_sku(raw.web)
        ),
        "web_clean": cleaned.web.withColumnRenamed("sku", "clean_sku"),
    }


def build_segment_tables(
    merged: DataFrame, price_stats: Spread, threshold: float = PREMIUM_THRESHOLD
) -> dict[str, DataFrame]:
    """Build the output tables of the segment stage. Each merged product appears in exactly one."""
    scored = products.with_segment(merged, price_stats, threshold).select(
        *products.SEGMENT_COLUMNS
    )
    return {
        "premium_wines": scored.where("is_premium"),
        "ordinary_wines": scored.where("NOT is_premium"),
    }


class MonthlyClose:
    """Run one month's close in a workspace. A failed check raises `CheckFailedError` and stops the pipeline.

    `threshold` is the z-score above which a product is premium. `report_as_text` publishes the revenue
    report as delimited text, like the segment files, instead of Parquet.

    Settings are persisted with the run and reused on restart unless overridden. Expected metrics are
    overridden individually: set one to None to remove it.
    """

    def __init__(
        self,
        workspace: Workspace,
        checks: Checks | None = None,
        threshold: float | None = None,
        report_as_text: bool | None = None,
    ):
        self.spark = workspace.spark
        self.workspace = workspace
        overrides = {
            **(asdict(checks) if checks else {}),
            "threshold": threshold,
            "report_as_text": report_as_text,
        }
        self._given = {
            name: value for name, value in overrides.items() if value is not None
        }
        validate_metric_names(self._given.get("expected", {}))
        self._follow(_DEFAULT_RUN_STATE)

    def run(
        self,
        sources: str | Extracts | None = None,
        start: str = "load",
        until: str = "export",
    ) -> None:
        """Run the stages from `start` to `until`. Only load needs `sources`: a directory or the three extracts.

        Starting at load begins a new run, while starting later restarts the persisted one. Existing outputs from
        `start` onward are discarded first, so stale data cannot be mistaken for this run's results.
        """
        self._attempt(
            (
                _DEFAULT_RUN_STATE
                if start == "load"
                else self.workspace.note(_RUN_STATE_KEY)
            ),
            sources,
            start,
            until,
        )

    def resume(self, sources: str | Extracts | None = None) -> None:
        """Resume a stopped run from the first stage with missing outputs or changed settings."""
        previous_state = self.workspace.note(_RUN_STATE_KEY)
        self._follow(previous_state or _DEFAULT_RUN_STATE)
        stale_stages = {
            stage
            for name, stage in _STAGE_BY_SETTING.items()
            if previous_state and previous_state[name] != getattr(self, name)
        }
        for stage, tables in STAGES.items():
            if stage in stale_stages or not all(map(self.workspace.record, tables)):
                self._attempt(previous_state, sources, stage, "export")
                return

    def _attempt(
        self,
        previous_state: Mapping | None,
        sources: str | Extracts | None,
        start: str,
        until: str,
    ) -> None:
        stages = _stages_between(start, until)
        if not stages:
            raise MerchflowError(
                f"Stage '{until}' comes before '{start}', so there is nothing to run."
            )
        if start == "load" and sources is None:
            raise SourceError(
                "The extracts have to be loaded first, but no sources were given."
            )
        stage_runners = {
            "load": partial(self.load, sources),
            "clean": self.clean,
            "merge": self.merge,
            "segment": self.segment,
            "export": self.export,
        }
        self._discard_from(start)
        if previous_state:
            self._follow(previous_state)
            self._note_settings()
        for stage in stages:
            log.info("Stage %s, attempt %d", stage, self.attempt)
            stage_runners[stage]()

    def _follow(self, previous_state: Mapping) -> None:
        """Restore settings from `previous_state`, apply overrides and increment the attempt number."""
        settings = {**previous_state, **self._given}
        metrics = {**previous_state["expected"], **self._given.get("expected", {})}
        expected = {name: value for name, value in metrics.items() if value is not None}
        self.checks = Checks(expected, settings["structural"])
        self.threshold, self.report_as_text = (
            settings["threshold"],
            settings["report_as_text"],
        )
        self.attempt = previous_state["attempt"] + 1

    def _note_settings(self) -> None:
        settings = {
            "threshold": self.threshold,
            "report_as_text": self.report_as_text,
            "attempt": self.attempt,
        }
        self.workspace.write_note(_RUN_STATE_KEY, {**asdict(self.checks), **settings})

    def load(self, sources: str | Extracts) -> None:
        """Stage the extracts as they are but for blank cells, and count each column's missing values on the way."""
        if not isinstance(sources, Extracts):
            sources = read_validated_extracts(self.spark, sources)

        def stage_extract(name: str, df: DataFrame) -> tuple[TableMetadata, int]:
            null_counts = {
                column: F.count_if(F.isnull(column)) for column in df.columns
            }
            metadata = self.workspace.write(name, blanks_to_null(df), null_counts)
            log.info(
                "%s has %d rows; missing values: %s",
                name,
                metadata.rows,
                metadata.figures,
            )
            return metadata, self.workspace.open(metadata).count()

        self._discard_from("load")
        self._note_settings()
        staged = run_concurrently(
            self.spark,
            [
                partial(stage_extract, name, df)
                for name, df in zip(EXTRACT_NAMES, sources)
            ],
        )
        validator = StageValidator("load", self.checks)
        for metadata, stored_count in staged:
            validator.require(
                f"{metadata.name}_stored",
                stored_count == metadata.rows,
                metadata.rows,
                stored_count,
            )
        self._commit(validator, [metadata for metadata, _ in staged])

    def clean(self) -> None:
        """Normalise keys and deduplicate by key."""
        raw = Extracts(*self._inputs(*EXTRACT_NAMES))
        self._discard_from("clean")
        self._commit(
            StageValidator("clean", self.checks), self._write(build_clean_tables(raw))
        )

    def merge(self) -> None:
        """Join products to listings and compute revenue. Fails on duplicate SKUs, which would double-count sales."""
        master, bridge, listing = self._inputs(
            "erp_clean", "liaison_clean", "web_clean"
        )
        merged_df = products.merge(
            Extracts(master, bridge, listing.withColumnRenamed("clean_sku", "sku"))
        )
        self._discard_from("merge")
        merged_metadata = self.workspace.write(
            "products_merged",
            merged_df.select(*products.MERGED_COLUMNS),
            {"total": sum_amounts(products.revenue())},
        )

        stored_df = self.workspace.open(merged_metadata)
        total_revenue = merged_metadata.figures["total"]
        revenue_df = products.with_revenue(stored_df).select(*products.REVENUE_COLUMNS)
        total_df = create_small_df(
            self.spark, [(total_revenue,)], "total_revenue double"
        )
        key_profiles, revenue_metadata, total_metadata = run_concurrently(
            self.spark,
            [
                profile_key_uniqueness(stored_df, ["product_id", "sku"]).collect,
                partial(self.workspace.write, "revenue_by_product", revenue_df),
                partial(self.workspace.write, "total_revenue", total_df),
            ],
        )

        validator = StageValidator("merge", self.checks)
        for profile in key_profiles:
            check_name = f"duplicate_{profile.column_name}"
            duplicate_count = profile.total_rows - profile.distinct_keys
            validator.structural(check_name, profile.is_unique, 0, duplicate_count)
            if profile.column_name == "sku":
                validator.compare(
                    "duplicate_sku_count", "duplicate_skus", duplicate_count
                )
        validator.require(
            "revenue_rows",
            revenue_metadata.rows == merged_metadata.rows,
            merged_metadata.rows,
            revenue_metadata.rows,
        )
        validator.compare("total_revenue", "total_revenue", total_revenue)
        self._commit(validator, [merged_metadata, revenue_metadata])
        self.workspace.commit([total_metadata], attempt=self.attempt)

    def segment(self, price_stats: Spread | None = None) -> None:
        """Segment the merged products by price z-score, reusing precomputed `price_stats` if provided."""
        [merged_df] = self._inputs("products_merged")
        price_stats = price_stats or Spread.of(merged_df, "price")
        tables = build_segment_tables(merged_df, price_stats, self.threshold)

        validator = StageValidator("segment", self.checks)
        validator.structural(
            "empty_merge", price_stats.rows > 0, "some products", price_stats.rows
        )
        validator.structural(
            "no_price_spread",
            price_stats.std != 0,
            "a deviation above 0",
            price_stats.std,
        )
        if validator.expects("premium_wines"):
            validator.compare(
                "premium_count", "premium_wines", tables["premium_wines"].count()
            )
        validator.enforce()

        self._discard_from("segment")
        self._commit(validator, self._write(tables))

    def export(self) -> DataFrame:
        """Publish the deliverables once they pass read-back verification, and return the verification results."""
        revenue_df, total_df, premium_df, ordinary_df = self._inputs(*EXPORT_INPUTS)
        total_revenue = total_df.first().total_revenue
        validator = StageValidator("export", self.checks)
        for name in filter(validator.expects, ("revenue_by_product", *SEGMENT_TABLES)):
            validator.compare(f"{name}_rows", name, self.workspace.count(name))
        validator.compare("total_revenue", "total_revenue", total_revenue)
        validator.enforce()

        self._discard_from("export")
        try:
            return self._publish(total_revenue, revenue_df, premium_df, ordinary_df)
        except Exception:
            self._discard_from("export")
            raise

    def _publish(
        self,
        total_revenue: float | None,
        revenue_df: DataFrame,
        premium_df: DataFrame,
        ordinary_df: DataFrame,
    ) -> DataFrame:
        revenue_metadata, premium_metadata, ordinary_metadata = run_concurrently(
            self.spark,
            [
                partial(
                    deliverables.write_revenue,
                    self.workspace,
                    revenue_df,
                    self.report_as_text,
                ),
                partial(
                    deliverables.write_segment,
                    self.workspace,
                    "premium_wines",
                    premium_df,
                ),
                partial(
                    deliverables.write_segment,
                    self.workspace,
                    "ordinary_wines",
                    ordinary_df,
                ),
            ],
        )
        summary = Summary(
            total_revenue,
            revenue_metadata.rows,
            premium_metadata.rows,
            ordinary_metadata.rows,
        )
        output_metadata = [
            revenue_metadata,
            premium_metadata,
            ordinary_metadata,
            deliverables.write_summary(self.workspace, summary, self.report_as_text),
        ]
        check_results = deliverables.verify(self.workspace, output_metadata)
        self.workspace.commit(output_metadata, attempt=self.attempt)
        return check_results

    def _inputs(self, *names: str) -> list[DataFrame]:
        self.workspace.require(names)
        return [self.workspace.read(name) for name in names]

    def _discard_from(self, stage: str) -> None:
        """Discard the outputs of `stage` and all downstream stages, which become stale when it is rerun."""
        self.workspace.discard(
            table
            for name in reversed(_stages_between(stage, "export"))
            for table in STAGES[name]
        )

    def _write(self, tables: Mapping[str, DataFrame]) -> list[TableMetadata]:
        return run_concurrently(
            self.spark,
            [partial(self.workspace.write, name, df) for name, df in tables.items()],
        )

    def _commit(
        self, validator: StageValidator, output_metadata: list[TableMetadata]
    ) -> None:
        """Validate row counts against expected values, and commit the tables if all of the stage's checks pass."""
        for metadata in output_metadata:
            validator.compare(f"{metadata.name}_rows", metadata.name, metadata.rows)
        validator.enforce()
        self.workspace.commit(output_metadata, attempt=self.attempt)
