"""Blocking data quality checks between job stages, and row-level validation rules."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.errors import CheckFailedError, CheckFailure
from merchflow.session import create_small_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Checks:
    """Data quality expectations for a run.

    `expected` maps metric names to expected values; omitted metrics are not compared. `structural`
    enables the checks that need no expected value, such as key uniqueness.
    """

    expected: Mapping[str, float] = field(default_factory=dict)
    structural: bool = True


NO_CHECKS = Checks(structural=False)


class StageValidator:
    """Collects the check results for one stage so that all failures are reported together."""

    def __init__(self, stage: str, checks: Checks):
        self.stage = stage
        self.checks = checks
        self.failures: list[CheckFailure] = []

    def require(
        self, check: str, passed: bool, expected: object, actual: object
    ) -> None:
        """Record a check that applies to every run, such as row count reconciliation after a write."""
        if passed:
            log.info("%s: %s passed (%s)", self.stage, check, actual)
        else:
            self.failures.append(CheckFailure(check, expected, actual))

    def structural(
        self, check: str, passed: bool, expected: object, actual: object
    ) -> None:
        """Record a structural check, unless structural checks are disabled."""
        if self.checks.structural:
            self.require(check, passed, expected, actual)

    def expects(self, metric: str) -> bool:
        return metric in self.checks.expected

    def compare(self, check: str, metric: str, actual: float | None) -> None:
        """Compare a metric with its expected value, if configured, to two decimal places. Null never passes."""
        if self.expects(metric):
            expected = self.checks.expected[metric]
            self.require(
                check,
                actual is not None and round(actual, 2) == round(expected, 2),
                expected,
                actual,
            )

    def enforce(self) -> None:
        """Raise `CheckFailedError` if any recorded check has failed."""
        if self.failures:
            raise CheckFailedError(self.stage, self.failures)


def return_empty_on_check_failure(schema: str) -> Callable:
    """Decorate a job to log a failed check and return an empty DataFrame, indicating that nothing was published.

    Callers that need the exception instead, such as the CLI, call the job's `__wrapped__`.
    """

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except CheckFailedError as error:
                log.error("%s", error)
                return create_small_df(spark, [], schema)

        return wrapper

    return decorator


def explode_rule_violations(rules: Mapping[str, Column]) -> Column:
    """Return a `rule_name` column that explodes to one row per violated rule. A true condition is a violation."""
    rule_names = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return F.explode(F.array_compact(rule_names)).alias("rule_name")
