"""Exceptions for job failures that an operator can act on."""

from collections.abc import Sequence
from dataclasses import dataclass


class MerchflowError(Exception):
    """Base class for merchflow exceptions."""


class SourceError(MerchflowError):
    """Raised when a source is missing or lacks columns declared in its schema."""


class MissingTablesError(MerchflowError):
    """Raised when a job requires tables that no upstream job has committed."""

    def __init__(self, names: Sequence[str], location: str):
        self.names = list(names)
        super().__init__(
            f"Missing in {location}: {', '.join(names)}. Run the earlier stages first."
        )


class UnsafeOutputError(MerchflowError):
    """Raised when a write targets a location that the library must not modify."""


@dataclass(frozen=True)
class CheckFailure:
    """A failed check with its expected and actual values."""

    check: str
    expected: object
    actual: object

    def __str__(self) -> str:
        return f"{self.check}: expected {self.expected}, found {self.actual}"


class CheckFailedError(MerchflowError):
    """Raised when a stage's blocking checks fail. `failures` lists them in evaluation order."""

    def __init__(self, stage: str, failures: Sequence[CheckFailure]):
        self.stage = stage
        self.failures = list(failures)
        super().__init__(f"Stage '{stage}' failed. " + "; ".join(map(str, failures)))
