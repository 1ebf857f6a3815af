"""Data errors. Unlike a lost executor or a flaky file system, these are not retryable."""

from collections.abc import Sequence


class DataError(ValueError):
    """A job failed because of its input data rather than the infrastructure."""


class LoadRejectedError(DataError):
    """An entire load was rejected, leaving its target table unchanged."""


class TableNotFoundError(DataError):
    """A required table doesn't exist, for example because its location was mistyped."""

    def __init__(self, name: str, location: str):
        super().__init__(f"table {name} doesn't exist in {location}")


class QualityCheckError(DataError):
    """Quality checks failed; ``failures`` lists each failed check with its observed value."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("; ".join(failures))
        self.failures = list(failures)
