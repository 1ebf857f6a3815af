"""Retry steps after transient infrastructure failures."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark.errors import QueryExecutionException, UnknownException

log = logging.getLogger(__name__)
Result = TypeVar("Result")

# Lost executors and file system failures surface as these exceptions. Rejected data, SQL analysis
# errors and evaluation errors have their own exception types and would fail again on retry.
TRANSIENT_ERRORS = (OSError, Py4JError, QueryExecutionException, UnknownException)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 300

    def run(self, step: Callable[..., Result], *args) -> Result:
        """Run an idempotent step, retrying only on ``TRANSIENT_ERRORS``."""
        for attempt in range(1, self.times + 1):
            try:
                return step(*args)
            except TRANSIENT_ERRORS:
                log.warning("Attempt %d failed; trying again", attempt, exc_info=True)
                time.sleep(self.delay_seconds)
        return step(*args)
