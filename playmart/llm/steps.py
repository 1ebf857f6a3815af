"""Scratch storage and Spark defaults for jobs that materialize intermediate steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playmart.session import default_settings
from playmart.warehouse.scratch import Scratch

_STEP_DEFAULTS = {
    # A step's shuffle files are unused once its result is materialized. Deleting them right away,
    # instead of at a later garbage collection, limits peak disk usage to the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # When a join selects few documents, a size-bounded Bloom filter drops the other texts before
    # the shuffle. Text rows are wide enough to make this worthwhile at any corpus size.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64MB",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Scratch]:
    """Provide a scratch directory and job-scoped defaults. Session settings take precedence."""
    with default_settings(spark, _STEP_DEFAULTS), Scratch(spark) as scratch:
        yield scratch
