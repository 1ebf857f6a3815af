"""Helpers for starting a Spark session and running independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Iterative and streaming jobs run the same stages many times, so reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def start_session(
    app_name: str = "playmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    for key, value in local_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults, where one shuffle partition per core outperforms Spark's 200."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if is_local(spark) else {}


def get_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage of this session."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = int(shuffle_partitions) if shuffle_partitions.isdigit() else 1
    return max(num_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently so the cluster is not idle while one of them commits.

    Every step runs to completion even if another fails. Results are returned in submission order,
    or the first failure in that order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
