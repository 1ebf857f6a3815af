"""Shared setup for the built-in queries: the reporting month and a scratch workspace."""

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics.calendar import Period
from playmart.errors import DataError
from playmart.functions.sql import literal
from playmart.operators.frames import union_all
from playmart.plans.retry import RetryPolicy
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.session import run_concurrently
from playmart.sources.archive import assign_chunks, restore
from playmart.sources.datasets import (
    LISTEN_EVENTS,
    LOG_PATHS,
    SONG_CATALOG,
    SONG_LINES,
    read_dataset,
)
from playmart.sources.mapping import write_mapping
from playmart.warehouse.schema import STAGING_SONGS
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.table import Table

log = logging.getLogger(__name__)

MONTH = Period(dt.date(2018, 11, 1), dt.date(2018, 11, 30))


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, LISTEN_EVENTS)


def read_staged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, SONG_CATALOG)


def read_event_json_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the JSON path of each event column, in column order."""
    return [
        path for _, path in sorted(read_dataset(spark, data_dir, LOG_PATHS).collect())
    ]


@contextmanager
def noting_refusal() -> Iterator[None]:
    """Log and suppress a ``DataError`` from a rejected load or a failed quality check.

    This lets the caller report the resulting state of the warehouse.
    """
    try:
        yield
    except DataError as error:
        log.warning("%s: %s", type(error).__name__, error)


class Workspace:
    """An empty input store and an empty warehouse in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.scratch = Scratch(spark)
        self.settings = LoadSettings(
            input_location=self.scratch.new_path("input"),
            warehouse_location=self.scratch.new_path("warehouse"),
            export_location=self.scratch.new_path("exports"),
            retry=RetryPolicy(delay_seconds=1),
        )
        self.steps = LoadSteps(spark, self.settings)
        self.store = self.steps.store
        self.warehouse = self.steps.warehouse

    def read(self, dataset: Table) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, dataset)

    def archived(self, dataset: Table, prefix: str = "") -> DataFrame:
        """Read a line archive's files under ``prefix``, splitting large files into chunks."""
        return assign_chunks(
            self.read(dataset).filter(f"startswith(file_key, {literal(prefix)})")
        )

    def prepare(
        self,
        files: Sequence[DataFrame] = (),
        tables: Sequence[tuple[Table, Table]] = (),
    ) -> None:
        """Restore archived ``files`` into the store and load each table from its dataset."""
        steps = [
            partial(self.warehouse.replace, table, self.read(dataset))
            for table, dataset in tables
        ]
        if files:
            steps.append(partial(restore, union_all(files), self.store))
        run_concurrently(self.spark, steps)

    def add_mapping(self) -> None:
        """Write the event JSON mapping file to the store."""
        write_mapping(
            self.store,
            self.settings.mapping_key,
            read_event_json_paths(self.spark, self.data_dir),
        )

    def stage_delivered_songs(self) -> DataFrame:
        """Restore and stage the newer catalog delivery. The result is empty if it is rejected."""
        restore(self.archived(SONG_LINES, self.settings.songs_prefix), self.store)
        with noting_refusal():
            self.steps.stage_catalog()
        self.warehouse.create_tables([STAGING_SONGS])
        return self.warehouse.read(STAGING_SONGS)
