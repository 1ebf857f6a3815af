"""Reload dates whose log files have been redelivered."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.sources.store import file_date_expr
from playmart.warehouse.schema import STAGING_SONGS
from playmart.warehouse.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadReport:
    """Dates whose facts were overwritten, and rejected dates (left unchanged) with the reason."""

    replaced: list[dt.date]
    refused: dict[dt.date, str]


def reload_dates(
    spark: SparkSession, settings: LoadSettings, prefix: str
) -> ReloadReport:
    """Overwrite the fact partitions of only the dates that have files under ``prefix``.

    The date is parsed from the start of the file name; files without one are ignored. Plays are
    joined to the catalog in ``staging_songs``, which must exist. Each date is loaded in full or
    not at all, and the reload is idempotent.
    """
    steps = LoadSteps(spark, settings)
    catalog = steps.warehouse.read(STAGING_SONGS)
    with Scratch(spark) as scratch:
        events, accepted, rejected = steps.parse_dates(
            [prefix], file_date_expr("file_key"), scratch
        )
        steps.run(steps.replace_dates, events, catalog, accepted)
    for day, reason in sorted(rejected.items()):
        log.warning("%s keeps its old facts: %s", day, reason)
    return ReloadReport(accepted, rejected)
