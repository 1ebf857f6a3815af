"""The backfill job: produce the daily job's results for a date range, processed in batches.

Running n dates individually would stage the catalog n times. Instead, each batch parses its files
once, writes its facts once, and runs one job for all quality checks and one for all rankings.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, takewhile

from pyspark.sql import DataFrame, SparkSession

from playmart.errors import LoadRejectedError
from playmart.functions.times import dates_between
from playmart.plans.ledger import LOAD_FAILED, STARTED, Ledger, Outcome
from playmart.plans.rankings import RankingPublisher
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps, build_catalog_dimensions, filter_by_date
from playmart.session import run_concurrently
from playmart.sources.store import prefix_date_expr
from playmart.star import dimensions
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.loading import require_complete
from playmart.warehouse.schema import STAGING_EVENTS, USERS
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.table import Table

log = logging.getLogger(__name__)


def run_backfill(
    spark: SparkSession,
    settings: LoadSettings,
    first: dt.date,
    last: dt.date,
    *,
    resume: bool = False,
    days_per_batch: int = 31,
    stop_before_export: Callable[[dt.date], bool] = lambda day: False,
) -> list[Outcome]:
    """Backfill the dates from ``first`` to ``last``; a failed date doesn't stop later ones.

    With ``resume``, dates marked as finished in the ledger are skipped. Smaller batches need less
    scratch space and lose less work in a crash. ``stop_before_export`` is called before each date
    is finalized, and the run stops there if it returns true. Returns this run's outcomes.
    """
    steps = LoadSteps(spark, settings)
    finished_dates = Ledger(steps.warehouse).finished_dates() if resume else set()
    pending_dates = [
        day for day in dates_between(first, last) if day not in finished_dates
    ]
    outcomes = []
    for dates in batched(pending_dates, days_per_batch):
        with Scratch(spark) as scratch:
            batch_outcomes = _load_and_check(steps, dates, scratch)
        to_finalize = list(
            takewhile(
                lambda outcome: not stop_before_export(outcome.day), batch_outcomes
            )
        )
        outcomes += RankingPublisher(steps).finish(to_finalize)
        if len(to_finalize) < len(dates):
            log.warning("Stopped before the export of %s", dates[len(to_finalize)])
            break
    return outcomes


def build_last_date_tables(
    events: DataFrame, catalog: DataFrame
) -> list[tuple[Table, DataFrame]]:
    """Build the tables that every daily run overwrites, given the last date's events."""
    return [
        (STAGING_EVENTS, events),
        (USERS, dimensions.build_users_dimension(events)),
        *build_catalog_dimensions(catalog),
    ]


def _load_and_check(
    steps: LoadSteps, dates: Sequence[dt.date], scratch: Scratch
) -> list[Outcome]:
    """Load and check the facts and dimensions of consecutive dates, returning each outcome."""
    prefixes = {day: steps.settings.events_key(day) for day in dates}

    def stage_and_validate_catalog() -> DataFrame:
        catalog = steps.run(steps.stage_catalog)
        steps.run(require_complete, build_catalog_dimensions(catalog))
        return catalog

    started_outcomes = [Outcome(day, STARTED) for day in dates]
    date_expr = prefix_date_expr("file_key", prefixes)
    staging_tasks = [
        partial(steps.parse_dates, prefixes.values(), date_expr, scratch),
        stage_and_validate_catalog,
        partial(steps.run, Ledger(steps.warehouse).record, started_outcomes),
    ]
    try:
        (events, loaded_dates, rejection_reasons), catalog, _ = run_concurrently(
            steps.spark, staging_tasks
        )
    except LoadRejectedError as error:
        # All dates share the mapping and the catalog, so an error in either fails the whole batch.
        return [Outcome(day, LOAD_FAILED, str(error)) for day in dates]

    def write_facts() -> None:
        steps.replace_dates(events, catalog, loaded_dates)
        refresh_summaries(steps.warehouse, loaded_dates[-1])

    failures = {}
    if loaded_dates:
        last_date_tables = build_last_date_tables(
            filter_by_date(events, loaded_dates[-1]), catalog
        )
        steps.run_together(write_facts, *steps.replacements(last_date_tables))
        failures = steps.run(
            steps.failed_checks,
            dimensions.build_users_dimension(events, "ds"),
            loaded_dates,
        )
    return [
        (
            Outcome.of_gate(day, failures[day])
            if day in failures
            else Outcome(
                day,
                LOAD_FAILED,
                rejection_reasons.get(day, f"no file under {prefixes[day]}"),
            )
        )
        for day in dates
    ]
