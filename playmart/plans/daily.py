"""The daily job: stage a date, load its facts, rebuild the dimensions, check, rank and export."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.errors import QualityCheckError, LoadRejectedError
from playmart.functions.sql import literal
from playmart.plans.ledger import LOAD_FAILED, STARTED, Ledger, Outcome
from playmart.plans.rankings import RankingPublisher
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.star.facts import songplays_per_date
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.schema import SONG_POPULARITY, SONGPLAYS, USERS

log = logging.getLogger(__name__)


def run_daily_load(
    spark: SparkSession, settings: LoadSettings, day: dt.date
) -> DataFrame:
    """Load one date and return the stored top ten over all facts up to that date.

    The date's fact partition is overwritten, so reruns create no duplicates. Facts for other dates
    are read only if they have changed since the last run. ``LoadRejectedError`` means the star
    schema is unchanged, and ``QualityCheckError`` means the quality gate blocked ranking and
    export. In both cases the outcome is recorded in the ledger.
    """
    steps = LoadSteps(spark, settings)
    publisher = RankingPublisher(steps)
    ds_expr = f"{literal(day)} AS ds"
    try:
        _, events, catalog = steps.run_together(
            partial(Ledger(steps.warehouse).record, [Outcome(day, STARTED)]),
            partial(steps.stage_events, settings.events_key(day)),
            steps.stage_catalog,
        )
        facts = songplays_per_date(events.selectExpr("*", ds_expr), catalog)

        def write_facts() -> None:
            steps.warehouse.replace_partitions(SONGPLAYS, facts, [day])
            refresh_summaries(steps.warehouse, day)

        steps.load_star(events, catalog, facts, write_facts)
    except LoadRejectedError as error:
        publisher.finish([Outcome(day, LOAD_FAILED, str(error))])
        raise

    users = steps.warehouse.read(USERS).selectExpr("*", ds_expr)
    failures = steps.run(steps.failed_checks, users, [day])[day]
    publisher.finish([Outcome.of_gate(day, failures)])
    if failures:
        raise QualityCheckError(failures)
    log.info("Exported the ranking of %s to %s", day, settings.export_target(day))
    return steps.warehouse.read(SONG_POPULARITY)
