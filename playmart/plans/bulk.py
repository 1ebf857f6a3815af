"""The bulk job: rebuild the entire star schema from all input files."""

from pyspark.sql import SparkSession

from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.sources.store import file_date_expr
from playmart.star.facts import songplays_on_first_date
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.schema import SONGPLAYS


def run_bulk_load(spark: SparkSession, settings: LoadSettings) -> None:
    """Fully refresh the staging, fact and dimension tables from all logs and the catalog.

    Unlike a series of daily runs, this deduplicates events across files, and ``users`` covers all
    dates. No quality checks, rankings or exports are run. ``LoadRejectedError`` aborts the run and
    leaves the star schema unchanged.
    """
    steps = LoadSteps(spark, settings)
    events, catalog = steps.stage_both(settings.events_prefix)
    dated_events = events.selectExpr("*", f"{file_date_expr('file_key')} AS ds")
    facts = songplays_on_first_date(dated_events, catalog)

    def write_facts() -> None:
        steps.warehouse.replace(SONGPLAYS, facts)
        refresh_summaries(steps.warehouse)

    steps.load_star(events, catalog, facts, write_facts)
