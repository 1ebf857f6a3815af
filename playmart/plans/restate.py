"""Restate published rankings after corrected logs arrive."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import dates_between
from playmart.plans.backfill import build_last_date_tables
from playmart.plans.ledger import EXPORTED, GATE_FAILED, Ledger, Outcome
from playmart.plans.rankings import RankingPublisher
from playmart.plans.reload import ReloadReport
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps, build_catalog_dimensions, filter_by_date
from playmart.sources.store import prefix_date_expr
from playmart.star import dimensions
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.loading import require_complete
from playmart.warehouse.schema import STAGING_SONGS, USERS
from playmart.warehouse.scratch import Scratch

log = logging.getLogger(__name__)


def restate_rankings(
    spark: SparkSession,
    settings: LoadSettings,
    start_date: dt.date,
    end_date: dt.date,
    prefix: str,
) -> ReloadReport:
    """Restate a processed date range as if the files under ``prefix`` were the original delivery.

    A date's redelivered files are accepted or rejected together. Rankings are cumulative, so every
    loaded date from the first accepted one to ``end_date`` is revalidated and reranked; its export
    is written, replaced, withdrawn or left unchanged. Only the redelivered files are parsed, and
    only their dates' fact partitions are read or written. The restatement is idempotent.
    """
    steps = LoadSteps(spark, settings)
    catalog = steps.warehouse.read(STAGING_SONGS)
    prior_outcomes = Ledger(steps.warehouse).outcomes()
    steps.run(require_complete, build_catalog_dimensions(catalog))
    keys = {
        day: settings.events_key(day, prefix)
        for day in dates_between(start_date, end_date)
    }
    with Scratch(spark) as scratch:
        date_expr = prefix_date_expr("file_key", keys)
        events, accepted, rejected = steps.parse_dates(
            keys.values(), date_expr, scratch
        )
        for day, reason in sorted(rejected.items()):
            log.warning("%s is not restated: %s", day, reason)
        if not accepted:
            return ReloadReport([], rejected)

        loaded = {
            day
            for day in prior_outcomes
            if prior_outcomes[day].status in (EXPORTED, GATE_FAILED)
        }
        latest = max(loaded.union(accepted))

        def write_facts() -> None:
            steps.replace_dates(events, catalog, accepted)
            refresh_summaries(steps.warehouse, latest)

        table_dfs = (
            build_last_date_tables(filter_by_date(events, latest), catalog)
            if latest in accepted
            else []
        )
        steps.run_together(write_facts, *steps.replacements(table_dfs))
        affected = sorted(
            day for day in loaded.union(accepted) if accepted[0] <= day <= end_date
        )
        failures_by_date = steps.run(
            steps.failed_checks,
            dimensions.build_users_dimension(events, "ds"),
            affected,
        )

    def build_outcome(day: dt.date) -> Outcome:
        """Build a date's outcome, reusing its prior ``users`` check results unless it was reloaded."""
        baseline_failures = (
            failures_by_date[day] if day in accepted else prior_outcomes[day].failures
        )
        failures = [
            msg for msg in failures_by_date[day] if not msg.startswith(f"{USERS.name}.")
        ]
        failures += [
            msg for msg in baseline_failures if msg.startswith(f"{USERS.name}.")
        ]
        return Outcome.of_gate(day, failures)

    still_exported = [
        day
        for day in loaded.difference(affected)
        if prior_outcomes[day].status == EXPORTED
    ]
    fallback_ranking = (
        prior_outcomes[max(still_exported)].ranking if still_exported else []
    )
    RankingPublisher(steps).finish(
        list(map(build_outcome, affected)), otherwise=fallback_ranking
    )
    return ReloadReport(accepted, rejected)


def restatement_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``read_stored_outcomes`` snapshots: old and new status, and the export action."""
    old_df = before_df.selectExpr(
        "ds", "status AS old_status", "export_text AS old_text"
    )
    action_expr = """
        CASE WHEN old_text IS NULL THEN if(export_text IS NULL, 'none', 'added')
             WHEN export_text IS NULL THEN 'withdrawn'
             WHEN export_text = old_text THEN 'kept'
             ELSE 'replaced' END AS action"""
    return after_df.join(old_df, "ds", "left").selectExpr(
        "ds",
        "old_status",
        "status AS new_status",
        "fact_rows",
        "export_text",
        action_expr,
    )
