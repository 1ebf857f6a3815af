"""End-to-end load jobs, from raw files to persisted results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.backfill import run_backfill
from playmart.plans.bulk import run_bulk_load
from playmart.plans.daily import run_daily_load
from playmart.plans.ledger import Ledger
from playmart.plans.rankings import read_stored_outcomes
from playmart.plans.reload import reload_dates
from playmart.plans.restate import restate_rankings, restatement_report
from playmart.plans.settings import EVENTS_PREFIX, RESENT_PREFIX, SONGS_PREFIX
from playmart.queries.sql_parts import (
    BLOCKS_LOAD,
    EVENT_COLUMNS,
    HAS_MISSING_REQUIRED,
    MONTH_DATES_CTE,
    RAW_EVENTS_CTES,
    RAW_SONGS_CTES,
    TITLE_ORDER,
    build_facts_sql,
    build_songs_sql,
)
from playmart.queries.workspace import MONTH, Workspace, noting_refusal
from playmart.session import run_concurrently
from playmart.sources.datasets import LOG_LINES, PRIOR_PLAYS, PRIOR_USERS, SONG_LINES
from playmart.warehouse.schema import SONG_POPULARITY, SONGPLAYS, USERS
from playmart.warehouse.scratch import materialize

STOP_DATE = dt.date(2018, 11, 15)

_DATED_KEY = "'/2018/11/' || day || '-events.json'"

# CTEs that model the daily runs. Requires a ``deliveries`` CTE with the file ``prefix`` per ``day``.
_RUNS = f"""
dated AS (SELECT day, e.* FROM deliveries JOIN event_rows e ON starts_with(file_key, prefix)),
loaded AS (
    SELECT day FROM deliveries JOIN log_lines ON starts_with(file_key, prefix)
    WHERE (SELECT bool_and(song_id IS NOT NULL AND artist_id IS NOT NULL) FROM staged_songs)
    EXCEPT SELECT day FROM dated WHERE {BLOCKS_LOAD}),
plays AS (
    SELECT DISTINCT {EVENT_COLUMNS}, day
    FROM dated JOIN loaded USING (day) WHERE page = 'NextSong'),
songplays AS (
    SELECT * FROM prior_plays WHERE ds NOT IN (SELECT day FROM loaded)
    UNION ALL {build_facts_sql("plays", "staged_songs", ", p.day")}),
songs AS ({build_songs_sql("staged_songs")}),
runs AS (
    SELECT day, CASE
        WHEN day NOT IN (SELECT day FROM loaded) THEN 'load_failed'
        WHEN day NOT IN (SELECT day FROM plays)
          OR day IN (SELECT day FROM plays
                     WHERE level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M'))
          OR EXISTS (FROM staged_songs WHERE artist_name IS NULL OR duration NOT BETWEEN 1 AND 3000)
          OR day >= (SELECT min(ds) FROM songplays
                     WHERE year(start_time) != 2018 OR week(start_time) < 44)
        THEN 'gate_failed' ELSE 'exported' END AS status
    FROM month_dates),
totals AS (
    SELECT day, title, sum(duration)::DECIMAL(38,0) AS total_duration
    FROM runs JOIN songplays ON ds <= day JOIN songs USING (songid)
    WHERE status = 'exported' GROUP BY day, title),
rankings AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY {TITLE_ORDER})::INT AS place
    FROM totals QUALIFY place <= 10),
exports AS (
    SELECT day, string_agg(concat(title, '|', total_duration), chr(10) ORDER BY place) AS lines
    FROM rankings GROUP BY day),
outcomes AS (
    SELECT day AS ds, status, (SELECT count(*) FROM songplays f WHERE f.ds = runs.day) AS fact_rows,
           if(status = 'exported', coalesce(lines, ''), NULL) AS export_text
    FROM runs LEFT JOIN exports USING (day))"""

_DAILY_RUNS = f"""
{RAW_EVENTS_CTES}, {RAW_SONGS_CTES}, {MONTH_DATES_CTE},
deliveries AS (SELECT day, 'log_data' || {_DATED_KEY} AS prefix FROM month_dates), {_RUNS}"""


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the month's first date and return its top ten (empty on failure)."""
    workspace = Workspace(spark, data_dir)
    _seed_prior_plays(workspace, workspace.settings.events_key(MONTH.first))
    with noting_refusal():
        run_daily_load(spark, workspace.settings, MONTH.first)
    return workspace.warehouse.read_or_empty(SONG_POPULARITY)


DAILY_LOAD_SQL = f"""
WITH {_DAILY_RUNS}
SELECT place, title, total_duration FROM rankings WHERE day = DATE '2018-11-01'"""


def backfill_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month and return each date's status and cumulative top ten."""
    workspace = Workspace(spark, data_dir)
    _seed_prior_plays(workspace, EVENTS_PREFIX)
    run_backfill(spark, workspace.settings, MONTH.first, MONTH.last)
    return Ledger(workspace.warehouse).rankings()


BACKFILL_RANKINGS_SQL = f"""
WITH {_DAILY_RUNS}
SELECT day AS ds, status, coalesce(place, 0) AS place, title, total_duration
FROM runs LEFT JOIN rankings USING (day)"""


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the month's backfill between a date's fact load and its export, then resume it.

    The resumed run relies only on persisted state. Returns the stored outcome for each date.
    """
    workspace = Workspace(spark, data_dir)
    _seed_prior_plays(workspace, EVENTS_PREFIX)
    run_args = (spark, workspace.settings, MONTH.first, MONTH.last)
    run_backfill(
        *run_args,
        days_per_batch=STOP_DATE.day,
        stop_before_export=lambda d: d == STOP_DATE,
    )
    run_backfill(*run_args, resume=True)
    return read_stored_outcomes(*run_args)


RESUME_STOPPED_RUNS_SQL = f"WITH {_DAILY_RUNS} FROM outcomes"


def restate_published_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month, restate it from the re-sent files and return the changes per date."""
    workspace = Workspace(spark, data_dir)
    _seed_prior_plays(workspace, log_prefix="")
    run_args = (spark, workspace.settings, MONTH.first, MONTH.last)
    run_backfill(*run_args)
    previous_outcomes = materialize(read_stored_outcomes(*run_args))
    with noting_refusal():
        restate_rankings(*run_args, RESENT_PREFIX)
    return restatement_report(previous_outcomes, read_stored_outcomes(*run_args))


RESTATE_PUBLISHED_RANKINGS_SQL = f"""
WITH {_DAILY_RUNS},
resent AS (SELECT day, 'log_resent' || {_DATED_KEY} AS prefix FROM month_dates),
accepted AS (
    FROM resent SEMI JOIN log_lines ON starts_with(log_lines.file_key, prefix)
    ANTI JOIN (FROM event_rows WHERE {BLOCKS_LOAD}) bad ON starts_with(bad.file_key, prefix)),
corrected AS (FROM accepted UNION ALL FROM deliveries ANTI JOIN accepted USING (day)),
restated AS (WITH deliveries AS (FROM corrected), {_RUNS} FROM outcomes)
SELECT ds, old.status AS old_status, new.status AS new_status, new.fact_rows, new.export_text,
       CASE WHEN old.export_text = new.export_text THEN 'kept'
            WHEN old.export_text != new.export_text THEN 'replaced'
            WHEN old.export_text IS NOT NULL THEN 'withdrawn'
            WHEN new.export_text IS NOT NULL THEN 'added' ELSE 'none' END AS action
FROM outcomes old JOIN restated new USING (ds)"""


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of a populated warehouse from all files and return the fact table."""
    workspace = Workspace(spark, data_dir)
    workspace.prepare(
        files=[
            workspace.archived(LOG_LINES, EVENTS_PREFIX),
            workspace.archived(SONG_LINES, SONGS_PREFIX),
        ],
        tables=[(SONGPLAYS, PRIOR_PLAYS), (USERS, PRIOR_USERS)],
    )
    workspace.add_mapping()
    with noting_refusal():
        run_bulk_load(spark, workspace.settings)
    return workspace.warehouse.read(SONGPLAYS).drop("ds")


BULK_LOAD_SQL = f"""
WITH {RAW_EVENTS_CTES}, {RAW_SONGS_CTES},
plays AS (SELECT DISTINCT * FROM staged_events WHERE page = 'NextSong'),
facts AS ({build_facts_sql("plays", "staged_songs")}),
run AS (
    SELECT EXISTS (FROM staged_events) AND EXISTS (FROM staged_songs)
           AND NOT EXISTS (FROM staged_songs WHERE song_id IS NULL OR artist_id IS NULL)
           AND NOT EXISTS (FROM facts WHERE {HAS_MISSING_REQUIRED}) AS accepted)
SELECT * FROM facts WHERE (SELECT accepted FROM run)
UNION ALL
SELECT * EXCLUDE (ds) FROM prior_plays WHERE NOT (SELECT accepted FROM run)"""


def reload_resent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date, reload the dates with re-sent files and return the fact table."""
    workspace = Workspace(spark, data_dir)
    log_files = [workspace.archived(LOG_LINES)]
    run_concurrently(
        spark,
        [
            workspace.stage_delivered_songs,
            workspace.add_mapping,
            lambda: workspace.prepare(log_files),
        ],
    )
    for prefix in (EVENTS_PREFIX, RESENT_PREFIX):
        with noting_refusal():
            reload_dates(spark, workspace.settings, f"{prefix}/")
    return workspace.warehouse.read_or_empty(SONGPLAYS)


RELOAD_RESENT_DAYS_SQL = f"""
WITH {RAW_EVENTS_CTES}, {RAW_SONGS_CTES},
deliveries AS (
    SELECT *, list_position(['log_data', 'log_resent'], split_part(file_key, '/', 1)) AS delivery
    FROM event_rows WHERE ds IS NOT NULL AND delivery IS NOT NULL),
accepted AS (
    SELECT * FROM deliveries QUALIFY NOT bool_or({BLOCKS_LOAD}) OVER (PARTITION BY ds, delivery)),
latest AS (SELECT * FROM accepted QUALIFY delivery = max(delivery) OVER (PARTITION BY ds)),
plays AS (SELECT DISTINCT {EVENT_COLUMNS}, ds FROM latest WHERE page = 'NextSong')
{build_facts_sql("plays", "staged_songs", ", p.ds")}"""


def _seed_prior_plays(workspace: Workspace, log_prefix: str) -> None:
    workspace.prepare(
        files=[
            workspace.archived(LOG_LINES, log_prefix),
            workspace.archived(SONG_LINES, SONGS_PREFIX),
        ],
        tables=[(SONGPLAYS, PRIOR_PLAYS)],
    )
    workspace.add_mapping()
