"""Queries that replay the month through the streaming jobs and return their output tables.

The input arrives in batches, and the job is restarted for each batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.queries.sql_parts import (
    BLOCKS_LOAD,
    EVENT_COLUMNS,
    PLAYS_CTE,
    RAW_EVENTS_CTES,
    RAW_SONGS_CTES,
    build_facts_sql,
)
from playmart.queries.star import SONG_POPULARITY_SQL
from playmart.queries.workspace import (
    Workspace,
    read_event_json_paths,
    noting_refusal,
    read_staged_catalog,
    read_staged_events,
)
from playmart.sources.datasets import LOG_LINES
from playmart.streaming.adverts import ADVERT_UPGRADES, AdvertUpgradesJob
from playmart.streaming.listeners import LISTENER_STATE, ListenerStateJob
from playmart.streaming.log_files import LogFilesJob
from playmart.streaming.monitor import QUALITY_REPORT, QualityMonitorJob
from playmart.streaming.popularity import SongPopularityJob
from playmart.streaming.replay import JobFactory, replay_events, replay_files
from playmart.streaming.spells import LISTENING_SPELLS, ListeningSpellsJob
from playmart.streaming.windows import PLAY_WINDOWS, PlayWindowsJob
from playmart.warehouse.keyed import KeyedTable
from playmart.warehouse.schema import SONG_POPULARITY, SONGPLAYS
from playmart.warehouse.table import Table


def stream_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new or re-sent log file once on arrival and return the fact table."""
    workspace = Workspace(spark, data_dir)
    workspace.stage_delivered_songs()
    job = partial(LogFilesJob, paths=read_event_json_paths(spark, data_dir))
    with noting_refusal():
        replay_files(workspace.read(LOG_LINES), workspace.warehouse, job)
    return workspace.warehouse.read_or_empty(SONGPLAYS)


STREAM_NEW_LOG_FILES_SQL = f"""
WITH {RAW_EVENTS_CTES}, {RAW_SONGS_CTES},
accepted AS (
    SELECT * FROM event_rows WHERE ds IS NOT NULL
    QUALIFY NOT bool_or({BLOCKS_LOAD}) OVER (PARTITION BY file_key)),
plays AS (SELECT DISTINCT {EVENT_COLUMNS}, ds FROM accepted WHERE page = 'NextSong')
{build_facts_sql("plays", "staged_songs", ", p.ds")}"""


def stream_song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative top ten titles, refreshed as events arrive."""
    job = partial(SongPopularityJob, catalog=read_staged_catalog(spark, data_dir))
    return _replay_and_read(spark, data_dir, job, SONG_POPULARITY)


STREAM_SONG_POPULARITY_SQL = SONG_POPULARITY_SQL


def stream_play_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listening time per plan and one-hour sliding window, excluding late data."""
    return _replay_and_read(spark, data_dir, PlayWindowsJob, PLAY_WINDOWS)


STREAM_PLAY_WINDOWS_SQL = """
WITH on_time AS (
    SELECT DISTINCT * EXCLUDE (ds) FROM listen_events
    WHERE page = 'NextSong' AND ds - epoch_ms(ts)::DATE BETWEEN 0 AND 2)
SELECT time_bucket(INTERVAL 15 MINUTE, epoch_ms(ts - n * 900000)) AS window_start, level,
       count(*) AS plays, coalesce(sum(length), 0) AS seconds
FROM on_time, range(4) t(n) GROUP BY ALL"""


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps longer than 30 minutes."""
    return _replay_and_read(spark, data_dir, ListeningSpellsJob, LISTENING_SPELLS)


STREAM_LISTENING_SPELLS_SQL = f"""
WITH {PLAYS_CTE},
paused AS (
    SELECT userid, ts, length, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM plays WHERE userid IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell
    FROM paused)
SELECT userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays,
       coalesce(sum(length), 0) AS seconds
FROM numbered GROUP BY userid, spell"""


def stream_listener_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's current plan, last track and cancellation status."""
    warehouse = Workspace(spark, data_dir).warehouse
    replay_events(read_staged_events(spark, data_dir), warehouse, ListenerStateJob)
    return KeyedTable(warehouse, LISTENER_STATE).read().drop("level_ts", "track_ts")


STREAM_LISTENER_STATE_SQL = """
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts,
       last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
       last(artist ORDER BY ts, artist, song) FILTER (is_track) AS last_artist,
       last(song ORDER BY ts, artist, song) FILTER (is_track) AS last_song,
       count(*) FILTER (page = 'CancelDone') > 0 AS cancelled
FROM (SELECT *, page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AS is_track
      FROM listen_events WHERE userid IS NOT NULL AND ts IS NOT NULL)
GROUP BY userid"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the plays received, per load date and rule."""
    return _replay_and_read(spark, data_dir, QualityMonitorJob, QUALITY_REPORT)


STREAM_QUALITY_MONITOR_SQL = """
WITH verdicts AS (
    SELECT ds, unnest(['required', 'year', 'week', 'profile']) AS rule_name,
           unnest([userid IS NULL OR sessionid IS NULL OR ts IS NULL,
                   year(epoch_ms(ts)) != 2018,
                   year(epoch_ms(ts)) = 2018 AND week(epoch_ms(ts)) < 44,
                   level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M')]) AS broken
    FROM listen_events WHERE page = 'NextSong')
SELECT ds, rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations,
       violations = 0 AS passed
FROM verdicts GROUP BY ds, rule_name"""


def stream_advert_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each completed upgrade to any adverts the listener saw in the preceding 30 minutes."""
    return _replay_and_read(spark, data_dir, AdvertUpgradesJob, ADVERT_UPGRADES)


STREAM_ADVERT_UPGRADES_SQL = """
WITH moments AS (
    SELECT DISTINCT userid, ts, page FROM listen_events WHERE userid IS NOT NULL AND ts IS NOT NULL)
SELECT u.userid, u.ts AS upgrade_ts, a.ts AS advert_ts
FROM moments u LEFT JOIN moments a
  ON a.userid = u.userid AND a.page = 'Advert' AND a.ts BETWEEN u.ts - 1800000 AND u.ts
WHERE u.page = 'UpgradeDone'"""


def _replay_and_read(
    spark: SparkSession, data_dir: str, job: JobFactory, table: Table
) -> DataFrame:
    warehouse = Workspace(spark, data_dir).warehouse
    replay_events(read_staged_events(spark, data_dir), warehouse, job)
    return warehouse.read_or_empty(table).select(table.data_columns)
