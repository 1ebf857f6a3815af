"""Charts and reports on listening activity."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import capacity, charts, cube, listeners, sessions
from playmart.queries.sql_parts import (
    MONTH_DATES_CTE,
    PLAYS_CTE,
    recording_join_condition,
)
from playmart.queries.workspace import MONTH, read_staged_catalog, read_staged_events

_TRACK_PLAYS = f"""
{PLAYS_CTE},
track_plays AS (
    SELECT artist, song, epoch_ms(ts)::DATE AS played_on
    FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL)"""

_SESSION_EVENTS = """
session_events AS (
    SELECT DISTINCT * EXCLUDE (ds) FROM listen_events
    WHERE sessionid IS NOT NULL AND ts IS NOT NULL)"""


def trailing_week_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks in a trailing 7-day window for each day of the month."""
    return charts.trailing_top_tracks(read_staged_events(spark, data_dir), MONTH)


TRAILING_WEEK_TOP_TRACKS_SQL = f"""
WITH {_TRACK_PLAYS}, {MONTH_DATES_CTE}
SELECT day AS chart_date,
       row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, artist, song)::INT AS place,
       artist, song, count(*) AS plays
FROM month_dates JOIN track_plays ON played_on BETWEEN day - 6 AND day
GROUP BY day, artist, song QUALIFY place <= 10"""


def weekly_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten tracks with their previous week's rank and weeks on the chart."""
    return charts.weekly_chart(read_staged_events(spark, data_dir))


WEEKLY_CHART_MOVES_SQL = f"""
WITH {_TRACK_PLAYS},
weekly AS (
    SELECT date_trunc('week', played_on)::DATE AS week_start, artist, song, count(*) AS plays
    FROM track_plays GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start ORDER BY plays DESC, artist, song)::INT AS place
    FROM weekly)
SELECT a.week_start, a.place, a.artist, a.song, a.plays, b.place AS previous_place,
       count(*) OVER (PARTITION BY a.artist, a.song ORDER BY a.week_start)::INT AS weeks_on_chart
FROM placed a
LEFT JOIN placed b ON b.artist = a.artist AND b.song = a.song AND b.week_start = a.week_start - 7
WHERE a.place <= 10"""


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by listening time for each listener location."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return charts.top_artists_by_location(events, catalog)


TOP_ARTISTS_BY_LOCATION_SQL = f"""
WITH {PLAYS_CTE},
credits AS (
    SELECT DISTINCT title, artist_name, duration, artist_id
    FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY sum(length) DESC, artist_id)::INT AS place,
       artist_id AS artistid, sum(length) AS total_duration, count(*) AS plays,
       count(DISTINCT userid) AS listeners
FROM plays p JOIN credits c ON {recording_join_condition()}
WHERE location != '' GROUP BY location, artist_id QUALIFY place <= 10"""


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of plays, listeners and listening time by weekday, hour, level and decade."""
    return cube.listening_cube(
        read_staged_events(spark, data_dir), read_staged_catalog(spark, data_dir)
    )


LISTENING_CUBE_SQL = f"""
WITH {PLAYS_CTE},
facts AS (
    SELECT dayofweek(epoch_ms(ts))::INT AS weekday, hour(epoch_ms(ts))::INT AS hour, level,
           if(year > 0, year // 10 * 10, NULL) AS decade, userid, duration
    FROM plays p LEFT JOIN song_catalog c ON {recording_join_condition()})
SELECT grouping(weekday, hour, level, decade)::INT AS rolled_up, weekday, hour, level, decade,
       count(*) AS plays, count(DISTINCT userid) AS listeners,
       coalesce(sum(duration), 0) AS total_duration
FROM facts GROUP BY CUBE (weekday, hour, level, decade) HAVING count(*) > 0"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return sessions.session_summaries(read_staged_events(spark, data_dir))


SESSION_SUMMARIES_SQL = f"""
WITH {_SESSION_EVENTS}
SELECT sessionid, min(userid) AS userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (artist, song))
           FILTER (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS tracks,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM session_events GROUP BY sessionid"""


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day at each funnel stage: advert, offer and completed upgrade."""
    return sessions.upgrade_funnel(read_staged_events(spark, data_dir))


UPGRADE_FUNNEL_SQL = """
WITH entries AS (
    SELECT sessionid, min(ts) AS entered FROM listen_events
    WHERE page = 'Advert' AND sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid),
offers AS (
    SELECT sessionid, min(ts) AS offered FROM listen_events JOIN entries USING (sessionid)
    WHERE page = 'Upgrade' AND ts >= entered GROUP BY sessionid),
upgrades AS (
    SELECT sessionid, min(ts) AS upgraded FROM listen_events JOIN offers USING (sessionid)
    WHERE page = 'UpgradeDone' AND ts >= offered GROUP BY sessionid)
SELECT epoch_ms(entered)::DATE AS entry_date, count(*) AS advert_sessions,
       count(offered) AS offer_sessions, count(upgraded) AS upgraded_sessions,
       count(upgraded) / count(*) AS conversion
FROM entries LEFT JOIN offers USING (sessionid) LEFT JOIN upgrades USING (sessionid) GROUP BY 1"""


def skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual listening time and skip rate for each track."""
    return sessions.skip_rates(read_staged_events(spark, data_dir))


SKIP_RATES_SQL = f"""
WITH {_SESSION_EVENTS},
measured AS (
    SELECT p.artist, p.song, p.length * 1000 AS length_ms, n.ts - p.ts AS gap
    FROM session_events p ASOF JOIN session_events n ON n.sessionid = p.sessionid AND p.ts < n.ts
    WHERE p.page = 'NextSong' AND p.artist IS NOT NULL AND p.song IS NOT NULL AND p.length > 0)
SELECT artist, song, count(*) AS measured_plays, count(*) FILTER (2 * gap < length_ms) AS skips,
       skips / measured_plays AS skip_rate, sum(least(gap, length_ms))::BIGINT AS heard_ms
FROM measured GROUP BY artist, song"""


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and month-to-date active listeners, plus new and paying ones, per day."""
    return listeners.active_listeners(read_staged_events(spark, data_dir), MONTH)


ACTIVE_LISTENERS_SQL = f"""
WITH {MONTH_DATES_CTE},
active AS (
    SELECT DISTINCT userid, level, epoch_ms(ts)::DATE AS seen,
           epoch_ms(min(ts) OVER (PARTITION BY userid))::DATE AS first_seen
    FROM listen_events WHERE page = 'NextSong')
SELECT day AS activity_date, count(DISTINCT userid) FILTER (seen = day) AS daily,
       count(DISTINCT userid) FILTER (seen > day - 7) AS weekly,
       count(DISTINCT userid) FILTER (seen >= DATE '2018-11-01') AS month_to_date,
       count(DISTINCT userid) FILTER (first_seen = day) AS first_timers,
       count(DISTINCT userid) FILTER (seen = day AND level = 'paid') AS paying
FROM month_dates LEFT JOIN active ON seen <= day GROUP BY day"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by sign-up week cohort for each week of the month."""
    return listeners.cohort_retention(read_staged_events(spark, data_dir), MONTH)


COHORT_RETENTION_SQL = """
WITH cohorts AS (
    SELECT userid, date_trunc('week', epoch_ms(min(registration)::BIGINT))::DATE AS cohort_week
    FROM listen_events WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY userid),
weeks AS (SELECT DATE '2018-10-29' + 7 * n::INT AS activity_week FROM range(5) t(n)),
played AS (
    SELECT DISTINCT userid, date_trunc('week', epoch_ms(ts))::DATE AS activity_week, true AS seen
    FROM listen_events WHERE page = 'NextSong')
SELECT cohort_week, activity_week, ((activity_week - cohort_week) // 7)::INT AS weeks_since,
       count(*) AS cohort_size, count(seen) AS active, count(seen) / count(*) AS retention
FROM cohorts JOIN weeks ON activity_week >= cohort_week
LEFT JOIN played USING (userid, activity_week)
GROUP BY cohort_week, activity_week"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of plays started and the peak concurrency for each hour of the month."""
    return capacity.peak_concurrency(read_staged_events(spark, data_dir), MONTH)


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH {PLAYS_CTE},
timed AS (SELECT ts, length FROM plays WHERE ts IS NOT NULL AND length > 0),
changes AS (
    SELECT ts, 1 AS change FROM timed
    UNION ALL SELECT ts + length::BIGINT * 1000, -1 FROM timed
    UNION ALL SELECT epoch_ms(TIMESTAMP '2018-11-01') + n * 3600000, 0 FROM range(720) t(n)),
levels AS (
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, change,
           sum(change) OVER (ORDER BY ts) AS running
    FROM changes)
SELECT hour_start, count(*) FILTER (change = 1) AS started_plays, max(running)::BIGINT AS peak_plays
FROM levels WHERE hour_start >= '2018-11-01' AND hour_start < '2018-12-01' GROUP BY hour_start"""
