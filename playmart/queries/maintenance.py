"""Star schema maintenance: upserts, history tracking, data repairs and catalog matching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics.listeners import level_history
from playmart.queries.sql_parts import (
    HAS_MISSING_REQUIRED,
    PLAYS_CTE,
    RAW_SONGS_CTES,
    build_facts_sql,
    recording_join_condition,
)
from playmart.queries.workspace import (
    Workspace,
    read_staged_catalog,
    read_staged_events,
)
from playmart.session import run_concurrently
from playmart.sources.datasets import PRIOR_PLAYS, PRIOR_USERS
from playmart.star import matching, merges, repairs
from playmart.star.dimensions import deduplicate_artists
from playmart.star.events import IS_INCOMPLETE
from playmart.star.facts import songplays_on_first_date
from playmart.star.flat import denormalize_plays
from playmart.streaming.replay import split_by_date
from playmart.warehouse.keyed import KeyedTable
from playmart.warehouse.schema import SONGPLAYS


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the month's users into prior rows in two batches and return each user's latest row."""
    workspace = Workspace(spark, data_dir)
    merges.seed_current_users(workspace.warehouse, workspace.read(PRIOR_USERS))
    for batch in split_by_date(read_staged_events(spark, data_dir), parts=2):
        merges.upsert_users(workspace.warehouse, batch)
    return KeyedTable(workspace.warehouse, merges.CURRENT_USERS).read()


USERS_UPSERT_SQL = """
SELECT * FROM (
    SELECT *, NULL::BIGINT AS last_ts FROM prior_users
    UNION ALL
    SELECT userid, firstname, lastname, gender, level, ts
    FROM listen_events WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY last_ts DESC, level DESC, last_name DESC, first_name DESC, gender DESC) = 1"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``user_level_history``, an SCD Type 2 table of each listener's subscription level."""
    history = level_history(read_staged_events(spark, data_dir))
    return Workspace(spark, data_dir).warehouse.publish("user_level_history", history)


USER_LEVEL_HISTORY_SQL = """
WITH moments AS (
    SELECT userid, ts, max(level) AS level FROM listen_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY userid, ts),
changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts))
SELECT userid, (row_number() OVER listener)::INT AS version, level,
       ts AS valid_from_ts, lead(ts) OVER listener AS valid_to_ts
FROM changes WINDOW listener AS (PARTITION BY userid ORDER BY ts)"""


def songs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new catalog into the songs dimension and return each song with its merge action."""
    workspace = Workspace(spark, data_dir)
    seed_songs = partial(
        merges.merge_songs, workspace.warehouse, read_staged_catalog(spark, data_dir)
    )
    _, new_catalog = run_concurrently(
        spark, [seed_songs, workspace.stage_delivered_songs]
    )
    return merges.merge_songs(workspace.warehouse, new_catalog)


_ONE_ROW_PER_SONG = """
    SELECT song_id AS songid, struct_pack(title, artistid := artist_id, year, duration) AS song
    FROM {catalog} WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC) = 1"""

SONGS_MERGE_SQL = f"""
WITH {RAW_SONGS_CTES},
stored AS ({_ONE_ROW_PER_SONG.format(catalog="song_catalog")}),
delivered AS ({_ONE_ROW_PER_SONG.format(catalog="staged_songs")})
SELECT songid, unnest(coalesce(d.song, s.song)),
       CASE WHEN s.songid IS NULL THEN 'inserted' WHEN d.songid IS NULL THEN 'kept'
            WHEN d.song IS DISTINCT FROM s.song THEN 'updated' ELSE 'unchanged' END AS action
FROM stored s FULL JOIN delivered d USING (songid)"""


def artists_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the artist dimension, keeping each artist's most frequent name and location."""
    return deduplicate_artists(read_staged_catalog(spark, data_dir))


ARTISTS_ONE_ROW_SQL = """
WITH listed AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id IS NOT NULL),
names AS (
    SELECT artist_id, artist_name AS name FROM listed WHERE artist_name != '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1),
places AS (
    SELECT artist_id, artist_location, artist_latitude, artist_longitude
    FROM listed WHERE artist_location != '' GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY count(*) DESC, artist_location, artist_latitude, artist_longitude) = 1),
counts AS (
    SELECT artist_id, count(DISTINCT song_id) AS songs,
           count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
               AS variants
    FROM listed GROUP BY artist_id)
SELECT artist_id AS artistid, name, artist_location AS location, artist_latitude AS lattitude,
       artist_longitude AS longitude, songs, variants
FROM counts LEFT JOIN names USING (artist_id) LEFT JOIN places USING (artist_id)"""


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts for all complete plays after rematching against the late-arriving catalog."""
    workspace = Workspace(spark, data_dir)
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    facts = songplays_on_first_date(events.filter(f"NOT {IS_INCOMPLETE}"), catalog)
    write_facts = partial(workspace.warehouse.replace, SONGPLAYS, facts)
    _, new_catalog = run_concurrently(
        spark, [write_facts, workspace.stage_delivered_songs]
    )
    repairs.rematch_unmatched_plays(workspace.warehouse, new_catalog)
    stored_facts = workspace.warehouse.read(SONGPLAYS.revealed)
    return stored_facts.selectExpr(
        *SONGPLAYS.data_columns, "_rematched IS TRUE AS rematched"
    )


REMATCH_LATE_CATALOG_SQL = f"""
WITH {RAW_SONGS_CTES}, {PLAYS_CTE},
found AS (SELECT * FROM plays p SEMI JOIN song_catalog c ON {recording_join_condition()}),
missed AS (SELECT * FROM plays p ANTI JOIN song_catalog c ON {recording_join_condition()})
SELECT * FROM (
    {build_facts_sql("found", "song_catalog", ", false AS rematched")}
    UNION ALL
    {build_facts_sql("missed", "staged_songs", ", c.title IS NOT NULL")})
WHERE NOT {HAS_MISSING_REQUIRED}"""


def repair_doubled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates from retried appends and return the facts with each date's load count."""
    workspace = Workspace(spark, data_dir)
    workspace.prepare(tables=[(SONGPLAYS, PRIOR_PLAYS)])
    duplicate_loads = repairs.remove_duplicate_loads(workspace.warehouse)
    times_loaded_expr = f"{repairs.load_count_expr(duplicate_loads)} AS times_loaded"
    return workspace.warehouse.read(SONGPLAYS).selectExpr("*", times_loaded_expr)


REPAIR_DOUBLED_LOADS_SQL = """
WITH counted AS (SELECT *, count(*) AS copies FROM prior_plays GROUP BY ALL),
loads AS (
    SELECT ds, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS times_loaded
    FROM counted GROUP BY ds)
SELECT * EXCLUDE (copies, copy_no)
FROM (SELECT *, unnest(range(copies // times_loaded)) AS copy_no
      FROM counted JOIN loads USING (ds))"""


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that have no catalog match, with the likely reason for each."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return matching.unmatched_tracks(events, catalog)


_LIKE_ARTIST = "lower(trim(c.artist_name, ' ')) = lower(trim(m.artist, ' '))"

UNMATCHED_TRACKS_SQL = f"""
WITH {PLAYS_CTE},
missed AS (
    SELECT artist, song, length, count(*) AS plays
    FROM plays p ANTI JOIN song_catalog c ON {recording_join_condition()} GROUP BY ALL)
SELECT *, CASE
    WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
    WHEN EXISTS (FROM song_catalog c WHERE c.artist_name = m.artist AND c.title = m.song)
    THEN 'length'
    WHEN EXISTS (FROM song_catalog c
                 WHERE {_LIKE_ARTIST} AND lower(trim(c.title, ' ')) = lower(trim(m.song, ' ')))
    THEN 'spelling'
    WHEN EXISTS (FROM song_catalog c WHERE {_LIKE_ARTIST}) THEN 'unknown_song'
    ELSE 'unknown_artist' END AS reason
FROM missed m"""


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy catalog match, if any, for each played track with no exact match."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return matching.find_fuzzy_matches(events, catalog)


def star_flat_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``flat_plays``, a denormalized table with one row per stored play."""
    workspace = Workspace(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    flat_plays = denormalize_plays(
        workspace.read(PRIOR_PLAYS), workspace.read(PRIOR_USERS), catalog
    )
    return workspace.warehouse.publish("flat_plays", flat_plays)


STAR_FLAT_PLAYS_SQL = f"""
WITH songs AS ({_ONE_ROW_PER_SONG.format(catalog="song_catalog")})
SELECT songplay_id, start_time, userid, level, songid, artistid, hour(start_time)::INT AS hour,
       dayofweek(start_time)::INT AS weekday,
       (SELECT max(gender) FROM prior_users u WHERE u.userid = p.userid) AS gender,
       song.title, song.year, song.duration,
       (SELECT min(artist_name) FROM song_catalog
        WHERE artist_id = p.artistid AND artist_name != '') AS artist_name
FROM prior_plays p LEFT JOIN songs USING (songid)"""
