"""Queries that build the star schema tables and rankings from staged rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal
from playmart.operators.frames import create_empty_df, union_all
from playmart.operators.ranking import top_groups
from playmart.plans.settings import SONGS_PREFIX
from playmart.plans.rankings import RankingPublisher
from playmart.queries.sql_parts import (
    RAW_SONGS_CTES,
    STAR_CTES,
    TITLE_ORDER,
    build_facts_sql,
    recording_join_condition,
    build_songs_sql,
)
from playmart.queries.workspace import (
    MONTH,
    Workspace,
    noting_refusal,
    read_staged_catalog,
    read_staged_events,
)
from playmart.session import run_concurrently
from playmart.sources.datasets import LINE_ITEMS, PARTS, PRIOR_PLAYS, SONG_LINES
from playmart.sources.json_lines import parse_lines_strict
from playmart.sources.store import ObjectStore
from playmart.star import dimensions, facts, popularity
from playmart.warehouse.schema import SONG_POPULARITY, STAGING_SONGS

SONGS_WITH_EXACT_DURATION = STAGING_SONGS.with_columns(duration="decimal(38,20)")


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table: one row per distinct play and catalog match."""
    return facts.songplays(
        read_staged_events(spark, data_dir), read_staged_catalog(spark, data_dir)
    )


FACT_SONGPLAYS_SQL = f"WITH {STAR_CTES} SELECT * FROM songplays"


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension."""
    return dimensions.build_users_dimension(read_staged_events(spark, data_dir))


DIM_USERS_SQL = f"WITH {STAR_CTES} SELECT * FROM users"


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension."""
    return dimensions.songs(read_staged_catalog(spark, data_dir))


DIM_SONGS_SQL = f"WITH {STAR_CTES} SELECT * FROM songs"


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension."""
    return dimensions.build_artists_dimension(read_staged_catalog(spark, data_dir))


DIM_ARTISTS_SQL = f"WITH {STAR_CTES} SELECT * FROM artists"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar attributes for every fact row."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return dimensions.time(facts.start_times(events, catalog))


DIM_TIME_SQL = f"WITH {STAR_CTES} SELECT * FROM time"


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``songpopularity``: the top ten titles by total listening time."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    ranking = popularity.song_popularity(events, catalog)
    return Workspace(spark, data_dir).warehouse.publish(SONG_POPULARITY.name, ranking)


SONG_POPULARITY_SQL = f"""
WITH {STAR_CTES},
totals AS (
    SELECT title, sum(duration)::DECIMAL(38,0) AS total_duration
    FROM songplays JOIN songs USING (songid) GROUP BY title)
SELECT row_number() OVER (ORDER BY {TITLE_ORDER})::INT AS place, *
FROM totals QUALIFY place <= 10"""


def export_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the overall ranking as one sorted file and return each exported file's ``content``."""
    workspace = Workspace(spark, data_dir)
    RankingPublisher(workspace.steps).export(
        MONTH.last, song_popularity(spark, data_dir).collect()
    )
    exported = ObjectStore(spark, workspace.settings.exports).lines(
        "", whole_files=True
    )
    return exported.selectExpr("file_key AS target", "line AS content")


EXPORT_SINGLE_FILE_SQL = f"""
SELECT 'songpopularity_2018-11-30' AS target,
       string_agg(concat(title, '|', total_duration, chr(10)), '' ORDER BY place) AS content
FROM ({SONG_POPULARITY_SQL}) HAVING count(*) > 0"""


def ranking_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles whose ranking totals are inflated by duplicate catalog rows."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return popularity.ranking_inflation(events, catalog)


RANKING_INFLATION_SQL = f"""
WITH {STAR_CTES},
seconds AS (
    SELECT title, duration AS ranked, 0 AS played FROM songplays JOIN songs USING (songid)
    UNION ALL
    SELECT song, 0, length
    FROM plays p SEMI JOIN song_catalog c ON {recording_join_condition()} AND song_id IS NOT NULL)
SELECT title, coalesce(sum(ranked), 0) AS ranked_seconds, sum(played) AS played_seconds,
       ranked_seconds - played_seconds AS excess_seconds
FROM seconds GROUP BY title HAVING excess_seconds != 0"""


def daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles for each load date (non-cumulative)."""
    events = read_staged_events(spark, data_dir)
    catalog = read_staged_catalog(spark, data_dir)
    return popularity.song_popularity(events, catalog, per=["ds"])


DAILY_TOP_SONGS_SQL = f"""
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
totals AS (
    SELECT ds, title, sum(duration)::DECIMAL(38,0) AS total_duration
    FROM ({build_facts_sql("plays", "song_catalog", ", p.ds")})
    JOIN ({build_songs_sql("song_catalog")}) USING (songid) GROUP BY ds, title)
SELECT ds, row_number() OVER (PARTITION BY ds ORDER BY {TITLE_ORDER})::INT AS place,
       title, total_duration
FROM totals QUALIFY place <= 10"""


def top_groups_any_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups in two other star schemas: artists by exact song duration, brands by revenue."""
    workspace = Workspace(spark, data_dir)
    publishers = {"artists": _publish_top_artists, "brands": _publish_top_brands}
    rankings = run_concurrently(
        spark, [partial(publish, workspace) for publish in publishers.values()]
    )
    return union_all(
        ranking.toDF("place", "group_value", "total").selectExpr(
            f"{literal(name)} AS ranking",
            "place",
            "group_value",
            "cast(total AS double) AS total",
        )
        for name, ranking in zip(publishers, rankings)
    )


TOP_GROUPS_ANY_STAR_SQL = f"""
WITH {RAW_SONGS_CTES},
exact_songs AS (
    SELECT DISTINCT song_id, artist_id, exact AS duration
    FROM song_rows JOIN song_cells USING (file_key, line_no)
    WHERE column_name = 'duration' AND starts_with(file_key, 'song_data')
      AND EXISTS (FROM staged_songs)),
pairs AS (
    SELECT 'artists' AS ranking, artist_id AS group_value, duration::DECIMAL(30,2) AS measure
    FROM prior_plays JOIN exact_songs ON songid = song_id
    UNION ALL
    SELECT 'brands', p_brand, TRY_CAST(l_extendedprice AS DECIMAL(30,2))
    FROM lineitem JOIN part ON l_partkey = p_partkey),
totals AS (SELECT ranking, group_value, sum(measure)::DOUBLE AS total FROM pairs GROUP BY ALL)
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking
           ORDER BY total DESC NULLS FIRST, group_value NULLS LAST)::INT AS place,
       group_value, total
FROM totals QUALIFY place <= 10"""


def _publish_top_artists(work: Workspace) -> DataFrame:
    catalog = create_empty_df(work.spark, SONGS_WITH_EXACT_DURATION.types)
    with noting_refusal():
        lines = work.archived(SONG_LINES, SONGS_PREFIX)
        catalog = parse_lines_strict(
            lines, SONGS_WITH_EXACT_DURATION, None, work.scratch
        )
    songs = catalog.selectExpr("song_id AS songid", "artist_id", "duration").distinct()
    ranking = top_groups(
        work.read(PRIOR_PLAYS), songs, "songid", "artist_id", "duration"
    )
    return work.warehouse.publish("top_artists", ranking)


def _publish_top_brands(work: Workspace) -> DataFrame:
    sales = work.read(LINE_ITEMS).withColumnRenamed("l_partkey", "p_partkey")
    ranking = top_groups(
        sales, work.read(PARTS), "p_partkey", "p_brand", "l_extendedprice"
    )
    return work.warehouse.publish("top_brands", ranking)
