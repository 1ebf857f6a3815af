"""Queries based on sketches and other bounded-size summaries."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import estimates
from playmart.analytics.accounts import find_similar_accounts
from playmart.queries.workspace import Workspace, read_staged_events


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall distinct listeners per artist from stored daily sketches only."""
    sketches = estimates.daily_listener_sketches(read_staged_events(spark, data_dir))
    stored_sketches = Workspace(spark, data_dir).warehouse.publish(
        "artist_listener_sketches", sketches
    )
    return estimates.estimate_artist_listeners(stored_sketches)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration, per day and overall."""
    return estimates.estimate_session_duration_percentiles(
        read_staged_events(spark, data_dir)
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks (more than 0.1% of all plays) using bounded memory."""
    return estimates.find_heavy_hitter_tracks(read_staged_events(spark, data_dir))


APPROX_HEAVY_TRACKS_SQL = """
SELECT artist, song, count(*) AS plays, sum(count(*)) OVER ()::BIGINT AS total_plays
FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song QUALIFY plays * 1000 > total_plays"""


def approx_lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose sets of played tracks have a Jaccard similarity of at least 0.5."""
    return find_similar_accounts(read_staged_events(spark, data_dir))
