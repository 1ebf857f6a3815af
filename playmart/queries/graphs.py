"""Graph queries over tracks, artists and listeners."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import artists, tracks
from playmart.queries.workspace import read_staged_catalog, read_staged_events


def tracks_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's top five co-occurring tracks by Jaccard similarity of their sessions."""
    return tracks.find_cooccurring_tracks(read_staged_events(spark, data_dir))


TRACKS_PLAYED_TOGETHER_SQL = """
WITH held AS (
    SELECT DISTINCT sessionid, artist, song FROM listen_events
    WHERE page = 'NextSong' AND sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY artist, song) AS sessions FROM held),
pairs AS (
    SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song,
           count(*) AS shared_sessions,
           count(*) / (max(a.sessions + b.sessions) - count(*)) AS similarity
    FROM sized a JOIN sized b USING (sessionid)
    WHERE a.artist != b.artist OR a.song != b.song GROUP BY ALL HAVING count(*) >= 2)
SELECT artist, song,
       row_number() OVER (
           PARTITION BY artist, song
           ORDER BY similarity DESC, other_artist, other_song)::INT AS place,
       other_artist, other_song, shared_sessions, similarity
FROM pairs QUALIFY place <= 5"""


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates as connected components of artist IDs linked by shared names."""
    return artists.cluster_artist_ids(read_staged_catalog(spark, data_dir))


ARTIST_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL),
reach(artistid, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT artistid, b.artist_id
    FROM reach JOIN names a ON a.artist_id = reached JOIN names b ON b.name = a.name)
SELECT artistid, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY artistid"""


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank from track-to-track transitions within sessions."""
    return tracks.compute_track_pagerank(read_staged_events(spark, data_dir))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities by shared listeners, as a proxy for genres the catalog lacks."""
    return artists.detect_artist_scenes(read_staged_events(spark, data_dir))
