"""Diagnostics and fuzzy matching for plays with no exact catalog match."""

from pyspark.sql import DataFrame

from playmart.functions.text import normalize_name
from playmart.functions.times import floor_div
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import spread_join
from playmart.star.events import (
    RECORDING_KEY,
    deduplicate_events,
    filter_not_null,
    filter_play_events,
)
from playmart.star.facts import build_recording_lookup
from playmart.warehouse.scratch import materialize


def unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played recordings missing from the catalog, with ``plays`` and the likely ``reason``.

    The reason is the first that applies: ``incomplete`` (null join key), ``length`` (only the
    duration differs), ``spelling`` (case or spaces differ), ``unknown_song`` or ``unknown_artist``.
    """
    clean_artist = f"{normalize_name('artist')} AS clean_artist"
    clean_song = f"{normalize_name('song')} AS clean_song"
    plays = filter_play_events(events)
    play_counts = aggregate_by(
        deduplicate_events(plays, *RECORDING_KEY), RECORDING_KEY, plays="count(*)"
    )
    unmatched = play_counts.join(
        build_recording_lookup(catalog), list(RECORDING_KEY), "left_anti"
    )
    catalog_tracks = catalog.selectExpr("artist_name AS artist", "title AS song")

    def build_lookup(flag: str, *columns: str) -> DataFrame:
        return (
            catalog_tracks.selectExpr(*columns)
            .distinct()
            .selectExpr("*", f"true AS {flag}")
        )

    flagged = (
        unmatched.selectExpr("*", clean_artist, clean_song)
        .join(build_lookup("same_text", "artist", "song"), ["artist", "song"], "left")
        .join(
            build_lookup("like_text", clean_artist, clean_song),
            ["clean_artist", "clean_song"],
            "left",
        )
    )
    flagged = spread_join(
        flagged,
        build_lookup("like_artist", clean_artist),
        ["clean_artist"],
        "left",
        spread_by=["song", "length"],
        probe=plays.selectExpr(clean_artist),
    )
    reason_expr = """
        CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
             WHEN same_text THEN 'length'
             WHEN like_text THEN 'spelling'
             WHEN like_artist THEN 'unknown_song'
             ELSE 'unknown_artist' END AS reason"""
    return flagged.selectExpr(*RECORDING_KEY, "plays", reason_expr)


def find_fuzzy_matches(
    events: DataFrame,
    catalog: DataFrame,
    max_edits: int = 2,
    tolerance_seconds: int = 2,
) -> DataFrame:
    """Return the closest catalog song for each played recording with no exact match.

    A candidate has the same artist ignoring case and spaces, a duration within
    ``tolerance_seconds`` and a title within edit distance ``max_edits``. Candidates are ranked by
    lowest ``edits``, then lowest ``seconds_off``. Artist, duration bucket and title segment are
    all join keys, which avoids skew from artists with many songs.
    """
    bucket_width = 2 * tolerance_seconds + 1

    def bucket_expr(seconds: str) -> str:
        return floor_div(f"cast({seconds} AS bigint)", bucket_width)

    recordings = (
        filter_play_events(events, *RECORDING_KEY).select(*RECORDING_KEY).distinct()
    )
    unmatched = materialize(
        recordings.join(
            build_recording_lookup(catalog), list(RECORDING_KEY), "left_anti"
        )
    )
    clean_artist = f"{normalize_name('artist')} AS clean_artist"
    unmatched = unmatched.selectExpr(
        "*",
        clean_artist,
        f"{normalize_name('song')} AS clean_song",
        f"{bucket_expr('length')} AS band",
    )
    # Among songs with identical match attributes, only the lowest id can be selected.
    catalog_tracks = aggregate_by(
        filter_not_null(catalog, "song_id", "artist_name", "title", "duration"),
        [
            f"{normalize_name('artist_name')} AS clean_artist",
            f"{normalize_name('title')} AS title",
            "duration",
        ],
        song_id="min(song_id)",
    )
    bucket_range = f"{bucket_expr(f'duration - {tolerance_seconds}')}, {bucket_expr(f'duration + {tolerance_seconds}')}"
    candidates = catalog_tracks.selectExpr(
        "*", f"explode(sequence({bucket_range})) AS band"
    )
    pairs = edit_distance_join(
        unmatched,
        candidates,
        ["clean_artist", "band"],
        "clean_song",
        "title",
        max_edits,
    ).filter(f"abs(length - duration) <= {tolerance_seconds}")
    sort_keys = (
        "edits, cast(abs(length - duration) AS int) AS seconds_off, song_id AS songid"
    )
    best_matches = aggregate_by(pairs, RECORDING_KEY, best=f"min(struct({sort_keys}))")
    return best_matches.selectExpr(
        *RECORDING_KEY, "best.songid", "best.edits", "best.seconds_off"
    )
