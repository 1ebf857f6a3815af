"""Track recommendations from a mixture model over scenes (artist clusters).

The model clusters artists into scenes, then estimates each listener's affinity for each scene and
each track's popularity within its scene. A track's score for a listener is affinity times
popularity: the probability that it is the listener's next new track.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playmart.analytics.artists import assign_artist_scenes
from playmart.operators.copies import explode_numbered_copies
from playmart.operators.frames import aggregate_by
from playmart.operators.ids import add_global_row_number
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import spread_join
from playmart.star.events import TRACK_KEY, filter_play_events
from playmart.warehouse.scratch import Scratch

# Pseudocount added to each scene's listen total, so tracks in tiny scenes aren't overrated.
SCENE_PRIOR = 20


def recommend_tracks(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` unplayed tracks per listener in ``events``, or all if fewer remain.

    Listeners are never scored against the whole catalog. Tracks are ranked by scene and
    popularity, so if a listener has played n tracks of a scene, its best unplayed tracks are
    among its first n + ``top_k``. The cost scales with the play history, and the result is exact.
    """
    scratch = Scratch(events.sparkSession)
    user_tracks = scratch.keep(
        filter_play_events(events, "userid", *TRACK_KEY)
        .select("userid", *TRACK_KEY)
        .distinct()
    )
    tracks = _rank_tracks(user_tracks, scratch)
    history = spread_join(user_tracks, tracks, TRACK_KEY, spread_by=["userid"])
    history = scratch.keep(history.select("userid", "scene_id", "position"))

    candidates = explode_numbered_copies(
        _build_candidate_ranges(history, tracks, top_k), "tracks", spread=True
    )
    positions = aggregate_by(
        candidates, ["userid", "first + copy_no AS position"], taste="max(taste)"
    )
    unplayed = positions.join(history, ["userid", "position"], "left_anti")
    scored = spread_join(
        unplayed, tracks, ["position"], spread_by=["userid"], probe=history
    )
    scored = scored.selectExpr(
        "userid", *TRACK_KEY, "taste * listeners AS score", "listeners"
    )
    order_by = "score DESC, listeners DESC, artist, song"
    return top_n_per_group(scored, order_by, per=["userid"], size=top_k).drop(
        "listeners"
    )


def _rank_tracks(user_tracks: DataFrame, scratch: Scratch) -> DataFrame:
    scenes = assign_artist_scenes(user_tracks, scratch).select("artist", "scene_id")
    tracks = aggregate_by(user_tracks, TRACK_KEY, listeners="count(*)")
    tracks = spread_join(
        tracks, scenes, ["artist"], spread_by=["song"], probe=user_tracks
    )
    return add_global_row_number(
        tracks, ["scene_id", desc("listeners"), *TRACK_KEY], scratch
    )


def _build_candidate_ranges(
    history: DataFrame, tracks: DataFrame, top_k: int
) -> DataFrame:
    """Return position ranges per listener: start ``first``, length ``tracks``, weight ``taste``."""
    scene_stats = aggregate_by(
        tracks,
        ["scene_id"],
        first="min(position)",
        held="count(*)",
        listens="sum(listeners)",
    )
    user_scenes = aggregate_by(history, ["userid", "scene_id"], heard="count(*)")
    user_scenes = spread_join(
        user_scenes, scene_stats, ["scene_id"], spread_by=["userid"], probe=history
    )
    affinity = "heard / sum(heard) OVER (PARTITION BY userid)"
    scene_ranges = user_scenes.selectExpr(
        "userid",
        "first",
        f"least(held, heard + {top_k}) AS tracks",
        f"{affinity} / (listens + {SCENE_PRIOR}) AS taste",
    )
    # Fall back to other scenes when a listener's own scenes have too few unplayed tracks.
    user_totals = aggregate_by(
        user_scenes, ["userid"], heard="sum(heard)", remaining="sum(held - heard)"
    )
    fallback_ranges = user_totals.filter(f"remaining < {top_k}").selectExpr(
        "userid", "0L AS first", f"heard + {top_k} AS tracks", "0D AS taste"
    )
    return scene_ranges.union(fallback_ranges)
