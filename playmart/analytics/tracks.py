"""Track co-occurrence and PageRank based on listening sessions."""

from pyspark.sql import DataFrame

from playmart.analytics.sessions import get_session_plays, track_transitions
from playmart.operators.cooccurrence import find_top_cooccurring_items
from playmart.operators.ids import hash_keys, add_global_row_number
from playmart.operators.pagerank import pagerank
from playmart.operators.skew import spread_join
from playmart.star.events import TRACK_KEY, filter_play_events
from playmart.warehouse.scratch import Scratch


def find_cooccurring_tracks(
    events: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the ``top_n`` most similar tracks for each track, ranked by relative session overlap."""
    output_scratch = Scratch(events.sparkSession)
    plays = filter_play_events(events, "sessionid", *TRACK_KEY).select(
        "sessionid", *TRACK_KEY
    )
    # Assign ids in name order, so breaking ties by lowest id also breaks them by name.
    tracks = add_global_row_number(
        plays.select(*TRACK_KEY).distinct(), list(TRACK_KEY), output_scratch
    )
    plays_with_ids = spread_join(
        plays.distinct(), tracks, TRACK_KEY, spread_by=["sessionid"], probe=plays
    )
    basket_items = plays_with_ids.selectExpr("sessionid AS basket", "position AS item")
    with Scratch(events.sparkSession) as temp_scratch:
        top_pairs = output_scratch.keep(
            find_top_cooccurring_items(basket_items, temp_scratch, top_n, min_shared)
        )

    other_tracks = tracks.selectExpr(
        "position AS other", "artist AS other_artist", "song AS other_song"
    )
    pairs_with_names = spread_join(
        top_pairs, other_tracks, ["other"], spread_by=["item"]
    )
    return pairs_with_names.join(
        tracks.withColumnRenamed("position", "item"), "item"
    ).selectExpr(
        *TRACK_KEY,
        "place",
        "other_artist",
        "other_song",
        "shared AS shared_sessions",
        "similarity"
    )


def compute_track_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each track's PageRank ``score`` on the graph of within-session track transitions."""
    plays = get_session_plays(events)
    tracks = hash_keys(plays.select(*TRACK_KEY), Scratch(events.sparkSession))
    scores = pagerank(
        tracks.rows.select("id"), track_transitions(plays, tracks.id_of), damping
    )
    return tracks.rows.join(scores, "id").select(*TRACK_KEY, "score")
