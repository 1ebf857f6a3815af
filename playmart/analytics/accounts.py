"""Detection of accounts with suspiciously similar listening behaviour."""

from pyspark.sql import DataFrame

from playmart.operators.ids import hash_keys
from playmart.operators.similar_sets import find_similar_sets
from playmart.star.events import TRACK_KEY, filter_play_events
from playmart.warehouse.scratch import Scratch


def find_similar_accounts(
    events: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Find pairs of listeners with similar track sets, a sign of coordinated chart manipulation.

    ``shared_tracks`` and ``similarity`` are exact for every returned pair. The false negative rate
    is about 1% for pairs at the threshold, and lower above it.
    """
    scratch = Scratch(events.sparkSession)
    plays = filter_play_events(events, "userid", *TRACK_KEY)
    tracks = hash_keys(plays.select(*TRACK_KEY), scratch)
    user_tracks = plays.selectExpr("userid AS owner", f"{tracks.id_of} AS item")
    return find_similar_sets(user_tracks, scratch, threshold, min_tracks).toDF(
        "userid_a", "userid_b", "shared_tracks", "similarity"
    )
