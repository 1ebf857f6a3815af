"""Listener segmentation by time-of-day listening patterns."""

from pyspark.sql import DataFrame

from playmart.functions.times import utc_hour
from playmart.operators.frames import aggregate_by
from playmart.operators.kmeans import assign_clusters
from playmart.star.events import deduplicate_events, filter_play_events
from playmart.warehouse.scratch import materialize

# Six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_listeners(events: DataFrame) -> DataFrame:
    """Return each listener's share of plays per day part and a k-means ``segment`` from 0 to 3.

    Centroid n is initialized one-hot on day part n, so segment n usually represents that day part.
    """
    plays = deduplicate_events(
        filter_play_events(events, "userid", "ts"), "userid", "ts"
    )
    share_exprs = {
        part: f"count_if({utc_hour('ts')} div 6 = {index}) / count(*)"
        for index, part in enumerate(DAY_PARTS)
    }
    profiles = materialize(aggregate_by(plays, ["userid"], **share_exprs))
    initial_centroids = [
        [float(part == segment) for part in DAY_PARTS] for segment in DAY_PARTS
    ]
    clustered = assign_clusters(profiles, DAY_PARTS, initial_centroids)
    return clustered.withColumnRenamed("cluster", "segment")
