"""The star schema denormalized into one wide table that analysts can query without joins."""

from pyspark.sql import DataFrame

from playmart.functions.times import weekday_from_sunday
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import spread_join
from playmart.star.merges import deduplicate_songs


def denormalize_plays(
    facts: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return exactly one row per fact, enriched with user, song, artist and time attributes.

    Each dimension is first deduplicated by key to prevent join fan-out.
    """
    named_artists = catalog.filter("artist_id IS NOT NULL AND artist_name != ''")
    lookups = {
        "userid": aggregate_by(users, ["userid"], gender="max(gender)"),
        "songid": deduplicate_songs(catalog).drop("artistid"),
        "artistid": aggregate_by(
            named_artists, ["artist_id AS artistid"], artist_name="min(artist_name)"
        ),
    }
    enriched = facts
    for join_key, lookup in lookups.items():
        enriched = spread_join(
            enriched, lookup, [join_key], "left", spread_by=["start_time"], probe=facts
        )
    return enriched.selectExpr(
        "songplay_id",
        "start_time",
        "userid",
        "level",
        "songid",
        "artistid",
        "hour(start_time) AS hour",
        f"{weekday_from_sunday('start_time')} AS weekday",
        "gender",
        "title",
        "year",
        "duration",
        "artist_name",
    )
