"""Builders for the users, songs, artists and time dimensions.

Deduplication is by full row, not by key, so a user whose subscription level changed has two rows.
For one row per key, see ``playmart.star.merges`` and ``deduplicate_artists``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.functions.times import calendar_parts
from playmart.operators.copies import deduplicate_by_fingerprint
from playmart.operators.frames import aggregate_by
from playmart.star.events import filter_not_null, filter_play_events
from playmart.warehouse.schema import ARTISTS, SONGS, TIME, USERS
from playmart.warehouse.table import Table

USER_COLUMNS = (
    "userid",
    "firstname AS first_name",
    "lastname AS last_name",
    "gender",
    "level",
)
SONG_COLUMNS = (
    "song_id AS songid",
    "title",
    "artist_id AS artistid",
    "year",
    "duration",
)
ARTIST_COLUMNS = (
    "artist_id AS artistid",
    "artist_name AS name",
    "artist_location AS location",
    "artist_latitude AS lattitude",
    "artist_longitude AS longitude",
)


def build_users_dimension(events: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct user rows in play events, per combination of ``group_columns``."""
    return (
        filter_play_events(events).selectExpr(*USER_COLUMNS, *group_columns).distinct()
    )


def songs(catalog: DataFrame) -> DataFrame:
    """Return the distinct song rows in the catalog."""
    return catalog.selectExpr(*SONG_COLUMNS).distinct()


def build_artists_dimension(catalog: DataFrame) -> DataFrame:
    """Return the distinct artist rows in the catalog."""
    return catalog.selectExpr(*ARTIST_COLUMNS).distinct()


def time(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the calendar parts and ``extra_columns`` of each fact row, without deduplicating."""
    parts = [f"{expr} AS {name}" for name, expr in calendar_parts("start_time").items()]
    return facts.selectExpr("start_time", *parts, *extra_columns)


def build_all_dimensions(
    events: DataFrame, catalog: DataFrame, facts: DataFrame
) -> list[tuple[Table, DataFrame]]:
    """Return each dimension table paired with the source rows for its load."""
    return [
        (USERS, build_users_dimension(events)),
        (SONGS, songs(catalog)),
        (ARTISTS, build_artists_dimension(catalog)),
        (TIME, time(facts)),
    ]


def deduplicate_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, so that joins to artists don't fan out plays.

    Picks the most frequent name, and the most frequent location with its coordinates, across
    distinct catalog rows. Blanks are ignored and ties resolve to the smallest value. ``songs``
    and ``variants`` count the artist's distinct song ids and attribute combinations.
    """
    artist_rows = filter_not_null(catalog, "artist_id").selectExpr("*", *ARTIST_COLUMNS)
    deduplicated = deduplicate_by_fingerprint(
        artist_rows, catalog.columns, list(ARTISTS.columns)
    )
    variants = aggregate_by(deduplicated, ARTISTS.columns, votes="count(*)")

    # Grouping sets count names, locations and variants in a single shuffle.
    location_columns = ["location", "lattitude", "longitude"]
    frequencies = variants.groupingSets(
        [["artistid", "name"], ["artistid", *location_columns], ["artistid"]],
        *ARTISTS.columns,
    ).agg(F.sum("votes").alias("votes"), count("*").alias("variants"))
    location_order = (
        "location, lattitude IS NULL, lattitude, longitude IS NULL, longitude"
    )
    most_frequent = aggregate_by(
        frequencies,
        ["artistid"],
        named="min(struct(-votes, name)) FILTER (WHERE name != '')",
        placed=f"min(struct(-votes, {location_order})) FILTER (WHERE location != '')",
        variants="max(variants)",
    )
    song_counts = aggregate_by(
        artist_rows, ["artistid"], songs="count(DISTINCT song_id)"
    )
    return most_frequent.join(song_counts, "artistid").selectExpr(
        "artistid",
        "named.name",
        *(f"placed.{name}" for name in location_columns),
        "songs",
        "variants",
    )
