"""Keys, filters and deduplication for events, plays and tracks."""

from pyspark.sql import DataFrame

from playmart.functions.times import millis_to_timestamp
from playmart.operators.copies import deduplicate_by_fingerprint
from playmart.warehouse.schema import STAGING_EVENTS

# Deduplication key: rows that match on these columns are one event, regardless of source file.
EVENT_COLUMNS = tuple(STAGING_EVENTS.columns)

# Users identify a track by artist and title. The catalog join key also includes the length.
TRACK_KEY = ("artist", "song")
RECORDING_KEY = ("artist", "song", "length")

IS_PLAY = "page = 'NextSong'"

# Matches plays that would put a null in a required column of the fact table.
IS_INCOMPLETE = (
    f"(userid IS NULL OR sessionid IS NULL OR {millis_to_timestamp('ts')} IS NULL)"
)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows where all of ``columns`` are non-null."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")


def filter_play_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events with non-null ``required_columns``, including duplicates."""
    return filter_not_null(events.filter(IS_PLAY), *required_columns)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events and select ``columns``. Including ``ds`` deduplicates per load date."""
    return deduplicate_by_fingerprint(events, EVENT_COLUMNS, columns)
