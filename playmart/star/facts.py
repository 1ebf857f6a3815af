"""The songplays fact table: deduplicated plays joined to the catalog, with a hash key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playmart.functions.times import millis_to_timestamp
from playmart.operators.copies import FINGERPRINT, repeat_rows, with_fingerprint
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import deduplicate_and_join
from playmart.star.events import (
    EVENT_COLUMNS,
    RECORDING_KEY,
    filter_not_null,
    filter_play_events,
)

START_TIME = millis_to_timestamp("ts")

# Hash of the session id and start time, to the second. Null if either is null, and not unique.
SONGPLAY_ID = f"md5(concat(cast(sessionid AS string), cast({START_TIME} AS string)))"

PLAY_COLUMNS = ("userid", "level", "sessionid", "location", "useragent")
CATALOG_IDS = ("song_id AS songid", "artist_id AS artistid")
FACT_COLUMNS = (
    f"{SONGPLAY_ID} AS songplay_id",
    f"{START_TIME} AS start_time",
    "userid",
    "level",
    "songid",
    "artistid",
    "sessionid",
    "location",
    "useragent AS user_agent",
)
UNMATCHED_RECORDING_EXPR = (
    f"if(matched, NULL, struct({', '.join(RECORDING_KEY)})) AS _missed"
)


def build_recording_lookup(catalog: DataFrame, *attributes: str) -> DataFrame:
    """Group the catalog by recording key and ``attributes``, with the row count as ``copies``.

    Duplicate catalog rows still fan out plays, but are represented as a count during joins.
    """
    keys = ["artist_name AS artist", "title AS song", "duration AS length"]
    valid_catalog = filter_not_null(catalog, "artist_name", "title", "duration")
    return aggregate_by(valid_catalog, [*keys, *attributes], copies="count(*)")


def join_distinct_plays(
    plays: DataFrame,
    recordings: DataFrame,
    keep: Sequence[str],
    how: str = "left",
    merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> DataFrame:
    """Join deduplicated plays to ``recordings``, retaining the join key, ``ts`` and ``keep``."""
    return deduplicate_and_join(
        with_fingerprint(plays, [*RECORDING_KEY, "ts", *keep], EVENT_COLUMNS),
        recordings,
        RECORDING_KEY,
        how,
        merge=merge,
        spread_by=FINGERPRINT,
        probe=plays.select(*RECORDING_KEY, "ts"),
    ).drop(*FINGERPRINT)


def explode_matches(joined: DataFrame) -> DataFrame:
    """Explode a left join to ``build_recording_lookup`` into one row per matching catalog row.

    An unmatched play yields a single row.
    """
    with_counts = joined.selectExpr(
        "* EXCEPT (copies)",
        "copies IS NOT NULL AS matched",
        "coalesce(copies, 1) AS copies",
    )
    return repeat_rows(with_counts, "copies")


def match_plays_to_catalog(
    events: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the source rows for ``FACT_COLUMNS``, with ``matched`` and ``extra_columns``.

    Plays join the catalog on the recording key. Strings must match exactly; nulls never match.
    """
    recordings = build_recording_lookup(catalog, *CATALOG_IDS)
    joined = join_distinct_plays(
        filter_play_events(events), recordings, [*PLAY_COLUMNS, *extra_columns]
    )
    return explode_matches(joined)


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the nine fact columns for all plays, deduplicating events regardless of ``ds``."""
    return match_plays_to_catalog(events, catalog).selectExpr(*FACT_COLUMNS)


def songplays_per_date(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the facts that separate daily loads would produce, with ``ds`` and ``_missed``.

    An event delivered on two dates appears in both.
    """
    return match_plays_to_catalog(events, catalog, "ds").selectExpr(
        *FACT_COLUMNS, "ds", UNMATCHED_RECORDING_EXPR
    )


def songplays_on_first_date(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the ``songplays`` facts with ``_missed`` and each event's earliest ``ds``.

    An event found only in undated files falls back to the date of its event time.
    """
    joined = join_distinct_plays(
        filter_play_events(events),
        build_recording_lookup(catalog, *CATALOG_IDS),
        [*PLAY_COLUMNS, "ds"],
        merge=lambda df: aggregate_by(df, df.drop("ds").columns, ds="min(ds)"),
    )
    load_date_expr = f"coalesce(ds, cast({START_TIME} AS date)) AS ds"
    return explode_matches(joined).selectExpr(
        *FACT_COLUMNS, load_date_expr, UNMATCHED_RECORDING_EXPR
    )


def start_times(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return only the ``start_time`` of each ``songplays`` row, which shuffles far less data."""
    joined = join_distinct_plays(
        filter_play_events(events), build_recording_lookup(catalog), keep=[]
    )
    return explode_matches(joined).selectExpr(f"{START_TIME} AS start_time")
