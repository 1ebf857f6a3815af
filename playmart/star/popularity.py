"""Song popularity: listening time per title, as the sum of catalog durations over the facts.

Songs with the same title are grouped together, and plays without a catalog match are excluded.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.ranking import (
    DEFAULT_TOP_N,
    group_totals,
    running_totals,
    rank_totals,
)
from playmart.star import dimensions
from playmart.star.events import (
    RECORDING_KEY,
    deduplicate_events,
    filter_not_null,
    filter_play_events,
)
from playmart.star.facts import build_recording_lookup
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.scratch import materialize


def title_totals(
    facts: DataFrame, songs: DataFrame, per: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute ``total_duration`` grouped by ``title`` and the fact columns in ``per``."""
    totals = group_totals(
        facts, songs, "songid", "title", "duration", per=per, weight=weight
    )
    return totals.selectExpr(
        *per, "title", f"cast(total_duration AS {TOTAL}) AS total_duration"
    )


def title_totals_from_plays(
    plays: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``title_totals`` from deduplicated ``plays`` without building the fact rows.

    Plays are pre-aggregated by recording, so even a popular song is one row in the catalog join.
    """
    play_counts = aggregate_by(plays, [*per, *RECORDING_KEY], plays="count(*)")
    return title_totals_from_counts(play_counts, catalog, per)


def title_totals_from_counts(
    play_counts: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``title_totals`` from the ``plays`` count of each recording."""
    recordings = build_recording_lookup(
        filter_not_null(catalog, "song_id"), "song_id AS songid"
    )
    facts = play_counts.join(recordings, list(RECORDING_KEY))
    return title_totals(facts, dimensions.songs(catalog), per, weight="plays * copies")


def top_titles(
    totals: DataFrame, per: Sequence[str] = (), top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` titles as ``place``, ``title`` and ``total_duration``."""
    return rank_totals(totals, "title", "total_duration", per, top_n)


def song_popularity(
    events: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ten titles across all events, or per load date with ``per=["ds"]``."""
    plays = deduplicate_events(
        filter_play_events(events, *RECORDING_KEY), *per, *RECORDING_KEY
    )
    return top_titles(title_totals_from_plays(plays, catalog, per), per)


def ranking_inflation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the titles whose ranking total differs from their actual listening time.

    Duplicate catalog rows cause join fan-out, as do song ids with conflicting attributes.
    ``ranked_seconds`` is the ranking total, ``played_seconds`` counts each matched play once,
    and ``excess_seconds`` is the overcount that deduplicating the catalog would remove.
    """
    plays = deduplicate_events(
        filter_play_events(events, *RECORDING_KEY), *RECORDING_KEY
    )
    play_counts = materialize(aggregate_by(plays, RECORDING_KEY, plays="count(*)"))
    matched = play_counts.join(
        build_recording_lookup(filter_not_null(catalog, "song_id")), list(RECORDING_KEY)
    )
    listening_time = matched.selectExpr("song AS title", "plays * length AS seconds")
    totals = aggregate_by(
        union_all([title_totals_from_counts(play_counts, catalog), listening_time]),
        ["title"],
        ranked_seconds="coalesce(sum(total_duration), 0)",
        played_seconds="coalesce(sum(seconds), 0)",
    )
    differences = totals.selectExpr(
        "*", "ranked_seconds - played_seconds AS excess_seconds"
    )
    return differences.filter("excess_seconds != 0")


def cumulative_rankings(
    facts: DataFrame, songs: DataFrame, dates: Sequence[dt.date], weight: str = "1"
) -> DataFrame:
    """Return the top ten over all facts loaded as of each of ``dates``, using a single scan."""
    daily_totals = title_totals(facts, songs, per=["ds"], weight=weight)
    return top_titles(
        running_totals(daily_totals, "title", "total_duration", dates), per=["ds"]
    )
