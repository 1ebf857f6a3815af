"""App session analytics. No report requires all of a session's events in a single partition."""

from pyspark.sql import DataFrame

from playmart.functions.times import utc_date
from playmart.operators.frames import aggregate_by
from playmart.operators.sequences import with_next_row, with_next_time
from playmart.operators.skew import find_hot_key_hashes, spread_join
from playmart.star.events import (
    IS_PLAY,
    RECORDING_KEY,
    TRACK_KEY,
    deduplicate_events,
    filter_not_null,
    filter_play_events,
)
from playmart.warehouse.schema import TOTAL

PLAY_ORDER = ("ts", "iteminsession", "artist", "song")


def session_summaries(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, time range, listening totals and entry/exit pages."""
    columns = ("sessionid", "userid", "ts", "iteminsession", "page", *RECORDING_KEY)
    is_track = f"{IS_PLAY} AND artist IS NOT NULL AND song IS NOT NULL"
    sort_key_sql = "struct(ts, iteminsession, page)"
    return aggregate_by(
        deduplicate_events(filter_not_null(events, "sessionid", "ts"), *columns),
        ["sessionid"],
        userid="min(userid)",
        start_ts="min(ts)",
        end_ts="max(ts)",
        events="count(*)",
        plays=f"count_if({IS_PLAY})",
        tracks=f"count(DISTINCT if({is_track}, artist, NULL), song)",
        seconds=f"cast(coalesce(sum(if({IS_PLAY}, length, NULL)), 0) AS {TOTAL})",
        entry_page=f"min({sort_key_sql}).page",
        exit_page=f"max({sort_key_sql}).page",
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step (advert, offer, upgrade) per ``entry_date``.

    A session converts if an ``Upgrade`` occurs between its first ``Advert`` and its last
    ``UpgradeDone``, so two aggregations and one join replace an ordered scan of its events.
    """
    funnel_events = (
        filter_not_null(events, "sessionid", "ts")
        .filter("page IN ('Advert', 'Upgrade', 'UpgradeDone')")
        .select("sessionid", "page", "ts")
    )
    bounds = aggregate_by(
        funnel_events,
        ["sessionid"],
        entered="min(ts) FILTER (WHERE page = 'Advert')",
        last_done="max(ts) FILTER (WHERE page = 'UpgradeDone')",
    ).filter("entered IS NOT NULL")
    sessions = aggregate_by(
        spread_join(funnel_events, bounds, ["sessionid"], spread_by=["ts"]),
        ["sessionid", "entered"],
        offered="any(page = 'Upgrade' AND ts >= entered)",
        upgraded="any(page = 'Upgrade' AND ts BETWEEN entered AND last_done)",
    )
    return aggregate_by(
        sessions,
        [f"{utc_date('entered')} AS entry_date"],
        advert_sessions="count(*)",
        offer_sessions="count_if(offered)",
        upgraded_sessions="count_if(upgraded)",
        conversion="count_if(upgraded) / count(*)",
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's actual listening time and skip rate (plays that end before halfway).

    A play ends at the session's next strictly later event. A session's last play can't be measured.
    """
    valid_events = filter_not_null(events, "sessionid", "ts")
    deduplicated = deduplicate_events(
        valid_events, "sessionid", "ts", "page", *RECORDING_KEY
    )
    events_with_next_ts = with_next_time(
        deduplicated, "sessionid", timeline=valid_events
    )
    measured_plays = filter_play_events(
        events_with_next_ts, *TRACK_KEY, "next_ts"
    ).filter("length > 0")
    is_skip = "next_ts - ts < length * 500"
    return aggregate_by(
        measured_plays,
        TRACK_KEY,
        measured_plays="count(*)",
        skips=f"count_if({is_skip})",
        skip_rate=f"count_if({is_skip}) / count(*)",
        heard_ms="sum(least(next_ts - ts, try_multiply(cast(length AS bigint), 1000)))",
    )


def get_session_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null track key, session id and timestamp, including duplicates."""
    return filter_play_events(events, *TRACK_KEY, "sessionid", "ts").select(
        "sessionid", *PLAY_ORDER
    )


def track_transitions(plays: DataFrame, track_id_sql: str) -> DataFrame:
    """Count direct transitions from a ``source`` track to a different ``target`` track as ``weight``.

    ``plays`` comes from ``get_session_plays``; ``track_id_sql`` maps ``artist`` and ``song`` to an id.
    Plays that tie on the full sort key are the same track, so duplicates add no edges. Deduplication
    costs an extra shuffle, so it runs only if a play has enough duplicates to cause a straggler task.
    """
    (hot_key_hashes,) = find_hot_key_hashes(plays, plays.columns)
    input_plays = plays.distinct() if hot_key_hashes else plays
    plays_with_next = with_next_row(
        input_plays, "sessionid", PLAY_ORDER, timeline=plays
    )
    transitions = filter_not_null(plays_with_next, "next").selectExpr(
        f"{track_id_sql} AS source", "next.*"
    )
    edges = transitions.selectExpr("source", f"{track_id_sql} AS target").filter(
        "source != target"
    )
    return aggregate_by(edges, ["source", "target"], weight="count(*)")
