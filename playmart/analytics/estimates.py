"""Reports that use bounded-size sketches for metrics that are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.functions.times import week_start
from playmart.operators.frames import aggregate_by
from playmart.session import get_parallelism
from playmart.star.events import TRACK_KEY, filter_not_null, filter_play_events

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error near 1.1%.
SKETCH_PRECISION = 13

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of listeners per ``artist`` and ``ds``, to be stored for reuse."""
    sketch_sql = f"hll_sketch_agg(userid, {SKETCH_PRECISION})"
    return aggregate_by(
        filter_play_events(events, "artist", "userid"),
        ["artist", "ds"],
        sketch=sketch_sql,
    )


def estimate_artist_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``listeners`` per artist and ``period`` (a week's Monday, or ``all``)."""
    periods_sql = f"explode(array(cast({week_start('ds')} AS string), 'all')) AS period"
    return aggregate_by(
        sketches.selectExpr("artist", "sketch", periods_sql),
        ["artist", "period"],
        listeners="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_session_duration_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles per ``period`` (a session's first ``ds``, or ``all``)."""
    sessions = aggregate_by(
        filter_not_null(events, "sessionid", "ts"),
        ["sessionid"],
        ds="min(ds)",
        span="max(ts) - min(ts)",
    )
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = aggregate_by(
        sessions.selectExpr(
            "span", "explode(array(cast(ds AS string), 'all')) AS period"
        ),
        ["period"],
        sessions="count(*)",
        spans=f"approx_percentile(span, array({quantiles_sql}), {PERCENTILE_ACCURACY})",
    )
    explode_percentiles_sql = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (n, pct)"
    )
    return summaries.selectExpr("*", explode_percentiles_sql).selectExpr(
        "period", "pct", "sessions", "spans[n] AS span_ms"
    )


def find_heavy_hitter_tracks(
    events: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return tracks with more than ``1 / inverse_support`` of all play rows, with exact ``plays``.

    The first pass uses ``inverse_support`` Misra-Gries counters per task and has no false negatives.
    The second counts only those candidates. Neither pass shuffles or stores the long tail of tracks.
    """
    track_hash_sql = "xxhash64(artist, song)"
    plays = filter_play_events(events, *TRACK_KEY)
    # Coalesce to limit the number of per-partition sketches in the final merge.
    hashes = plays.selectExpr(f"{track_hash_sql} AS track").coalesce(
        get_parallelism(events.sparkSession)
    )
    (candidates,) = hashes.freqItems(["track"], support=1 / inverse_support).first()
    # Group non-candidates under a null key so they still count towards the total.
    flagged_plays = plays.selectExpr(
        *TRACK_KEY, f"{is_in(track_hash_sql, candidates)} AS is_candidate"
    )
    group_keys = [f"if(is_candidate, {name}, NULL) AS {name}" for name in TRACK_KEY]
    counts = aggregate_by(flagged_plays, group_keys, plays="count(*)")
    counts_with_total = counts.selectExpr("*", "sum(plays) OVER () AS total_plays")
    return counts_with_total.filter(
        f"artist IS NOT NULL AND plays * {inverse_support} > total_plays"
    )
