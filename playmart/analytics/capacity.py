"""Hourly service load metrics."""

from pyspark.sql import DataFrame

from playmart.analytics.calendar import Period
from playmart.functions.times import HOUR_MS, millis_to_timestamp
from playmart.operators.frames import aggregate_by, union_all
from playmart.star.events import deduplicate_events, filter_play_events

_HOUR_START_SQL = f"ts - pmod(ts, {HOUR_MS})"


def hourly_plays(events: DataFrame, period: Period) -> DataFrame:
    """Count ``plays`` per ``hour_start`` in the period, including hours with no plays."""
    plays = deduplicate_events(
        filter_play_events(events).filter(period.holds_millis("ts")), "ts"
    )
    gap_filled = union_all(
        [plays.selectExpr("ts", "true AS played"), period.hours(events.sparkSession)]
    )
    counts = aggregate_by(
        gap_filled, [f"{_HOUR_START_SQL} AS hour_ms"], plays="count(played)"
    )
    return counts.selectExpr(f"{millis_to_timestamp('hour_ms')} AS hour_start", "plays")


def peak_concurrency(events: DataFrame, period: Period) -> DataFrame:
    """Return ``started_plays`` and the peak number of concurrent plays for each hour.

    Uses a sweep line: starts (+1) and ends (-1) are summed per millisecond. The running sum is
    partitioned by hour, and plays carried over come from a second running sum over hourly totals.
    """
    plays = filter_play_events(events).filter(f"length > 0 AND ts < {period.end_ms}")
    end_ts_sql = f"cast(least(ts + length * 1000, {period.end_ms}) AS bigint) AS end_ts"
    intervals = deduplicate_events(plays, "ts", "length").selectExpr("ts", end_ts_sql)
    start_row_sql = f"greatest(ts, {period.start_ms}), 1, int(ts >= {period.start_ms})"
    endpoints = intervals.filter(f"end_ts > {period.start_ms}").selectExpr(
        f"stack(2, {start_row_sql}, end_ts, -1, 0) AS (ts, change, started)"
    )
    hours = period.hours(events.sparkSession).selectExpr(
        "ts", "0 AS change", "0 AS started"
    )
    deltas = aggregate_by(
        endpoints.filter(f"ts < {period.end_ms}").union(hours),
        ["ts"],
        change="sum(change)",
        started="sum(started)",
    )
    running_totals = deltas.selectExpr("*", f"{_HOUR_START_SQL} AS hour_ms").selectExpr(
        "*", "sum(change) OVER (PARTITION BY hour_ms ORDER BY ts) AS gained"
    )
    hourly = aggregate_by(
        running_totals,
        ["hour_ms"],
        started="sum(started)",
        net="sum(change)",
        peak="max(gained)",
    )
    return hourly.selectExpr(
        f"{millis_to_timestamp('hour_ms')} AS hour_start",
        "started AS started_plays",
        "sum(net) OVER (ORDER BY hour_ms) - net + peak AS peak_plays",
    )
