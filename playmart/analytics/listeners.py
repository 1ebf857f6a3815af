"""Listener activity, cohort retention and subscription history."""

import datetime as dt

from pyspark.sql import DataFrame

from playmart.analytics.calendar import Period
from playmart.functions.sql import literal
from playmart.functions.times import DAY_MS, utc_date, week_start
from playmart.operators.frames import create_small_df, aggregate_by, union_all
from playmart.operators.sequences import build_value_intervals
from playmart.star.events import IS_PLAY, filter_not_null, filter_play_events


def active_listeners(events: DataFrame, period: Period) -> DataFrame:
    """Count ``daily``, ``weekly``, ``month_to_date``, ``first_timers`` and ``paying`` listeners exactly.

    On each date, a listener is counted by their most recent active day. Each active day becomes an
    interval that ends at the next one, which avoids a distinct count per report date.
    """
    # Collapse activity before the first weekly window into one day; only its existence matters.
    lookback_start_ms = period.reaching_back(7).start_ms
    active_days = aggregate_by(
        filter_play_events(events, "userid").filter(f"ts < {period.end_ms}"),
        ["userid", f"{utc_date(f'greatest(ts, {lookback_start_ms})')} AS day"],
        paid="any(level <=> 'paid')",
    )
    window_sql = "OVER (PARTITION BY userid ORDER BY day)"
    exclusive_end_sql = literal(period.last + dt.timedelta(days=1))
    intervals = active_days.selectExpr(
        "day",
        "paid",
        f"lag(day) {window_sql} IS NULL AS is_first",
        f"datediff(coalesce(lead(day) {window_sql}, {exclusive_end_sql}), day) AS latest_for",
    )
    interval_counts = aggregate_by(intervals, intervals.columns, listeners="count(*)")
    counts_by_date = interval_counts.selectExpr(
        "*", "explode(sequence(0, latest_for - 1)) AS age"
    ).selectExpr("*", "date_add(day, age) AS activity_date")
    dates = [(day,) for day in period.dates]
    date_spine = create_small_df(events.sparkSession, {"activity_date": "date"}, dates)

    def sum_listeners_if(condition: str) -> str:
        return f"sum(if({condition}, listeners, 0))"

    return aggregate_by(
        union_all(
            [counts_by_date.filter(period.holds_date("activity_date")), date_spine]
        ),
        ["activity_date"],
        daily=sum_listeners_if("age = 0"),
        weekly=sum_listeners_if("age < 7"),
        month_to_date=sum_listeners_if("day >= trunc(activity_date, 'month')"),
        first_timers=sum_listeners_if("age = 0 AND is_first"),
        paying=sum_listeners_if("age = 0 AND paid"),
    )


def cohort_retention(events: DataFrame, period: Period) -> DataFrame:
    """Return the fraction of each weekly sign-up cohort with plays in each week overlapping ``period``."""
    week_starts = sorted(
        {day - dt.timedelta(days=day.weekday()) for day in period.dates}
    )
    full_weeks = Period(week_starts[0], week_starts[-1] + dt.timedelta(days=6))
    week_index_sql = f"(ts - {full_weeks.start_ms}) div {7 * DAY_MS}"
    play_week_sql = (
        f"if({IS_PLAY} AND {full_weeks.holds_millis('ts')}, {week_index_sql}, -1)"
    )
    active_flags_sql = ", ".join(
        f"any(played_in = {week_index})" for week_index in range(len(week_starts))
    )
    listeners = aggregate_by(
        filter_not_null(events, "userid").selectExpr(
            "userid", "registration", f"{play_week_sql} AS played_in"
        ),
        ["userid"],
        registered="cast(min(registration) AS bigint)",
        active_in=f"array({active_flags_sql})",
    )
    listener_weeks = filter_not_null(listeners, "registered").selectExpr(
        f"{week_start(utc_date('registered'))} AS cohort_week",
        "posexplode(active_in) AS (week_no, is_active)",
    )
    cohort_counts = aggregate_by(
        listener_weeks,
        [
            "cohort_week",
            f"date_add({literal(full_weeks.first)}, 7 * week_no) AS activity_week",
        ],
        cohort_size="count(*)",
        active="count_if(is_active)",
    )
    return cohort_counts.filter("activity_week >= cohort_week").selectExpr(
        "cohort_week",
        "activity_week",
        "cast(datediff(activity_week, cohort_week) div 7 AS int) AS weeks_since",
        "cohort_size",
        "active",
        "active / cohort_size AS retention",
    )


def level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listener's level, with contiguous event-time intervals.

    If a listener has several levels at the same timestamp, the maximum is used.
    """
    valid_events = filter_not_null(events, "userid", "ts", "level")
    levels_by_ts = aggregate_by(valid_events, ["userid", "ts"], level="max(level)")
    return build_value_intervals(levels_by_ts, "userid", "level", timeline=valid_events)
