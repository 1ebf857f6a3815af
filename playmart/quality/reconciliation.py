"""Reconciliation and lateness reports for each load date's staged events."""

from pyspark.sql import DataFrame

from playmart.functions.times import DAY_MS, floor_div
from playmart.operators.copies import FINGERPRINT, with_fingerprint
from playmart.operators.frames import aggregate_by
from playmart.star.events import (
    EVENT_COLUMNS,
    IS_PLAY,
    RECORDING_KEY,
    filter_play_events,
)
from playmart.star.facts import build_recording_lookup


def reconcile_loads(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile staged rows with fact rows for each ``ds``.

    Accounts for filtered rows, duplicates, unmatched plays and join fan-out, with
    ``staged_rows = non_plays + repeats + plays``. ``seen_earlier`` counts the plays already
    delivered on an earlier date.
    """
    staged_counts = aggregate_by(
        events, ["ds"], staged_rows="count(*)", play_rows=f"count_if({IS_PLAY})"
    )

    fingerprinted_df = with_fingerprint(
        filter_play_events(events), [*RECORDING_KEY, "ds"], EVENT_COLUMNS
    )
    # The collected set is bounded by the number of load dates, however many duplicates a play has.
    distinct_plays = aggregate_by(
        fingerprinted_df, [*FINGERPRINT, *RECORDING_KEY], dates="collect_set(ds)"
    )
    daily_plays = distinct_plays.selectExpr(
        *RECORDING_KEY, "array_min(dates) AS first_ds", "explode(dates) AS ds"
    )
    counts_by_recording = aggregate_by(
        daily_plays,
        [*RECORDING_KEY, "ds"],
        plays="count(*)",
        seen_earlier="count_if(ds > first_ds)",
    )
    match_counts = aggregate_by(
        counts_by_recording.join(
            build_recording_lookup(catalog), list(RECORDING_KEY), "left"
        ),
        ["ds"],
        plays="sum(plays)",
        seen_earlier="sum(seen_earlier)",
        unmatched="sum(plays) FILTER (WHERE copies IS NULL)",
        multi_matched="sum(plays) FILTER (WHERE copies > 1)",
        fact_rows="sum(plays * coalesce(copies, 1))",
    )
    return (
        staged_counts.join(match_counts, "ds", "left")
        .fillna(0)
        .selectExpr(
            "ds",
            "staged_rows",
            "staged_rows - play_rows AS non_plays",
            "play_rows - plays AS repeats",
            "plays",
            "seen_earlier",
            "unmatched",
            "multi_matched",
            "fact_rows",
            "try_divide(plays - unmatched, plays) AS match_rate",
        )
    )


def compare_deliveries(events: DataFrame) -> DataFrame:
    """Report, per ``ds``, whether a reload would be ``accepted``, any rejection ``reason``, and
    how many distinct plays it would keep, drop and add.

    ``events`` contains both deliveries, distinguished by the ``resent`` flag, with each line's
    rejection reason (if any) in ``refusal``. A delivery is accepted or rejected as a whole: a
    rejected original loaded no plays, and a rejected redelivery changes nothing.
    """
    fingerprinted_df = with_fingerprint(
        events, ["ds", "page", "resent", "refusal"], EVENT_COLUMNS
    )
    rejection_exprs = {
        "old_refusal": "if(resent, NULL, refusal)",
        "reason": "if(resent, refusal, NULL)",
    }
    distinct_events = aggregate_by(
        fingerprinted_df,
        ["ds", "page", *FINGERPRINT],
        old="any(NOT resent)",
        new="any(resent)",
        **{name: f"min({expr})" for name, expr in rejection_exprs.items()},
    )
    counts = aggregate_by(
        distinct_events,
        ["ds"],
        reason="min(reason)",
        stored=f"if(min(old_refusal) IS NULL, count_if({IS_PLAY} AND old), 0)",
        common=f"if(min(old_refusal) IS NULL, count_if({IS_PLAY} AND old AND new), 0)",
        offered=f"count_if({IS_PLAY} AND new)",
    )
    return counts.selectExpr(
        "ds",
        "reason IS NULL AS accepted",
        "reason",
        "if(reason IS NULL, common, stored) AS kept_plays",
        "if(reason IS NULL, stored - common, 0) AS dropped_plays",
        "if(reason IS NULL, offered - common, 0) AS added_plays",
    )


def summarize_event_lateness(events: DataFrame) -> DataFrame:
    """Count events and sessions by ``ds`` and ``days_late``, which clock skew can make negative."""
    days_late_expr = (
        f"try_cast(unix_date(ds) - {floor_div('ts', DAY_MS)} AS int) AS days_late"
    )
    counts = aggregate_by(
        events,
        ["ds", days_late_expr],
        events="count(*)",
        sessions="count(DISTINCT sessionid)",
    )
    return counts.selectExpr(
        "*", "events / sum(events) OVER (PARTITION BY ds) AS share"
    )
