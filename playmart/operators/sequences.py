"""Order-dependent operations per key, for keys too large for a single window partition.

Rows have a timestamp ``ts`` in epoch milliseconds. Each key's rows are split into time buckets
that are processed in parallel: one per hour, or one per second within a hot hour. Only one summary
row per bucket passes through a window over the whole key.

The optional ``timeline`` is a DataFrame with the same keys and timestamps that is cheaper to scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.functions.times import HOUR_MS, floor_div
from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.sizes import fits_in_broadcast
from playmart.operators.skew import hash_of, find_hot_key_hashes
from playmart.warehouse.scratch import materialize


def with_next_time(
    df: DataFrame, key: str, timeline: DataFrame | None = None
) -> DataFrame:
    """Add ``next_ts``: the key's smallest ``ts`` greater than the current row's, if any."""
    later_frame = "ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    next_ts_expr = (
        f"min(ts) OVER (PARTITION BY {key}, time_slice {later_frame}) AS next_ts"
    )
    return _apply_lookahead_window(df, key, ["ts"], next_ts_expr, timeline)


def with_next_row(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    timeline: DataFrame | None = None,
) -> DataFrame:
    """Add ``next``: a struct of the next row's ``order_cols``, which must start with ``ts``."""
    bucket_window = (
        f"OVER (PARTITION BY {key}, time_slice ORDER BY {', '.join(order_cols)})"
    )
    # A struct inside lead() would be built before the shuffle, shuffling every column twice.
    fields = ", ".join(f"'{name}', lead({name}) {bucket_window}" for name in order_cols)
    lead_expr = f"if(lead(true) {bucket_window}, named_struct({fields}), NULL)"
    return _apply_lookahead_window(
        df, key, order_cols, f"{lead_expr} AS next", timeline
    )


def build_value_intervals(
    observations: DataFrame, key: str, value_col: str, timeline: DataFrame | None = None
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null value into validity intervals.

    ``observations`` has one row per key and ``ts``. Returns the key, a 1-based ``version``, the
    value, ``valid_from_ts`` and ``valid_to_ts``, which is the next interval's start or null.
    """
    bucket_window = f"OVER (PARTITION BY {key}, time_slice ORDER BY ts)"
    add_time_bucket = _make_time_bucketer(
        observations if timeline is None else timeline, key
    )
    with_previous = add_time_bucket(observations).selectExpr(
        "*", f"lag({value_col}) {bucket_window} AS before"
    )
    candidate_starts = materialize(
        with_previous.filter(f"before IS DISTINCT FROM {value_col}")
    )

    # A bucket's first row starts an interval only if the previous bucket ended on another value.
    bucket_summaries = aggregate_by(
        candidate_starts,
        [key, "time_slice"],
        first_ts="min(ts)",
        first_value=f"min_by({value_col}, ts)",
        last_value=f"max_by({value_col}, ts)",
        changes="count(before)",
        first_change_ts="min(ts) FILTER (WHERE before IS NOT NULL)",
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY time_slice)"
    later_buckets_window = (
        f"OVER (PARTITION BY {key} ORDER BY time_slice DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    starts_interval_expr = (
        f"first_value IS DISTINCT FROM lag(last_value) {key_window} AS opens"
    )
    bucket_boundaries = bucket_summaries.selectExpr(
        "*", starts_interval_expr
    ).selectExpr(
        key,
        "time_slice",
        "opens",
        f"sum(changes + int(opens)) {key_window} - changes - int(opens) AS earlier_periods",
        f"min(if(opens, first_ts, first_change_ts)) {later_buckets_window} AS later_start",
    )
    intervals = candidate_starts.join(bucket_boundaries, [key, "time_slice"]).filter(
        "opens OR before IS NOT NULL"
    )
    return intervals.selectExpr(
        key,
        f"cast(earlier_periods + row_number() {bucket_window} AS int) AS version",
        value_col,
        "ts AS valid_from_ts",
        f"coalesce(lead(ts) {bucket_window}, later_start) AS valid_to_ts",
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap_ms: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``start_ts`` to ``end_ts``) that are at most ``gap_ms`` apart.

    Intervals that start in the same ``gap_ms``-wide bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket.
    """
    agg_exprs = {"start_ts": "min(start_ts)", "end_ts": "max(end_ts)"}
    agg_exprs |= {name: f"sum({name})" for name in sums}
    buckets = aggregate_by(
        intervals, [key, f"{floor_div('start_ts', gap_ms)} AS slot"], **agg_exprs
    )
    window_spec = f"PARTITION BY {key} ORDER BY start_ts"
    prev_max_end = f"max(end_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = buckets.selectExpr(
        "*", f"if(try_subtract(start_ts, {prev_max_end}) <= {gap_ms}, 0, 1) AS gap"
    )
    numbered = with_gap_flag.selectExpr(
        "*", f"sum(gap) OVER ({window_spec}) AS span_no"
    )
    return aggregate_by(numbered, [key, "span_no"], **agg_exprs).drop("span_no")


def _make_time_bucketer(
    timeline: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``time_slice``, a bucket ID non-decreasing in ``ts`` per key."""
    hour_expr = f"{floor_div('ts', HOUR_MS)} AS hour_no"
    hot_hashes = []
    if not fits_in_broadcast(timeline.select(key, "ts")):
        (hot_hashes,) = find_hot_key_hashes(
            timeline.selectExpr(key, hour_expr), [key, "hour_no"]
        )
    is_hot = is_in(hash_of([key, "hour_no"]), hot_hashes)
    bucket_expr = f"if({is_hot}, {floor_div('ts', 1000)}, hour_no * 3600) AS time_slice"
    return lambda df: df.selectExpr("*", hour_expr).selectExpr(
        "* EXCEPT (hour_no)", bucket_expr
    )


def _apply_lookahead_window(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    window_expr: str,
    timeline: DataFrame | None,
) -> DataFrame:
    """Evaluate a lookahead window over each bucket, padded with the next bucket's first row."""
    source = df if timeline is None else timeline
    first_row_expr = (
        "struct(min(ts) AS ts)"
        if len(order_cols) == 1
        else f"min(struct({', '.join(order_cols)}))"
    )
    add_time_bucket = _make_time_bucketer(source, key)
    first_rows = aggregate_by(
        add_time_bucket(source), [key, "time_slice"], head=first_row_expr
    )
    prev_bucket_expr = (
        f"lag(time_slice) OVER (PARTITION BY {key} ORDER BY time_slice) AS time_slice"
    )
    lookahead_rows = first_rows.selectExpr(
        key, prev_bucket_expr, "head.*", "true AS lent"
    )
    original_rows = add_time_bucket(df).selectExpr("*", "false AS lent")
    padded = union_all([original_rows, lookahead_rows.filter("time_slice IS NOT NULL")])
    return (
        padded.selectExpr("*", window_expr)
        .filter("NOT lent")
        .drop("time_slice", "lent")
    )
