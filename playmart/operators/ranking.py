"""Top-k reports, and the fact-and-dimension ranking that the warehouse publishes."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import literal, is_in, quoted
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import spread_join

DEFAULT_TOP_N = 10


def top_n_per_group(
    df: DataFrame, order_by: str, per: Sequence[str] = (), size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``size`` rows per group by SQL ``order_by``, ranked from 1 in ``place``.

    Spark applies the limit within each task before the shuffle, so each task shuffles at most
    ``size`` rows per group, regardless of group size.
    """
    group_cols = list(map(quoted, per))
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    other_cols = [quoted(name) for name in df.columns if name not in per]
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS place"
    return df.selectExpr(*group_cols, rank_expr, *other_cols).filter(f"place <= {size}")


def rank_totals(
    totals: DataFrame,
    group_col: str,
    total_col: str,
    per: Sequence[str] = (),
    size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank totals in the warehouse's sort order: descending, nulls first, ties broken by group."""
    order_by = f"{quoted(total_col)} DESC NULLS FIRST, {quoted(group_col)} NULLS LAST"
    return top_n_per_group(totals, order_by, per, size)


def top_groups(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    group_col: str,
    measure: str,
    size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top groups of a star schema as ``place``, ``group_col`` and ``total_<measure>``."""
    totals = group_totals(fact, dimension, join_key, group_col, measure)
    return rank_totals(totals, group_col, f"total_{measure}", size=size)


def group_totals(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    group_col: str,
    measure: str,
    *,
    per: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Sum ``measure``, rounded to two decimals, over the fact-dimension join on ``join_key``.

    ``group_col`` and ``measure`` may each come from either side. Totals are also grouped by the
    fact columns in ``per``, and each fact row is weighted by ``weight``. Null, NaN and infinite
    measures are skipped.

    To avoid join fan-out, each side is pre-aggregated to a count or a subtotal per key, and the
    two are multiplied after the join.
    """
    group_in_fact = group_col == join_key or _is_fact_column(group_col, fact, dimension)
    measure_in_fact = _is_fact_column(measure, fact, dimension)
    measure_type = dict((fact if measure_in_fact else dimension).dtypes)[measure]
    is_floating = measure_type in ("float", "double")
    value_expr = f"round({quoted(measure)}, 2)"
    if is_floating:
        value_expr = (
            f"if(abs({quoted(measure)}) < double('infinity'), {value_expr}, NULL)"
        )

    fact_group_cols = list(
        dict.fromkeys([join_key, *per, *([group_col] if group_in_fact else [])])
    )
    key_not_null = f"{quoted(join_key)} IS NOT NULL"
    fact_agg = aggregate_by(
        fact.filter(key_not_null),
        map(quoted, fact_group_cols),
        fact_factor=f"sum({weight} * {value_expr if measure_in_fact else 1})",
    )
    dimension_agg = aggregate_by(
        dimension.filter(key_not_null),
        map(quoted, [join_key] if group_in_fact else [join_key, group_col]),
        dimension_factor="count(*)" if measure_in_fact else f"sum({value_expr})",
    )
    if group_in_fact:
        joined = spread_join(
            fact_agg, dimension_agg, [join_key], spread_by=[group_col], probe=fact
        )
    else:
        joined = fact_agg.join(dimension_agg, join_key)

    total_expr = "sum(fact_factor * dimension_factor)"
    if is_floating:
        # The exact sum has two decimals; round off floating-point error so equal totals still tie.
        total_expr = f"round({total_expr}, 2)"
    return aggregate_by(
        joined, map(quoted, [*per, group_col]), **{f"total_{measure}": total_expr}
    )


def running_totals(
    daily_totals: DataFrame, group_col: str, total_col: str, dates: Sequence[dt.date]
) -> DataFrame:
    """Convert totals per ``ds`` and group into cumulative totals as of each date in ``dates``.

    Earlier and undated rows form an opening balance, and a group's total is forward-filled over
    days with no change. Each window partition holds at most one row per date.
    """
    start_date = literal(min(dates))
    end_date = literal(max(dates))
    deltas = aggregate_by(
        daily_totals.filter(f"ds IS NULL OR ds <= {end_date}"),
        [f"greatest(ds, {start_date}) AS ds", quoted(group_col)],
        change=f"sum({quoted(total_col)})",
    )
    date_window = f"OVER (PARTITION BY {quoted(group_col)} ORDER BY ds)"
    intervals = deltas.selectExpr(
        "*",
        f"sum(change) {date_window} AS so_far",
        f"coalesce(date_sub(lead(ds) {date_window}, 1), {end_date}) AS holds_until",
    )
    forward_filled = intervals.selectExpr(
        "explode(sequence(unix_date(ds), unix_date(holds_until))) AS day_no",
        quoted(group_col),
        "so_far",
    )
    return forward_filled.selectExpr(
        "date_from_unix_date(day_no) AS ds",
        quoted(group_col),
        f"so_far AS {quoted(total_col)}",
    ).filter(is_in("ds", dates))


def _is_fact_column(name: str, fact: DataFrame, dimension: DataFrame) -> bool:
    if (name in fact.columns) == (name in dimension.columns):
        raise ValueError(
            f"{name!r} must be a column of either the fact or the dimension"
        )
    return name in fact.columns
