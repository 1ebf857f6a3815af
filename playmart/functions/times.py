"""Epoch millisecond conversions and calendar parts, always in UTC.

All functions use integer arithmetic or timestamps without a time zone. Values outside the
timestamp range return null instead of failing the job.
"""

import datetime as dt

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_millis(day: dt.date) -> int:
    """Return UTC midnight in epoch milliseconds, so ``ts`` range filters push down to Parquet."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def floor_div(value: str, divisor: int) -> str:
    """Divide and round down, so that times before 1970 fall in the correct bucket."""
    return f"(({value}) div {divisor} - if(({value}) % {divisor} < 0, 1, 0))"


def millis_to_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, truncating fractional seconds toward zero."""
    elapsed = f"try_multiply(INTERVAL '1' SECOND, ({millis}) div 1000)"
    return f"try_add(TIMESTAMP_NTZ '1970-01-01 00:00:00', {elapsed})"


def utc_date(millis: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(try_cast({floor_div(millis, DAY_MS)} AS int))"


def utc_hour(millis: str) -> str:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return f"cast(pmod({millis}, {DAY_MS}) div {HOUR_MS} AS int)"


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def weekday_from_sunday(timestamp: str) -> str:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return f"(dayofweek({timestamp}) - 1)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = f"cast(cast({timestamp} AS date) AS timestamp_ntz)"
    return f"({midnight} + hour({timestamp}) * INTERVAL '1' HOUR)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(cast({timestamp} AS string), '.', 1)"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return the time dimension expressions, using the ISO 8601 week and the calendar year."""
    return {
        "hour": f"hour({timestamp})",
        "day": f"dayofmonth({timestamp})",
        "week": f"weekofyear({timestamp})",
        "month": f"cast(month({timestamp}) AS string)",
        "year": f"year({timestamp})",
        "weekday": f"cast({weekday_from_sunday(timestamp)} AS string)",
    }
