"""Helpers for building test input and comparing results."""

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import epoch_millis
from playmart.operators.frames import create_small_df
from playmart.warehouse.schema import STAGING_EVENTS
from playmart.warehouse.table import Table

_CAMEL_CASE = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
EVENT_KEYS = {name: name for name in STAGING_EVENTS.columns} | {
    k.lower(): k for k in _CAMEL_CASE
}
EVENT_PATHS = [f"$['{key}']" for key in EVENT_KEYS.values()]


def november(day: int) -> dt.date:
    return dt.date(2018, 11, 1) + dt.timedelta(days=day - 1)


def millis(day: int, hour: int = 0, minute: float = 0) -> int:
    """Return the epoch milliseconds for a day and time in November 2018."""
    return epoch_millis(november(day)) + round((hour * 60 + minute) * 60_000)


def make_play_event(**overrides) -> dict:
    """Build a valid play event dated 2018-11-01, with optional field overrides."""
    defaults = {
        "page": "NextSong",
        "userid": 1,
        "sessionid": 1,
        "ts": millis(1, 10),
        "level": "free",
    }
    return (
        defaults
        | {"artist": "Ann", "song": "Alpha", "length": 200, "ds": november(1)}
        | overrides
    )


def song(**overrides) -> dict:
    """Build the catalog row matching ``make_play_event()``, with optional field overrides."""
    ids = {"song_id": "s1", "artist_id": "a1"}
    return ids | {"title": "Alpha", "artist_name": "Ann", "duration": 200} | overrides


def log_line(event: Mapping) -> str:
    """Serialize an event as a JSON line in the app's log format."""
    return json.dumps(
        {EVENT_KEYS[name]: value for name, value in event.items() if name != "ds"}
    )


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema from dictionaries; missing columns are null."""
    return create_small_df(
        spark, table.types, [tuple(map(row.get, table.columns)) for row in rows]
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each row for order-insensitive comparison, rounding floats to 10 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


@cache
def edits_between(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edits_between(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edits_between(a[1:], b) + 1, edits_between(a, b[1:]) + 1
    )


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    files = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
