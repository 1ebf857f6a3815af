"""Test queries on small synthetic inputs against manually computed results.

Some lines in the raw files are intentionally malformed.
"""

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from playmart.queries.index import discover_queries
from playmart.sources import datasets
from playmart.warehouse.table import Table
from tests.made_up import MAPPING_ROWS, write_parquet
from tests.support import to_multiset, log_line, millis, november, make_play_event, song


@dataclass(frozen=True)
class QueryCase:
    """Input rows per dataset and the expected query output after ``where`` and ``columns`` apply."""

    columns: str
    expected: list[tuple]
    rows: dict[str, list[dict]] = field(default_factory=dict)
    where: str = "true"


def make_case(
    columns: str, *expected: tuple, where: str = "true", **input_rows: list[dict]
) -> QueryCase:
    return QueryCase(columns, list(expected), input_rows, where)


def make_timestamp(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(november(day), dt.time(hour, minute))


def make_trip(start: tuple, end: tuple) -> dict:
    """Build a bike trip row from start and end tuples of (station ID, station name, time)."""
    columns = "from_station_id from_station_name start_time to_station_id to_station_name end_time"
    return dict(zip(columns.split(), start + end), trip_id=1)


def fact(**overrides) -> dict:
    defaults = {
        "songplay_id": "key",
        "start_time": make_timestamp(0, 9),
        "userid": 1,
        "ds": november(0),
    }
    return defaults | {"songid": "s1", "artistid": "a1"} | overrides


def files(lines_by_file: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_key": file_key, "line_no": line_no, "line": line}
        for file_key, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_session_log_lines(*session_ids: int | None) -> list[str]:
    return [
        log_line(make_play_event(sessionid=session_id)) for session_id in session_ids
    ]


TRIPS = [
    *[
        make_trip(
            (1, "Quay", make_timestamp(1, 8, 59)), (2, "Park", make_timestamp(1, 9))
        )
    ]
    * 2,
    make_trip(
        (2, "Park", make_timestamp(1, 10)), (2, "New Park", make_timestamp(1, 7))
    ),
    make_trip((None, "Lost", make_timestamp(1, 8)), (1, None, None)),
]
DELIVERED_FILES = files(
    {
        "log_data/2018-11-01.json": make_session_log_lines(1, 2, 2),
        "log_resent/2018-11-01.json": make_session_log_lines(2, 3, 4),
        "log_data/2018-11-02.json": make_session_log_lines(1, 2),
        "log_resent/2018-11-02.json": [*make_session_log_lines(3), "{"],
        "log_data/2018-11-03.json": make_session_log_lines(1, None),
        "log_resent/2018-11-03.json": make_session_log_lines(1, 2),
    }
)
BETA_TRACK = {"song": "Beta", "length": 100}
CATALOG = [song(), song(song_id="s2", title="Beta", duration=100)]

CASES = {
    "station_traffic": make_case(
        "*",
        (1, "Quay", 2, 0),
        (2, "Park", 1, 2),
        (2, "New Park", 0, 1),
        (1, None, 0, 1),
        bike_trips=TRIPS,
    ),
    "station_hourly_balance": make_case(
        "*",
        (1, make_timestamp(1, 8), 1, 0, -1),
        (2, make_timestamp(1, 7), 0, 1, 1),
        (2, make_timestamp(1, 9), 0, 1, 2),
        (2, make_timestamp(1, 10), 1, 0, 1),
        bike_trips=TRIPS,
    ),
    # The next two cases verify that the predicted changes match the actual reload.
    "resent_day_changes": make_case(
        "*",
        (november(1), True, None, 1, 1, 2),
        (november(2), False, "not_one_object in log_resent/2018-11-02.json", 2, 0, 0),
        (november(3), True, None, 0, 0, 2),
        log_lines=DELIVERED_FILES,
    ),
    "reload_resent_days": make_case(
        "day(ds), sessionid",
        *[(1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 1), (3, 2)],
        log_lines=DELIVERED_FILES,
    ),
    "stage_loss_audit": make_case(
        "column_name, records, missing, emptied, truncated, rounded",
        ("title", 3, 2, 0, 1, 0),
        ("duration", 3, 0, 1, 0, 1),
        where="column_name IN ('title', 'duration')",
        song_lines=files(
            {
                "song_inbox/a": [
                    json.dumps({"title": "é" * 129, "duration": "12.5"}),
                    '{"Title": "x", "duration": 1.2E1}',
                    '{"title": null, "duration": ""}',
                    '{"duration": "long"}',
                    " ",
                ]
            }
        ),
    ),
    "log_key_drift": make_case(
        "*",
        ("ts", "number", True, 3, 2, november(1), november(3)),
        ("ts", "string", True, 1, 1, None, None),
        ("Ts", "object", False, 1, 1, november(3), november(3)),
        log_lines=files(
            {
                "a/2018-11-01.json": ['{"ts": 1}', '{"ts": 1}', '{"cut": 1'],
                "b/2018-11-03.json": ['{"\\u0074s": 2.5, "Ts": {"inner": 1}}'],
                "undated": ['{"ts": "1"}'],
            }
        ),
    ),
    "quality_violations": make_case(
        "table_name, bad_value",
        ("artists", None),
        ("songs", "3001"),
        ("songplays", "2019-01-01 00:00:00"),
        ("time", "1"),
        ("users", "gold|X"),
        listen_events=[
            make_play_event(ts=millis(62), level="gold", gender="F"),
            make_play_event(ts=millis(61), level="gold", gender="X"),
            make_play_event(ts=millis(-2), level="gold"),
        ],
        song_catalog=[
            song(artist_name=None, duration=3000),
            song(artist_name="", duration=3001),
        ],
    ),
    "declared_key_audit": make_case(
        "*",
        ("songplays", 5, 1, 2, 2, 1, 2),
        ("songs", 2, 1, 1, 0, 0, 1),
        ("users", 2, 0, 1, 1, 1, 2),
        where="table_name IN ('songplays', 'songs', 'users')",
        listen_events=[
            make_play_event(),
            make_play_event(sessionid=2, **BETA_TRACK),
            make_play_event(sessionid=2, level="paid", **BETA_TRACK),
            make_play_event(ts=None, **BETA_TRACK),
        ],
        song_catalog=[song(), song(), song(song_id=None, title="Gamma")],
    ),
    "orphan_audit": make_case(
        "*",
        ("songs", "S1", 2, make_timestamp(0, 8), make_timestamp(0, 9)),
        ("users", "2", 1, make_timestamp(0, 8), make_timestamp(0, 8)),
        prior_plays=[
            fact(),
            fact(songid="S1", artistid=None),
            fact(songid="S1", userid=2, start_time=make_timestamp(0, 8)),
        ],
        song_catalog=[song(), song(), song(song_id=None)],
        prior_users=[{"userid": 1}] * 2,
    ),
    "load_reconciliation": make_case(
        "*",
        (november(1), 4, 1, 1, 2, 0, 1, 1, 3, 0.5),
        (november(2), 1, 0, 0, 1, 1, 0, 1, 2, 1.0),
        (november(3), 1, 1, 0, 0, 0, 0, 0, 0, None),
        listen_events=[
            *[
                make_play_event(),
                make_play_event(),
                make_play_event(**BETA_TRACK),
                make_play_event(page=None),
            ],
            *[
                make_play_event(ds=november(2)),
                make_play_event(ds=november(3), page="nextsong"),
            ],
        ],
        song_catalog=[song(), song()],
    ),
    "late_arrival_profile": make_case(
        "days_late, events, sessions, share",
        (1, 2, 1, 0.5),
        (-1, 1, 0, 0.25),
        (None, 1, 1, 0.25),
        listen_events=[
            *[make_play_event(ts=millis(1) - 1)] * 2,
            *[make_play_event(ts=millis(2), sessionid=None), make_play_event(ts=None)],
        ],
    ),
    "column_profile": make_case(
        "* EXCEPT (table_name)",
        ("title", 4, 1, 3, "", "é", 1, 2),
        ("year", 4, 1, 2, "9", "10", None, None),
        where="column_name IN ('title', 'year')",
        song_catalog=[
            {"title": title, "year": year}
            for title, year in [("é", 9), ("z", 10), ("", None), (None, 9)]
        ],
    ),
    "artists_one_row": make_case(
        "*",
        ("a1", "Bo", "Bergen", None, None, 3, 4),
        song_catalog=[
            *[song(artist_location="Oslo", artist_latitude=60)] * 3,
            song(artist_name="Bo", song_id="s2", artist_location="Bergen"),
            song(artist_name="Bo", song_id="s3", artist_location=""),
            *[song(artist_name="", song_id=None, year=year) for year in range(3)],
            song(artist_id=None),
        ],
    ),
    "unmatched_tracks": make_case(
        "*",
        ("Ann", "Alpha", None, 1, "incomplete"),
        ("Ann", "Alpha", 201, 2, "length"),
        (" ANN", "alpha ", 200, 1, "spelling"),
        ("ann", "Beta", 200, 1, "unknown_song"),
        ("Bo", "Alpha", 200, 1, "unknown_artist"),
        listen_events=[
            *[
                make_play_event(),
                make_play_event(length=None),
                make_play_event(length=201),
                make_play_event(length=201, userid=2),
            ],
            *[
                make_play_event(length=201, ds=november(2)),
                make_play_event(artist=" ANN", song="alpha "),
            ],
            *[make_play_event(artist="ann", song="Beta"), make_play_event(artist="Bo")],
        ],
        song_catalog=[song()],
    ),
    "star_flat_plays": make_case(
        "hour, weekday, gender, title, year, artist_name",
        *[(9, 3, "M", "Early", 2001, "Ann")] * 2,
        (0, 0, None, None, None, None),
        prior_plays=[fact()] * 2
        + [fact(userid=2, songid=None, artistid="x", start_time=make_timestamp(4, 0))],
        prior_users=[{"userid": 1, "gender": gender} for gender in ("F", "M", None)],
        song_catalog=[
            song(year=1999),
            song(title="Early", year=2001, artist_name=""),
            song(artist_name="Bo"),
        ],
    ),
    "daily_top_songs": make_case(
        "*",
        (november(1), 1, "Alpha", 200),
        (november(1), 2, "Beta", 200),
        (november(2), 1, "Alpha", 200),
        listen_events=[
            make_play_event(),
            make_play_event(),
            make_play_event(ds=november(2)),
            make_play_event(**BETA_TRACK),
            make_play_event(song="Unknown"),
        ],
        song_catalog=[*CATALOG, CATALOG[1]],
    ),
    "stream_song_popularity": make_case(
        "*",
        (1, "Beta", 300),
        (2, "Alpha", 200),
        listen_events=[
            *(make_play_event(ds=november(day), ts=None) for day in (1, 15, 30)),
            *(
                make_play_event(ds=november(day), ts=millis(day), **BETA_TRACK)
                for day in (1, 15, 30)
            ),
        ],
        song_catalog=CATALOG,
    ),
    "ranking_inflation": make_case(
        "*",
        ("Alpha", 800, 200, 600),
        listen_events=[make_play_event(), make_play_event(**BETA_TRACK)],
        song_catalog=[*CATALOG, song(year=1999)],
    ),
    "trailing_week_top_tracks": make_case(
        "day(chart_date), place, song, plays",
        (1, 1, "Beta", 2),
        (1, 2, "Alpha", 1),
        *[(day, 1, "Alpha", 1) for day in range(2, 8)],
        listen_events=[
            *[
                make_play_event(),
                make_play_event(ds=november(9)),
                make_play_event(ts=millis(-5) - 1),
            ],
            *[
                make_play_event(ts=millis(-5), userid=userid, **BETA_TRACK)
                for userid in (1, 2)
            ],
        ],
    ),
    "weekly_chart_moves": make_case(
        "week_start, place, song, previous_place, weeks_on_chart",
        (november(5), 1, "K", 11, 1),
        (november(19), 1, "A", None, 2),
        (november(19), 2, "K", None, 2),
        where="week_start >= '2018-11-05'",
        listen_events=[
            *(make_play_event(song=title, ts=millis(5) - 1) for title in "ABCDEFGHIJK"),
            make_play_event(song="K", ts=millis(5)),
            *(make_play_event(song=title, ts=millis(20)) for title in "KA"),
        ],
    ),
    "top_artists_by_location": make_case(
        "*",
        ("Oslo", 1, "a1", 500, 3, 1),
        ("Oslo", 2, "a2", 400, 2, 1),
        listen_events=[
            *[
                make_play_event(location="Oslo"),
                make_play_event(location="Oslo", userid=None),
            ],
            *[
                make_play_event(location="Oslo", **BETA_TRACK),
                make_play_event(location=""),
                make_play_event(),
            ],
        ],
        song_catalog=[*CATALOG, song(), song(artist_id="a2")],
    ),
    "listening_cube": make_case(
        "*",
        (15, None, None, None, None, 3, 2, 400),
        (14, None, None, None, 1990, 1, 1, 200),
        (14, None, None, None, None, 2, 2, 200),
        (3, 4, 10, None, None, 3, 2, 400),
        where="rolled_up IN (3, 14, 15)",
        listen_events=[
            make_play_event(),
            make_play_event(),
            make_play_event(userid=2, **BETA_TRACK),
        ],
        song_catalog=[song(year=1999), song(year=0)],
    ),
    "session_summaries": make_case(
        "*",
        (1, 1, 5, 9, 5, 3, 1, 400, "Home", "Logout"),
        listen_events=[
            *[
                make_play_event(ts=5, page="Home", userid=None),
                make_play_event(ts=5, iteminsession=0),
            ],
            *[
                make_play_event(ts=7, userid=2),
                make_play_event(ts=7, userid=2, ds=november(2)),
            ],
            *[
                make_play_event(ts=9, song=None, length=None),
                make_play_event(ts=9, iteminsession=1, page="Logout"),
            ],
            *[make_play_event(ts=None), make_play_event(sessionid=None)],
        ],
    ),
    "upgrade_funnel": make_case(
        "*",
        (november(1), 4, 2, 1, 0.25),
        listen_events=[
            make_play_event(
                sessionid=session_id, page=page, ts=millis(1, 23, 40 * step)
            )
            for session_id, pages in enumerate(
                [
                    "Advert Upgrade Home UpgradeDone",
                    "Advert UpgradeDone Upgrade",
                    "Upgrade Advert UpgradeDone",
                    "Advert Advert",
                    "Upgrade UpgradeDone",
                ]
            )
            for step, page in enumerate(pages.split())
        ],
    ),
    "skip_rates": make_case(
        "*",
        ("Ann", "Alpha", 3, 1, 1 / 3, 99_999 + 100_000 + 200_000),
        listen_events=[
            *[
                make_play_event(ts=0),
                make_play_event(ts=0, page="Like"),
                make_play_event(ts=99_999),
                make_play_event(ts=199_999),
            ],
            *[make_play_event(ts=900_000), make_play_event(ts=900_001, sessionid=2)],
        ],
    ),
    "active_listeners": make_case(
        "day(activity_date), daily, weekly, month_to_date, first_timers, paying",
        (1, 2, 3, 2, 1, 1),
        (7, 0, 2, 2, 0, 0),
        (8, 0, 0, 2, 0, 0),
        where="day(activity_date) IN (1, 7, 8)",
        listen_events=[
            *[
                make_play_event(),
                make_play_event(ts=0),
                make_play_event(userid=2, level="paid"),
                make_play_event(userid=2),
            ],
            *[
                make_play_event(userid=3, ts=millis(0)),
                make_play_event(userid=4, page="Home"),
                make_play_event(userid=None),
            ],
        ],
    ),
    "cohort_retention": make_case(
        "*",
        (november(19), november(19), 0, 2, 0, 0.0),
        (november(19), november(26), 1, 2, 1, 0.5),
        listen_events=[
            *[
                make_play_event(registration=millis(day), ts=millis(32))
                for day in (25, 27)
            ],
            *[
                make_play_event(
                    userid=2, registration=millis(19), page="Home", ts=millis(20)
                ),
                make_play_event(userid=3),
            ],
        ],
    ),
    "peak_concurrent_plays": make_case(
        "hour(hour_start), started_plays, peak_plays",
        (0, 2, 2),
        (1, 0, 1),
        where="peak_plays > 0",
        listen_events=[
            make_play_event(ts=millis(1) - 1_000, length=3_602),
            *[
                make_play_event(ts=millis(1)),
                make_play_event(ts=millis(1)),
                make_play_event(ts=millis(1) + 200_000),
            ],
            make_play_event(ts=millis(1), length=0),
        ],
    ),
    "approx_heavy_tracks": make_case(
        "song, total_plays",
        ("Alpha", 4_000),
        ("Beta", 4_000),
        listen_events=[
            *[make_play_event()] * 995 + [make_play_event(**BETA_TRACK)] * 5,
            *(make_play_event(song=str(n)) for n in range(3_000)),
            make_play_event(song=None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by query name."""

    def run_case(name: str, data_dir) -> list:
        input_rows = CASES[name].rows | {"log_paths": MAPPING_ROWS}
        for table in vars(datasets).values():
            if isinstance(table, Table):
                write_parquet(
                    data_dir / f"{table.name}.parquet",
                    table,
                    input_rows.get(table.name, []),
                )
        result_df = discover_queries()[name](spark, str(data_dir)).filter(
            CASES[name].where
        )
        return result_df.selectExpr(*CASES[name].columns.split(", ")).collect()

    items = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(CASES[name].expected)
