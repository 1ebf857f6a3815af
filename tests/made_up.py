"""Synthetic test datasets. All values, including corrupt lines and personal names, are generated.

Values have low cardinality, so ties, duplicates and near matches are common. Any column may be
null, and the events are skewed: one user, one session and one track each account for about a third.
"""

import datetime as dt
import json
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.sources import datasets
from playmart.warehouse.table import Table
from tests.support import EVENT_PATHS, log_line, millis, november

BIG_ID = 2**62 + 1
ARTISTS = [
    "Ann",
    "ann ",
    "Bo",
    "Émile",
    "E\u0301mile",
    "ÉMILE",
    "Cy",
    "\U0001f3b5",
    "\uffee",
    "",
]
TITLES = [
    "Alpha",
    " alpha",
    "Alphas",
    "Alpah",
    "Beta",
    "B",
    "",
    "a|b",
    "Gamma Ray",
    "\U0001f3b5x",
]
PAGES = ["NextSong"] * 14 + [
    "Advert",
    "Advert",
    "Upgrade",
    "UpgradeDone",
    "Home",
    "nextsong",
]
EDGE_CASE_TIMESTAMPS = [
    -1500,
    -1,
    999,
    millis(-5),
    millis(0, 23, 59),
    millis(61, 12),
    millis(62),
]
MAPPING_ROWS = [
    {"path_no": n, "json_path": path} for n, path in enumerate(EVENT_PATHS, start=1)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path: Path, table: Table, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_edge_case_datasets(output_dir: Path, seed: int = 7) -> None:
    generator = _DataGenerator(seed)
    table_rows = [
        (datasets.LISTEN_EVENTS, generator.events()),
        (datasets.SONG_CATALOG, generator.catalog),
        (datasets.LOG_LINES, _build_archive_rows(generator.log_files())),
        (datasets.SONG_LINES, _build_archive_rows(generator.song_files())),
        (datasets.LOG_PATHS, MAPPING_ROWS),
        (datasets.PRIOR_PLAYS, generator.prior_plays()),
        (datasets.PRIOR_USERS, generator.prior_users()),
        (datasets.BIKE_TRIPS, generator.trips()),
        (datasets.LINE_ITEMS, generator.line_items()),
        (datasets.PARTS, generator.parts()),
    ]
    for table, rows in table_rows:
        write_parquet(
            output_dir / f"{table.name}.parquet",
            table,
            generator.sample(rows, len(rows)),
        )


def _build_archive_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_key": file_key, "line_no": line_no, "line": line}
        for file_key, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


class _DataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.songs = [self.song() for _ in range(90)]
        self.catalog = self.repeated([self.holed(song) for song in self.songs[:70]])

    def holed(self, row: dict, *required_columns: str) -> dict:
        return {
            k: v if k in required_columns or self.random() > 0.06 else None
            for k, v in row.items()
        }

    def repeated(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 6)

    def skewed(self, hot_value, candidates: Sequence):
        return hot_value if self.random() < 1 / 3 else self.choice(candidates)

    def moment(self) -> dt.datetime:
        """Return a random timestamp in or near the North American daylight saving time gap."""
        return dt.datetime(2018, 3, 11, 1) + dt.timedelta(
            minutes=20 * self.randrange(9)
        )

    def song(self) -> dict:
        artist_idx = self.randrange(len(ARTISTS))
        return {
            "num_songs": 1,
            "artist_id": f"AR{2 * artist_idx + self.randrange(3 if artist_idx % 4 else 2)}",
            "artist_name": ARTISTS[artist_idx],
            "artist_latitude": self.choice([-13, 60]),
            "artist_longitude": self.choice([5, 11]),
            "artist_location": self.choice(["Oslo", "Bergen", ""]),
            "song_id": f"SO{self.randrange(60)}",
            "title": self.choice(TITLES) + self.choice(["", "", " II"]),
            "duration": self.choice([199, 200, 200, 202, 205, 0, 3000, 3001]),
            "year": self.choice([0, -5, 1999, 2000, 2009]),
        }

    def event(self, day: int) -> dict:
        song = self.skewed(self.songs[0], self.songs)
        userid = self.skewed(BIG_ID, range(-2, 14))
        minute = self.choice(
            [0, 0, 0.01, 100 / 60, 200 / 60, 15, 30, 30 + 1 / 60_000, 59.99]
        )
        return {
            "artist": song["artist_name"],
            "auth": self.choice(["Logged In", "Cancelled"]),
            "firstname": self.choice(["Kim", "Zoë"]),
            "gender": self.choice(["F", "M", "X", ""]),
            "iteminsession": self.randrange(3),
            "lastname": self.choice(["Kim", "Lund"]),
            "length": song["duration"] + self.choice([0] * 6 + [1, -2, 3]),
            "level": self.choice(["free"] * 6 + ["paid", "paid", "Paid", ""]),
            "location": self.choice(["Oslo", 'a|"b"', "two\nlines", ""]),
            "method": "PUT",
            "page": "CancelDone" if self.random() < 0.004 else self.choice(PAGES),
            "registration": millis(userid % 50 - 20) + self.randrange(2),
            "sessionid": self.skewed(BIG_ID, range(120)),
            "song": song["title"] if self.random() < 0.85 else self.choice(TITLES),
            "status": self.choice([200, 404]),
            "ts": millis(day, self.choice([0, 1, 2, 9, 13, 22, 23]), minute),
            "useragent": self.choice(["app", "web"]),
            "userid": userid,
        }

    def events(self) -> list[dict]:
        rows = []
        for _ in range(2500):
            event_day = self.choice([1, 2, 4, 5, 7, 8, 11, 12, 14, 15, 22, 25, 30])
            arrival_day = min(
                30, max(1, event_day + self.choice([0] * 8 + [-1, 1, 2, 3, 12]))
            )
            row = self.event(event_day) | {"ds": november(arrival_day)}
            if self.random() < 0.03:
                row["ts"] = self.choice(EDGE_CASE_TIMESTAMPS)
            required_columns = ("userid", "sessionid", "ts") if arrival_day % 2 else ()
            rows.append(self.holed(row, "ds", *required_columns))
        redelivered = [
            row | {"ds": november(self.randint(1, 30))} for row in rows[:200]
        ]
        # Add pairs of rows that differ only in which column is null.
        null_variants = [
            row | {"firstname": None, "lastname": "Kim"} for row in rows[:40]
        ]
        null_variants += [
            row | {"firstname": "Kim", "lastname": None} for row in rows[:40]
        ]
        return self.repeated(rows + redelivered + null_variants)

    def log_lines(self, day: int, **overrides) -> list[str]:
        lines = ["", " \t"]
        for _ in range(12):
            event = self.event(day) | {"gender": "F"}
            event["length"] += self.choice([0, 0.4, -0.5, 0.5])
            event["userid"] = str(event["userid"])
            event["registration"] = self.choice(
                ["", "1.5409E12", 1540900000000.0, None]
            )
            event["useragent"] = self.choice(["app", "a" * 255 + "é", "€" * 100])
            del event[self.choice(["auth", "location", "status"])]
            slots = [len(lines), str(len(lines) % 2)][: len(lines) % 3]
            trial = {
                "arm": [None, "a", "A", "a"][len(lines) % 4],
                "slots": slots,
                "page": "Home",
            }
            lines.append(
                json.dumps(json.loads(log_line(event | overrides)) | {"trial": trial})
            )
        return self.repeated(lines)

    def log_files(self) -> dict[str, list[str]]:
        def make_key(day: int, prefix: str = "log_data") -> str:
            return f"{prefix}/2018/11/{november(day)}-events.json"

        files = {
            make_key(day): self.log_lines(day)
            for day in (1, 2, 5, 6, 14, 15, 16, 18, 29)
        }
        files[make_key(1) + ".001"] = files[make_key(1)][:6] + self.log_lines(1)
        files[make_key(2)] += files[make_key(1)][2:5]
        files[make_key(3)] = self.log_lines(3, page="Home")
        files[make_key(4)] = [" "]
        files[make_key(7)] = self.log_lines(7, level="gold", gender="X")
        files[make_key(28)] = self.log_lines(28, ts=millis(61))
        files["log_data/_odd names/a+b 100%.json"] = self.log_lines(9)
        files[make_key(2, "log_resent")] = files[make_key(2)][:9] + self.log_lines(2)
        files[make_key(5, "log_resent")] = self.log_lines(5, page="Home")
        files[make_key(6, "log_resent")] = self.log_lines(6, userid="")
        files[make_key(8, "log_resent")] = self.log_lines(8)
        files[make_key(14, "log_resent") + ".001"] = self.log_lines(14)
        files[make_key(14, "log_resent")] = self.log_lines(14) + [
            '{"page": "Next',
            "{}{}",
            "[{}]",
            "null",
            "gave up",
            '{"status": 2147483648, "ts": "noon"}',
            '{"userId": true, "Ts": [1], "trial": {"a": 1, "a": 2}, "k\\u00e9y": "5", "n": null}',
        ]
        return files

    def song_files(self) -> dict[str, list[str]]:
        def make_json_lines(songs: Sequence[dict]) -> list[str]:
            valid_songs = [song for song in songs if 1 < song["duration"] < 3000]
            duration_offsets = self.choices([0, 0.005, 0.125, -0.5], k=len(valid_songs))
            return [
                json.dumps(song | {"duration": song["duration"] + offset})
                for song, offset in zip(valid_songs, duration_offsets)
            ]

        return {
            "song_data/A/B/one.json": self.repeated(make_json_lines(self.songs[:25])),
            "song_data_2/two.json": ["", *make_json_lines(self.songs[60:])],
            "song_inbox/three.json": [
                '{"year": "unknown"}',
                '{"title": "x"',
                '{"Year": 1}',
            ],
        }

    def prior_plays(self) -> list[dict]:
        def make_songplay(day: int) -> dict:
            row = {
                "songplay_id": self.choice("abc") * 32,
                "start_time": dt.datetime(2018, 10, 30, self.randrange(24)),
                "userid": self.skewed(BIG_ID, range(20)),
                "level": "free",
                "songid": f"SO{self.randrange(70)}",
                "artistid": f"AR{self.randrange(25)}",
                "sessionid": self.randrange(3),
                "location": self.choice([" Oslo ", 'a|"b"\\', "two\nlines", ""]),
                "user_agent": "app",
                "ds": november(day),
            }
            return self.holed(row, "songplay_id", "start_time", "userid", "ds")

        rows_by_day = {
            day: self.repeated([make_songplay(day) for _ in range(30)])
            for day in (-2, -1, 0, 5, 9)
        }
        return (
            rows_by_day[-2]
            + 2 * rows_by_day[-1]
            + 6 * rows_by_day[0]
            + rows_by_day[5]
            + rows_by_day[9]
        )

    def prior_users(self) -> list[dict]:
        names = {"first_name": "Kim", "last_name": "Lund"}
        rows = [
            names
            | {
                "userid": userid,
                "gender": self.choice("FMX"),
                "level": self.choice("ab"),
            }
            for userid in self.choices(range(8, 18), k=30)
        ]
        return [self.holed(row, "userid") for row in rows]

    def trips(self) -> list[dict]:
        def make_trip() -> dict:
            row = {"trip_id": self.randrange(9)}
            row |= {"start_time": self.moment(), "end_time": self.moment()}
            for prefix in ("from", "to"):
                row[f"{prefix}_station_id"] = self.skewed(BIG_ID, range(6))
                row[f"{prefix}_station_name"] = self.choice(["Quay", "quay", ""])
            return self.holed(row, "trip_id")

        return self.repeated([make_trip() for _ in range(200)])

    def line_items(self) -> list[dict]:
        prices = [0.125, -0.125, 0.1, 0.2, 7.0, float("nan"), float("inf"), None]
        rows = [
            {"l_partkey": n % 25, "l_extendedprice": self.choice(prices)}
            for n in range(150)
        ]
        return [
            *map(self.holed, rows),
            {"l_partkey": 99, "l_extendedprice": float("nan")},
        ]

    def parts(self) -> list[dict]:
        rows = [{"p_partkey": n % 22, "p_brand": f"Brand {n % 13}"} for n in range(30)]
        return [*map(self.holed, rows), {"p_partkey": 99, "p_brand": "Unpriced"}]
