"""Tests for raw file discovery, line numbering, manifests and restoration."""

import gzip
import json

import pytest

from playmart.errors import LoadRejectedError
from playmart.operators.frames import create_small_df
from playmart.plans.staging import load_staging_table
from playmart.sources.archive import assign_chunks, restore
from playmart.sources.datasets import LOG_LINES
from playmart.sources.json_lines import parse_lines
from playmart.sources.json_records import assemble_multiline_records
from playmart.sources.mapping import read_mapping, write_mapping
from playmart.sources.store import ObjectStore
from playmart.warehouse.schema import STAGING_SONGS
from tests.support import to_multiset, november, write_lines


@pytest.fixture
def root(tmp_path):
    return tmp_path / "raw [v1] 5%"


@pytest.fixture
def store(awkward_spark, root):
    return ObjectStore(awkward_spark, str(root))


def keys_behind(store: ObjectStore, lines_df) -> list[str]:
    return sorted(row.file_key for row in store.keys_behind(lines_df).collect())


def test_prefix_matches_literally_at_any_depth(store, root):
    keys = [
        "song_data/A/B/x.json",
        "song_data_2/y=1/z.json",
        "Song_data/u.json",
        "s*,{a}/v.json",
    ]
    for key in keys:
        write_lines(root / key, [key])
    lines_df = store.lines("song_data")
    assert keys_behind(store, lines_df) == keys[:2]
    assert to_multiset(lines_df) == to_multiset((key, key) for key in keys[:2])
    assert keys_behind(store, store.lines("s*,{", "absent")) == keys[3:]
    assert store.lines("absent").count() == 0


def test_manifest_lists_sizes_and_dates_including_empty_files(store, root):
    write_lines(root / "log/2018-11-05-events.json", ["é", ""])
    write_lines(root / "log/2018-11-06/2018-02-30.json", [])
    assert sorted(store.manifest("log").collect()) == [
        ("log/2018-11-05-events.json", 4, november(5)),
        ("log/2018-11-06/2018-02-30.json", 0, None),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    for name in "ab":
        write_lines(root / name, map(str, range(1, 1001)))
    lines_df = ObjectStore(session, str(root)).numbered_lines("")
    assert to_multiset(lines_df) == to_multiset(
        (name, n, str(n)) for name in "ab" for n in range(1, 1001)
    )


def test_restore_preserves_line_order(awkward_spark, store, root):
    keys = ["a/b c+d%.json", "_hidden/.name", "%_percent", "/".join(["deep" * 10] * 8)]
    keys += ["at 12:30/a:b.json", "a%3Ab%3%A", "up.json._COPYING_", "x%piece1"]
    rows = [
        (key, n, f"{n}é" if n % 7 else "") for n in range(40, 0, -1) for key in keys
    ]
    restore(create_small_df(awkward_spark, LOG_LINES.types, rows), store)
    expected_content = "".join(
        f"{line}\n" for key, _, line in sorted(rows) if key == keys[0]
    )
    assert (root / keys[0]).read_text(encoding="utf-8") == expected_content
    lines_df = store.lines("", whole_files=True)
    assert keys_behind(store, lines_df) == sorted(keys)
    assert to_multiset(lines_df) == to_multiset((key, expected_content) for key in keys)


def test_large_files_are_restored_in_chunks_and_read_under_original_key(
    awkward_spark, store
):
    rows = [("day.json", n, str(n)) for n in range(1, 26)]
    restore(
        assign_chunks(
            create_small_df(awkward_spark, LOG_LINES.types, rows), lines_per_piece=10
        ),
        store,
    )
    lines_df = store.lines("day.json")
    assert keys_behind(store, lines_df) == ["day.json"] * 3
    assert to_multiset(store.numbered_lines("day.json")) == to_multiset(rows)
    assert to_multiset(store.manifest("day")) == to_multiset(
        [("day.json", 9 * 2 + 16 * 3, None)]
    )


def test_mapping_round_trips_and_rejects_invalid_or_missing_files(store, root):
    write_mapping(store, "paths.json", ["$['é']"])
    assert read_mapping(store, "paths.json") == ["$['é']"]
    write_lines(root / "other.json", ["[]"])
    for key in ("other.json", "absent.json"):
        with pytest.raises(LoadRejectedError):
            read_mapping(store, key)


def test_staging_load_is_atomic(store, root, warehouse):
    write_lines(root / "pretty/one.json", ["{", '  "title": "Alpha"', "}"])
    load_staging_table(warehouse, STAGING_SONGS, store, "pretty", multiline=True)
    # The second line is intentionally truncated.
    write_lines(root / "broken/one.json", ['{"title": "Beta"}', '{"title": "Ga'])
    for prefix, reason in (
        ("broken", "not_one_object in broken/one.json"),
        ("absent", "no file"),
    ):
        with pytest.raises(LoadRejectedError, match=reason):
            load_staging_table(warehouse, STAGING_SONGS, store, prefix)
    assert to_multiset(warehouse.read(STAGING_SONGS).select("title")) == to_multiset(
        [("Alpha",)]
    )

    (root / "packed.json.gz").write_bytes(gzip.compress(b'{"title": "Delta"}\r\n'))
    load_staging_table(warehouse, STAGING_SONGS, store, "packed")
    assert to_multiset(warehouse.read(STAGING_SONGS).select("title")) == to_multiset(
        [("Delta",)]
    )


def test_json_records_are_assembled_regardless_of_line_breaks(awkward_spark):
    titles = ["{", '}"{', "\\", "plain", "a\nb"]
    records = [
        json.dumps({"extra": {"a": [{}]}, "title": title}, indent=1) for title in titles
    ]
    # All files except the first two are intentionally malformed.
    files = {
        "good": "\n {}{} \t{}\n\n{}\n{}".format(
            records[0].replace("\n", ""), *records[1:]
        ),
        "blank": " \n\n",
        "cut off": f"{records[3]}\n{records[3][:-1]}",
        "commas": f"{records[3]},{records[3]}",
        "array": f"[{records[3]}]",
        "closed twice": f"{records[3]}}}",
        "trailing": f"{records[3]} x",
        "broken string": '{"title": "a\nb"}',
        "broken number": '{"year": 19\n99}',
    }
    lines = [
        (key, *line)
        for key, text in files.items()
        for line in enumerate(text.split("\n"), 1)
    ]
    records_df = assemble_multiline_records(
        create_small_df(awkward_spark, LOG_LINES.types, lines), block_lines=4
    )
    parsed_rows = parse_lines(records_df, STAGING_SONGS).collect()
    valid_rows = sorted(
        (row.record_no, row.title)
        for row in parsed_rows
        if row.file_key in ("good", "blank")
    )
    assert valid_rows == list(enumerate(titles, 1))
    assert {row.file_key for row in parsed_rows if row.fault} == files.keys() - {
        "good",
        "blank",
    }
