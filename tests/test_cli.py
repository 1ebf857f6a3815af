"""End-to-end CLI tests, from raw files to exports. Inputs are synthetic; one file is malformed."""

import json

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.sources.datasets import LISTEN_EVENTS
from tests.made_up import write_parquet
from tests.support import (
    EVENT_PATHS,
    get_file_mtimes,
    log_line,
    make_play_event,
    song,
    write_lines,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "in/log_json_path.json", [json.dumps({"jsonpaths": EVENT_PATHS})]
    )
    write_lines(tmp_path / "in/song_data/songs.json", [json.dumps(song())])
    write_lines(
        tmp_path / "in/log_data/2018/11/2018-11-01-events.json",
        [log_line(make_play_event())],
    )
    write_lines(tmp_path / "in/log_data/2018/11/2018-11-02-events.json", ["{}", "{"])
    settings = {
        "input_location": str(tmp_path / "in"),
        "warehouse_location": str(tmp_path / "warehouse"),
        "expectations": {"max_duration": 600, "levels": ["free"]},
        "retry": {"times": 0},
    }
    write_lines(tmp_path / "settings.json", [json.dumps(settings)])

    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert main([*args, "--settings", str(tmp_path / "settings.json")]) == exit_code
        return "".join(capsys.readouterr())

    return run_cli


def test_warehouse_workflow_end_to_end(command):
    assert "lattitude" in command("create-tables")
    assert "songplays.has_rows" in command("check", exit_code=1)
    assert "Alpha" in command("daily", "2018-11-01")
    assert "passed" in command("check")
    backfill_output = command(
        "backfill", "2018-11-01", "2018-11-02", "--resume", exit_code=1
    )
    assert (
        "2018-11-02 load_failed" in backfill_output
        and "2018-11-01" not in backfill_output
    )

    command(
        "load",
        "users",
        "SELECT userid + 1 FROM users",
        "--columns",
        "userid",
        "--append",
    )
    check_args = ["--sql", "listeners", "SELECT count(*) FROM users"]
    assert "listeners: nonzero (2)" in command("check", *check_args, exit_code=1)
    assert "s1" in command("preview", "songplays")
    command("rank", "by_year", "--group", "year")
    assert "1|NULL|           200" in command("preview", "by_year")
    assert "users_2018-11-01" in command("export", "users", "2018-11-01")
    assert "exists" in command("export", "users", "2018-11-01", exit_code=1)


def test_malformed_lines_fail_load_unless_quarantined(command):
    assert "2018-11-02-events.json" in command("list", "log_data")
    assert "not_one_object" in command("bulk", exit_code=1)
    assert "2|not_one_object" in command("stage", "--quarantine")
    assert "2018-11-01 replaced" in command("reload", "log_data", exit_code=1)


def test_custom_tables_are_staged_loaded_checked_and_published(command, tmp_path):
    prefix = "log_data/2018/11/2018-11-01"
    sql = "SELECT userid, count(*) FROM seen GROUP BY 1"
    table_args = [
        "--staging",
        "seen",
        "userid bigint, title varchar(3)",
        "--paths",
        "$.userId",
        "$.song",
    ]
    table_args += ["--report", "fans", "userid int, n int"]
    assert "fans has rows" in command("own-load", prefix, sql, *table_args)
    command(
        "stage-table",
        "titles",
        "song_data",
        "--declare",
        "title string, duration double",
    )
    command(
        "load",
        "nobody",
        "SELECT userid FROM fans WHERE n > 1",
        "--declare",
        "id int NOT NULL",
    )
    assert "nobody.has_rows" in command("check", "fans", "nobody", exit_code=1)

    output = command(
        "publish", "2018-11-30", "seen", "titles", "nobody", "artists", exit_code=1
    )
    assert "nobody: empty; artists: absent" in output
    files = (tmp_path / "warehouse/exports").glob("[!.]*")
    exports = {path.name: path.read_text() for path in files}
    assert exports == {
        "seen_2018-11-30": "1|Alp\n",
        "titles_2018-11-30": "Alpha|200.0\n",
    }
    assert "seen: target_exists" in command(
        "publish", "2018-11-30", "seen", exit_code=1
    )
    command("publish", "2018-11-30", "seen", "--overwrite")


def test_commands_fail_and_report_missing_table_name(command):
    check_args = ["--sql", "none", "SELECT count(*) FROM never_loaded"]
    assert "never_loaded" in command("check", *check_args, exit_code=1)
    assert "never_loaded" in command(
        "load", "users", "SELECT * FROM never_loaded", exit_code=1
    )
    assert "table songplays doesn't exist" in command("check", exit_code=1)
    assert "table users doesn't exist" in command(
        "export", "users", "2018-11-01", exit_code=1
    )


def test_erase_deletes_users_from_all_tables(command, spark, tmp_path):
    events = [
        make_play_event(),
        make_play_event(userid=2),
        make_play_event(userid=None, page="Home"),
    ]
    write_lines(
        tmp_path / "in/log_data/2018/11/2018-11-01-events.json", map(log_line, events)
    )
    command("daily", "2018-11-01")
    command("load", "closed", "VALUES (2), (NULL)", "--declare", "userid bigint")
    command("erase", "closed")
    files = [
        pq.ParquetFile(path) for path in (tmp_path / "warehouse").rglob("*.parquet")
    ]
    tables = [file.read() for file in files if "userid" in file.schema_arrow.names]
    assert {userid for table in tables for userid in table["userid"].to_pylist()} == {
        1,
        None,
    }
    command("check", "--sql", "one_time_row", "SELECT count(*) - 1 FROM time")

    command("load", "closed", "VALUES (2)")
    mtimes_before = get_file_mtimes(tmp_path / "warehouse/songplays")
    command("erase", "closed")
    assert get_file_mtimes(tmp_path / "warehouse/songplays") == mtimes_before


def test_stream_processes_available_data_and_exits(command, spark, tmp_path):
    write_parquet(
        tmp_path / "landing/events.parquet", LISTEN_EVENTS, [make_play_event()]
    )
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    command("stream", "listeners", *path_args)
    state_df = spark.read.parquet(str(tmp_path / "warehouse/listener_state"))
    assert state_df.first().last_song == "Alpha"


def test_builtin_query_writes_output(spark, odd_dir, tmp_path):
    assert (
        main(["query", "dim_songs", odd_dir, "--output", str(tmp_path / "songs")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "songs")).count() > 0
