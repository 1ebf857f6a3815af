"""Tests for the daily, bulk, backfill and reload jobs on one week of input files.

The files are synthetic, and one of them is deliberately corrupted.
"""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from playmart.errors import (
    QualityCheckError,
    DataError,
    LoadRejectedError,
    TableNotFoundError,
)
from playmart.plans.backfill import run_backfill
from playmart.plans.bulk import run_bulk_load
from playmart.plans.daily import run_daily_load
from playmart.plans.rankings import read_stored_outcomes
from playmart.plans.reload import reload_dates
from playmart.plans.restate import restate_rankings
from playmart.plans.retry import RetryPolicy
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.session import run_concurrently
from playmart.star.repairs import rematch_unmatched_plays
from playmart.warehouse.loading import load
from playmart.warehouse.schema import (
    CORE_TABLES,
    SONG_POPULARITY,
    SONGPLAYS,
    STAR_TABLES,
    TIME,
)
from playmart.warehouse.storage import Warehouse
from tests.support import (
    EVENT_PATHS,
    to_multiset,
    get_file_mtimes,
    log_line,
    millis,
    november,
    make_play_event,
    write_lines,
)

CATALOG = [
    {
        "song_id": "s1",
        "artist_id": "a1",
        "title": "Alpha",
        "artist_name": "Ann",
        "duration": 200.4,
    },
    {
        "song_id": "s2",
        "artist_id": "a2",
        "title": "Alpha",
        "artist_name": "Bo",
        "duration": 100.2,
    },
    {
        "song_id": "s3",
        "artist_id": "a1",
        "title": "Beta",
        "artist_name": "Ann",
        "duration": 150.1,
    },
    {
        "song_id": "s4",
        "artist_id": "a1",
        "title": "Beta",
        "artist_name": "Ann",
        "duration": 149.8,
    },
    {
        "song_id": "s5",
        "artist_id": "a3",
        "title": "Gamma",
        "artist_name": "Cy",
        "duration": 300.0,
    },
]
GAMMA_TRACK = {"song": "Gamma", "artist": "Cy", "length": 300}
EVENTS_BY_DAY = {
    1: [
        make_play_event(),
        make_play_event(),
        make_play_event(artist="Bo", length=100.2, ts=millis(1, 10) + 900),
        make_play_event(song="Beta", length=150.1, level="paid"),
        make_play_event(song="Unknown", userid="2"),
        make_play_event(page="Home", userid=""),
    ],
    3: [make_play_event(page="Home")],
    4: [make_play_event(userid=2, ts=millis(4), **GAMMA_TRACK), make_play_event()],
    5: [make_play_event(sessionid=None)],
    6: [make_play_event(ts=millis(62))],
    7: [make_play_event(ts=millis(7))],
}
FIRST, LAST = november(1), november(7)
EXPECTED_OUTCOMES = [
    (november(1), "exported", 5, "Alpha|300\nBeta|300"),
    (november(2), "load_failed", 0, None),
    (november(3), "gate_failed", 0, None),
    (november(4), "exported", 2, "Alpha|500\nBeta|300\nGamma|300"),
    (november(5), "load_failed", 0, None),
    (november(6), "gate_failed", 1, None),
    (november(7), "gate_failed", 1, None),
]


def get_log_path(settings: LoadSettings, day: int, prefix: str = "log_data") -> Path:
    return Path(settings.input_location, prefix, f"2018/11/{november(day)}-events.json")


def set_up_load_inputs(
    base_dir: Path, days=EVENTS_BY_DAY, catalog=CATALOG
) -> LoadSettings:
    locations = (str(base_dir / name) for name in ("input", "warehouse", "exports"))
    settings = LoadSettings(*locations, retry=RetryPolicy(delay_seconds=0))
    write_lines(
        base_dir / "input/log_json_path.json", [json.dumps({"jsonpaths": EVENT_PATHS})]
    )
    write_lines(base_dir / "input/song_data/A/songs.json", map(json.dumps, catalog))
    for day in days:
        write_lines(get_log_path(settings, day), map(log_line, EVENTS_BY_DAY[day]))
    return settings


def snapshot_tables(spark, settings: LoadSettings) -> dict:
    warehouse = Warehouse(spark, settings.warehouse_location)
    return {
        table.name: to_multiset(warehouse.read(table))
        for table in (*CORE_TABLES, SONG_POPULARITY)
    }


@pytest.fixture(scope="module")
def day_by_day(spark, tmp_path_factory):
    """Run a week of daily loads and return the settings and the errors raised, keyed by day."""
    settings = set_up_load_inputs(tmp_path_factory.mktemp("daily"))
    errors = {}
    for day in range(1, 8):
        try:
            run_daily_load(spark, settings, november(day))
        except DataError as error:
            errors[day] = error
    return settings, errors


def test_daily_load_exports_only_successful_dates(spark, day_by_day):
    settings, _ = day_by_day
    assert to_multiset(
        read_stored_outcomes(spark, settings, FIRST, LAST)
    ) == to_multiset(EXPECTED_OUTCOMES)
    exported = sorted(get_file_mtimes(settings.exports))
    assert exported == ["songpopularity_2018-11-01", "songpopularity_2018-11-04"]


def test_daily_load_reports_failure_reason(day_by_day):
    _, errors = day_by_day
    assert isinstance(errors[2], LoadRejectedError) and "no file" in str(errors[2])
    assert isinstance(errors[5], LoadRejectedError) and "songplay_id is null" in str(
        errors[5]
    )
    assert isinstance(errors[3], QualityCheckError) and errors[3].failures == [
        "users.has_rows: 0 rows"
    ]
    assert errors[7].failures == ["songplays.rule: 1 violating rows"]


def test_backfill_matches_daily_loads(spark, tmp_path, day_by_day):
    settings = set_up_load_inputs(tmp_path)
    run_backfill(spark, settings, FIRST, LAST)
    assert to_multiset(
        read_stored_outcomes(spark, settings, FIRST, LAST)
    ) == to_multiset(EXPECTED_OUTCOMES)
    assert snapshot_tables(spark, settings) == snapshot_tables(spark, day_by_day[0])


def test_interrupted_backfill_resumes_from_persisted_state(spark, tmp_path, day_by_day):
    settings = set_up_load_inputs(tmp_path)
    run_backfill(
        spark,
        settings,
        FIRST,
        LAST,
        days_per_batch=4,
        stop_before_export=november(4).__eq__,
    )
    partial_outcomes = [*EXPECTED_OUTCOMES[:3], (november(4), "started", 2, None)]
    assert to_multiset(
        read_stored_outcomes(spark, settings, FIRST, LAST)
    ) == to_multiset(partial_outcomes)
    first_day_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(tmp_path).items()
        if "11-01" in name
    }

    resumed_outcomes = run_backfill(
        spark.newSession(), settings, FIRST, LAST, resume=True
    )
    assert [outcome.day.day for outcome in resumed_outcomes] == [4, 5, 6, 7]
    assert first_day_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert to_multiset(
        read_stored_outcomes(spark, settings, FIRST, LAST)
    ) == to_multiset(EXPECTED_OUTCOMES)
    assert snapshot_tables(spark, settings) == snapshot_tables(spark, day_by_day[0])


def test_retry_after_committed_write_is_idempotent(spark, tmp_path, monkeypatch):
    settings = set_up_load_inputs(tmp_path)
    original_write = Warehouse.replace_partitions
    calls = []

    def flaky_write(*args):
        original_write(*args)
        calls.extend([args] * (args[1] == SONGPLAYS))
        if len(calls) < 3:
            raise ConnectionError

    monkeypatch.setattr(Warehouse, "replace_partitions", flaky_write)
    ranking_df = run_daily_load(spark, settings, FIRST)
    assert len(calls) == 3
    assert to_multiset(ranking_df) == to_multiset([(1, "Alpha", 300), (2, "Beta", 300)])


@pytest.mark.parametrize(
    ("error", "attempts"),
    [(OSError, 4), (LoadRejectedError, 1), (AnalysisException, 1), (TypeError, 1)],
)
def test_only_infrastructure_errors_are_retried_three_times(error, attempts):
    calls = []

    def fail():
        calls.append(None)
        raise error("failed")

    with pytest.raises(error):
        RetryPolicy(delay_seconds=0).run(fail)
    assert len(calls) == attempts


def test_rerun_with_null_song_ids_is_rejected_before_writing_star_tables(
    spark, tmp_path
):
    settings = set_up_load_inputs(tmp_path, days=[1])
    run_daily_load(spark, settings, FIRST)
    warehouse = Warehouse(spark, settings.warehouse_location)
    mtimes_before = [get_file_mtimes(warehouse.path(table)) for table in STAR_TABLES]

    set_up_load_inputs(
        tmp_path, days=[1], catalog=[song | {"song_id": None} for song in CATALOG]
    )
    with pytest.raises(LoadRejectedError, match="songs.songid is null"):
        run_daily_load(spark, settings, FIRST)
    with pytest.raises(LoadRejectedError, match="songs.songid is null"):
        run_bulk_load(spark, settings)
    (outcome,) = run_backfill(spark, settings, FIRST, FIRST)
    assert (outcome.status, outcome.earlier_export) == ("load_failed", "stands")
    assert "songs.songid is null" in outcome.detail
    assert [
        get_file_mtimes(warehouse.path(table)) for table in STAR_TABLES
    ] == mtimes_before


def test_daily_load_does_not_read_prior_facts_or_rewrite_prior_time_partitions(
    spark, tmp_path
):
    settings = set_up_load_inputs(tmp_path, days=[1, 4])
    run_daily_load(spark, settings, FIRST)
    warehouse = Warehouse(spark, settings.warehouse_location)
    time_partition_mtimes = get_file_mtimes(warehouse.partition_path(TIME, FIRST))
    for path in Path(warehouse.partition_path(SONGPLAYS, FIRST)).glob("*.parquet"):
        path.write_text("spoiled on purpose, so that any read would fail")
    ranking_df = run_daily_load(spark, settings, november(4))
    assert to_multiset(ranking_df) == to_multiset(
        [(1, "Alpha", 500), (2, "Beta", 300), (3, "Gamma", 300)]
    )
    assert (
        get_file_mtimes(warehouse.partition_path(TIME, FIRST)) == time_partition_mtimes
    )


def test_next_ranking_reflects_reload_rematch_and_catalog_update(spark, tmp_path):
    settings = set_up_load_inputs(tmp_path, days=[1, 4])
    run_daily_load(spark, settings, FIRST)
    write_lines(
        get_log_path(settings, 2, "log_resent"),
        [log_line(make_play_event(**GAMMA_TRACK))],
    )
    reload_dates(spark, settings, "log_resent/")

    updated_catalog = [
        song | {"title": "Delta"} if song["song_id"] == "s2" else song
        for song in CATALOG
    ]
    late_arriving_song = CATALOG[0] | {"song_id": "s6", "title": "Unknown"}
    set_up_load_inputs(
        tmp_path, days=[], catalog=[*updated_catalog, late_arriving_song]
    )
    steps = LoadSteps(spark, settings)
    assert rematch_unmatched_plays(steps.warehouse, steps.stage_catalog()) == [FIRST]
    ranking_df = run_daily_load(spark, settings, november(4)).select(
        "title", "total_duration"
    )
    expected = {"Gamma": 600, "Alpha": 400, "Beta": 300, "Unknown": 200, "Delta": 100}
    assert dict(ranking_df.collect()) == expected
    assert (
        steps.warehouse.read(TIME).count()
        == steps.warehouse.read(SONGPLAYS).count()
        == 8
    )


def test_restatement_matches_fresh_backfill_of_corrected_files(spark, tmp_path):
    corrections = {
        3: [make_play_event(ts=millis(3), **GAMMA_TRACK)],
        4: [make_play_event(ts=millis(62))],
        6: [],
        7: [make_play_event()],
    }
    settings = set_up_load_inputs(tmp_path / "restated")
    fresh_settings = set_up_load_inputs(tmp_path / "fresh")
    for day, events in corrections.items():
        write_lines(get_log_path(settings, day, "log_resent"), map(log_line, events))
        write_lines(get_log_path(fresh_settings, day), map(log_line, events))
    write_lines(get_log_path(settings, 1, "log_resent"), ["{"])
    run_concurrently(
        spark,
        [
            partial(run_backfill, spark, s, FIRST, LAST)
            for s in (settings, fresh_settings)
        ],
    )
    first_day_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(tmp_path).items()
        if "11-01" in name
    }

    export_mtimes = []
    for _ in range(2):
        report = restate_rankings(spark, settings, FIRST, LAST, "log_resent")
        assert (report.replaced, list(report.refused)) == (
            list(map(november, corrections)),
            [FIRST],
        )
        export_mtimes.append(get_file_mtimes(settings.exports))
    assert (
        export_mtimes[0] == export_mtimes[1]
        and first_day_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    outcomes = [
        to_multiset(read_stored_outcomes(spark, s, FIRST, LAST))
        for s in (settings, fresh_settings)
    ]
    assert outcomes[0] == outcomes[1] and snapshot_tables(
        spark, settings
    ) == snapshot_tables(spark, fresh_settings)
    assert not Path(settings.export_target(november(4))).exists()
    ledger_df = Warehouse(spark, settings.warehouse_location).rows_of("load_ledger")
    assert to_multiset(
        ledger_df.filter("earlier_export = 'withdrawn'").select("ds")
    ) == {(november(4),): 1}


def test_load_jobs_support_multiline_json(spark, tmp_path):
    settings = replace(set_up_load_inputs(tmp_path, days=[1]), multiline=True)
    for path in (get_log_path(settings, 1), tmp_path / "input/song_data/A/songs.json"):
        records = map(json.loads, path.read_text().splitlines())
        path.write_text("".join(json.dumps(record, indent=2) for record in records))
    (outcome,) = run_backfill(spark, settings, FIRST, FIRST)
    assert outcome.ranking == [(1, "Alpha", 300), (2, "Beta", 300)]
    assert to_multiset(run_daily_load(spark, settings, FIRST)) == to_multiset(
        outcome.ranking
    )


def test_rankings_include_facts_without_partition_date(spark, tmp_path):
    settings = set_up_load_inputs(tmp_path, days=[1])
    undated_play_sql = "SELECT 'key', TIMESTAMP_NTZ '2018-10-30', 9, 's5'"
    columns = "songplay_id, start_time, userid, songid"
    load(
        Warehouse(spark, settings.warehouse_location),
        SONGPLAYS,
        undated_play_sql,
        columns,
    )
    run_backfill(spark, settings, FIRST, FIRST)
    assert (
        read_stored_outcomes(spark, settings, FIRST, FIRST)
        .first()
        .export_text.endswith("Gamma|300")
    )


def test_bulk_load_deduplicates_across_files_and_preserves_facts_on_rejection(
    spark, tmp_path
):
    settings = set_up_load_inputs(tmp_path, days=[1, 4])
    run_bulk_load(spark, settings)
    warehouse = Warehouse(spark, settings.warehouse_location)
    row_counts = {table.name: warehouse.read(table).count() for table in STAR_TABLES}
    assert row_counts == {
        "songplays": 6,
        "users": 3,
        "songs": 5,
        "artists": 3,
        "time": 6,
    }

    mtimes_before = get_file_mtimes(warehouse.path(SONGPLAYS))
    write_lines(get_log_path(settings, 5), map(log_line, EVENTS_BY_DAY[5]))
    with pytest.raises(LoadRejectedError):
        run_bulk_load(spark, settings)
    assert get_file_mtimes(warehouse.path(SONGPLAYS)) == mtimes_before


def test_reload_overwrites_only_accepted_dates(spark, tmp_path):
    settings = set_up_load_inputs(tmp_path, days=[1, 4, 7])
    steps = LoadSteps(spark, settings)
    with pytest.raises(TableNotFoundError, match="staging_songs"):
        reload_dates(spark, settings, "log_data/")
    steps.stage_catalog()
    reload_dates(spark, settings, "log_data/")
    write_lines(
        get_log_path(settings, 1, "log_resent"),
        [log_line(make_play_event()), '{"page": "Nex'],
    )
    write_lines(
        get_log_path(settings, 2, "log_resent"),
        [log_line(make_play_event(**GAMMA_TRACK))],
    )
    write_lines(get_log_path(settings, 4, "log_resent"), [])

    reason = "not_one_object in log_resent/2018/11/2018-11-01-events.json"
    for _ in range(2):
        report = reload_dates(spark, settings, "log_resent/")
        assert report.replaced == [november(2), november(4)]
        assert report.refused == {FIRST: reason}
        play_days_df = steps.warehouse.read(SONGPLAYS).selectExpr("day(ds)")
        assert to_multiset(play_days_df) == {(1,): 5, (2,): 1, (7,): 1}


def test_events_key_does_not_zero_pad_month_directory():
    settings = LoadSettings("in", "out")
    assert settings.events_key(november(62)) == "log_data/2019/1/2019-01-01-events.json"
    assert (
        replace(settings, daily_events_key="{date:%Y%m%d}").events_key(FIRST)
        == "20181101"
    )
