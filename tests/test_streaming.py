"""Tests that late events update stored rows and that crashes cause no data loss or duplicates."""

import datetime as dt
from itertools import count

import pytest

from playmart.functions.times import DAY_MS
from playmart.sources.datasets import LISTEN_EVENTS
from playmart.sources.store import ObjectStore
from playmart.streaming.adverts import ADVERT_UPGRADES, AdvertUpgradesJob
from playmart.streaming.events import read_event_stream
from playmart.streaming.job import NUM_DAY_PARTITIONS
from playmart.streaming.listeners import ListenerStateJob
from playmart.streaming.log_files import REFUSED_FILES, LogFilesJob
from playmart.streaming.monitor import QUALITY_REPORT, QualityMonitorJob
from playmart.streaming.spells import LISTENING_SPELLS, ListeningSpellsJob
from playmart.streaming.windows import PLAY_WINDOWS, SET_ASIDE_PLAYS, PlayWindowsJob
from playmart.warehouse.schema import SONGPLAYS, STAGING_SONGS
from tests.made_up import write_parquet
from tests.support import (
    EVENT_PATHS,
    to_multiset,
    get_file_mtimes,
    get_executed_plan,
    create_table_df,
    log_line,
    millis,
    november,
    make_play_event,
    write_lines,
)

NEW_DAY = 8


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def feed(warehouse, tmp_path):
    """Return a function that lands events and runs a new job instance until it catches up."""
    file_ids = count()

    def write_events_and_run(job_class, *events: dict) -> None:
        write_parquet(
            tmp_path / "landing" / f"{next(file_ids)}.parquet", LISTEN_EVENTS, events
        )
        source = read_event_stream(warehouse.spark, str(tmp_path / "landing"))
        job_class(source, warehouse, str(tmp_path / "checkpoint")).catch_up()

    return write_events_and_run


def make_crashing_job(job_class, after_writing: bool):
    class CrashingJob(job_class):
        def apply(self, changes):
            if after_writing:
                super().apply(changes)
            raise SimulatedCrash

    return CrashingJob


@pytest.mark.parametrize("after_writing", [False, True])
def test_counts_are_correct_after_crash_during_apply(feed, warehouse, after_writing):
    feed(QualityMonitorJob, make_play_event(), make_play_event(userid=None))
    with pytest.raises(SimulatedCrash):
        feed(
            make_crashing_job(QualityMonitorJob, after_writing),
            make_play_event(ts=None),
        )
    feed(QualityMonitorJob, make_play_event())
    required_rule_df = warehouse.read(QUALITY_REPORT).filter("rule_name = 'required'")
    assert to_multiset(required_rule_df) == to_multiset(
        [(november(1), "required", 4, 2, False)]
    )


def test_late_play_merges_sessions_across_days_despite_crash(feed, warehouse):
    start_ts, late_ts, end_ts = (
        millis(NEW_DAY, 0, minute) for minute in (-40, -10, 20)
    )
    feed(
        ListeningSpellsJob,
        make_play_event(ts=start_ts),
        make_play_event(ts=end_ts, length=None),
    )
    assert warehouse.read(LISTENING_SPELLS).select("day_slot").distinct().count() == 2
    with pytest.raises(SimulatedCrash):
        feed(
            make_crashing_job(ListeningSpellsJob, after_writing=True),
            make_play_event(ts=late_ts),
        )
    feed(ListeningSpellsJob, make_play_event(ts=start_ts, ds=november(30)))
    sessions = warehouse.read(LISTENING_SPELLS).drop("day_slot")
    assert to_multiset(sessions) == to_multiset([(1, start_ts, end_ts, 3, 400)])


def test_late_advert_updates_unattributed_upgrade(feed, warehouse):
    upgrade_ts = millis(NEW_DAY, 0, 10)
    advert_ts = millis(NEW_DAY, 0, -20)
    feed(
        AdvertUpgradesJob,
        make_play_event(page="UpgradeDone", ts=upgrade_ts),
        make_play_event(page="Advert", ts=advert_ts - 1),
    )
    assert to_multiset(warehouse.read(ADVERT_UPGRADES).drop("day_slot")) == to_multiset(
        [(1, upgrade_ts, None)]
    )
    feed(AdvertUpgradesJob, make_play_event(page="Advert", ts=advert_ts))
    assert to_multiset(warehouse.read(ADVERT_UPGRADES).drop("day_slot")) == to_multiset(
        [(1, upgrade_ts, advert_ts)]
    )


def test_future_timestamp_is_quarantined_without_dropping_other_plays(feed, warehouse):
    nov_5 = {"ds": november(5)}
    end_of_day_play = make_play_event(ts=millis(6) - 1, **nov_5)
    feed(
        PlayWindowsJob,
        end_of_day_play,
        make_play_event(ts=millis(62), **nov_5),
        make_play_event(ts=None, **nov_5),
    )
    feed(PlayWindowsJob, end_of_day_play)
    feed(
        PlayWindowsJob,
        make_play_event(ts=millis(3), **nov_5),
        make_play_event(ts=millis(3) - 1, **nov_5),
    )
    assert to_multiset(warehouse.read(PLAY_WINDOWS).select("plays")) == {(1,): 8}
    quarantined_df = warehouse.read(SET_ASIDE_PLAYS).select("ts", "song")
    assert to_multiset(quarantined_df) == to_multiset(
        (ts, "Alpha") for ts in (millis(62), None, millis(3) - 1)
    )


def test_out_of_order_dates_produce_same_windows(feed, warehouse):
    feed(PlayWindowsJob, make_play_event(ts=millis(20), ds=november(20)))
    feed(
        PlayWindowsJob,
        make_play_event(ts=millis(1)),
        make_play_event(ts=millis(1), ds=november(3)),
    )
    slide_interval = dt.timedelta(minutes=15)
    window_starts = [
        dt.datetime(2018, 11, day) - n * slide_interval
        for day in (1, 20)
        for n in range(4)
    ]
    windows = warehouse.read(PLAY_WINDOWS).drop("day_slot")
    assert to_multiset(windows) == to_multiset(
        (start, "free", 1, 200) for start in window_starts
    )
    assert warehouse.read(SET_ASIDE_PLAYS).count() == 0


def test_extending_long_session_reads_and_rewrites_only_nearby_partitions(
    feed, warehouse
):
    week_of_plays = [
        make_play_event(userid=2, ts=millis(1, 0, 30 * n)) for n in range(7 * 48)
    ]
    feed(
        ListeningSpellsJob,
        make_play_event(),
        make_play_event(ts=millis(8, 5)),
        *week_of_plays,
    )
    first_day_path = warehouse.partition_path(
        LISTENING_SPELLS, millis(1) // DAY_MS % NUM_DAY_PARTITIONS
    )
    mtimes_before = get_file_mtimes(first_day_path)
    plans = []

    class PlanCapturingJob(ListeningSpellsJob):
        def spells_of(self, days, changes):
            plans.append(get_executed_plan(super().spells_of(days, changes)))
            return super().spells_of(days, changes)

    feed(PlanCapturingJob, make_play_event(userid=2, ts=millis(8)))
    assert mtimes_before and get_file_mtimes(first_day_path) == mtimes_before
    assert (
        "PartitionFilters: [day_slot" in plans[0]
        and "PartitionFilters: []" not in plans[0]
    )
    sessions = warehouse.read(LISTENING_SPELLS).select("userid", "plays")
    assert to_multiset(sessions) == {(1, 1): 2, (2, 7 * 48 + 1): 1}


def test_single_event_does_not_rewrite_state_files_of_other_listeners(feed, warehouse):
    feed(ListenerStateJob, *(make_play_event(userid=n) for n in range(100)))
    mtimes_before = get_file_mtimes(warehouse.location)
    feed(ListenerStateJob, make_play_event(ts=millis(2), level="paid"))
    assert mtimes_before.items() <= get_file_mtimes(warehouse.location).items()
    assert to_multiset(warehouse.rows_of("listener_state").select("level")) == {
        ("free",): 99,
        ("paid",): 1,
    }


def test_log_files_load_once_without_overwriting_facts_from_other_jobs(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    existing_play = {"sessionid": 9, "ds": november(3)}
    warehouse.create_tables([STAGING_SONGS])
    warehouse.replace(
        SONGPLAYS, create_table_df(warehouse.spark, SONGPLAYS, [existing_play] * 5)
    )

    def restart_job() -> None:
        lines_df = ObjectStore(warehouse.spark, str(landing_dir)).arriving_lines()
        LogFilesJob(
            lines_df, warehouse, str(tmp_path / "checkpoint"), EVENT_PATHS
        ).catch_up()

    line_1, line_2, line_3 = (
        log_line(make_play_event(sessionid=session_id)) for session_id in (1, 2, 3)
    )
    write_lines(landing_dir / "a/2018-11-01.json", [line_1])
    write_lines(landing_dir / "a/undated.json", [line_3])
    restart_job()
    write_lines(landing_dir / "b/2018-11-01.json", [line_1, line_2])
    write_lines(landing_dir / "b/2018-11-03.json", [line_3])
    # These two files are intentionally invalid.
    write_lines(landing_dir / "c/2018-11-01.json", [line_3, "{"])
    write_lines(
        landing_dir / "d/2018-11-02.json", [line_3, log_line(make_play_event(ts=None))]
    )
    restart_job()

    assert to_multiset(warehouse.read(SONGPLAYS).select("sessionid")) == {
        (1,): 1,
        (2,): 1,
        (9,): 5,
    }
    assert sorted(row.reason for row in warehouse.read(REFUSED_FILES).collect()) == [
        "date_loaded_elsewhere in b/2018-11-03.json",
        "incomplete_play in d/2018-11-02.json",
        "no_date in a/undated.json",
        "not_one_object in c/2018-11-01.json",
    ]
    mtimes_before = get_file_mtimes(warehouse.location)
    restart_job()
    assert get_file_mtimes(warehouse.location) == mtimes_before
