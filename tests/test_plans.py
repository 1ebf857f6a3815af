"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.queries import maintenance, quality, reports, staging, star
from playmart.queries.workspace import read_staged_catalog, read_staged_events
from playmart.sources.datasets import LISTEN_EVENTS, PRIOR_PLAYS, read_dataset
from playmart.star.facts import songplays
from playmart.star.popularity import song_popularity
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.loading import missing_required_predicate
from playmart.warehouse.schema import SONGPLAYS
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_table_df,
    november,
    make_play_event,
)


@pytest.fixture(scope="module")
def session(spark):
    plan_session = spark.newSession()
    plan_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return plan_session


@pytest.mark.parametrize(
    "query",
    [
        star.fact_songplays,
        staging.stage_loss_audit,
        quality.load_reconciliation,
        maintenance.fuzzy_catalog_match,
        reports.active_listeners,
        reports.skip_rates,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(session, odd_dir, query):
    plan = get_executed_plan(query(session, odd_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)


def test_rankings_apply_limit_before_shuffle(session, odd_dir):
    events = read_staged_events(session, odd_dir)
    catalog = read_staged_catalog(session, odd_dir)
    assert "TakeOrderedAndProject" in get_executed_plan(
        song_popularity(events, catalog)
    )
    per_date_plan = get_executed_plan(song_popularity(events, catalog, per=["ds"]))
    assert re.search("WindowGroupLimit.*Partial", per_date_plan)


def test_deduplication_does_not_shuffle_unused_text_columns(session, odd_dir):
    plan = get_executed_plan(star.dim_time(session, odd_dir))
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert shuffles and not any("useragent" in shuffle for shuffle in shuffles)


def test_fact_build_shuffles_plays_once(session, data_root):
    plan = get_executed_plan(star.dim_time(session, str(data_root / "sf0.01")))
    assert len(re.findall("Exchange hashpartitioning.*join_lane", plan)) == 2
    assert not re.search("Exchange hashpartitioning.*fingerprint", plan)


def test_heavily_duplicated_events_are_deduplicated_before_shuffle(session, data_root):
    data_dir = str(data_root / "sf0.01")
    events = read_staged_events(session, data_dir)
    catalog = read_staged_catalog(session, data_dir)
    extra_event = create_table_df(session, LISTEN_EVENTS, [make_play_event()])
    duplicates = extra_event.selectExpr(
        "*", "explode(sequence(1, 10000)) AS copy"
    ).drop("copy")
    facts = songplays(events.union(duplicates), catalog)
    assert re.search("Exchange hashpartitioning.*fingerprint", get_executed_plan(facts))
    assert to_multiset(facts) == to_multiset(
        songplays(events.union(extra_event), catalog)
    )


def test_scans_prune_columns_and_push_down_filters(session, odd_dir):
    plan = get_executed_plan(reports.active_listeners(session, odd_dir))
    assert (
        "ReadSchema: struct<level:string,page:string,ts:bigint,userid:bigint>" in plan
    )
    assert "EqualTo(page,NextSong)" in plan and "LessThan(ts," in plan


def test_required_value_check_is_pushed_down_to_scan(session, odd_dir):
    plan = get_executed_plan(
        star.fact_songplays(session, odd_dir).where(
            missing_required_predicate(SONGPLAYS)
        )
    )
    assert re.search(r"DataFilters: \[[^\]]*isnull\(userid", plan)


def test_daily_run_prunes_later_partitions(session, odd_dir, tmp_path):
    steps = LoadSteps(session, LoadSettings(odd_dir, str(tmp_path)))
    steps.warehouse.replace(SONGPLAYS, read_dataset(session, odd_dir, PRIOR_PLAYS))
    refresh_summaries(steps.warehouse)
    plan = get_executed_plan(steps.play_counts_up_to(november(1)))
    assert re.search(r"PartitionFilters: \[[^\]]*<= 2018-11-01", plan)
