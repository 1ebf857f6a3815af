"""Test shuffle and memory costs of the heaviest jobs using Spark's event log and synthetic data."""

import json
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from playmart.analytics import charts
from playmart.analytics.calendar import Period
from playmart.analytics.sessions import get_session_plays, track_transitions
from playmart.learning.embeddings import train_track_embeddings
from playmart.operators.frames import create_small_df
from playmart.operators.node_vectors import propagate_vectors, random_vectors
from playmart.operators.pagerank import pagerank
from playmart.sources.datasets import LISTEN_EVENTS
from playmart.warehouse.scratch import Scratch
from tests.support import (
    to_multiset,
    create_table_df,
    millis,
    november,
    make_play_event,
)


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session that plans small inputs like large ones: no auto-broadcast or coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def finished_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of each task run in the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def sum_shuffle_write_bytes(task_metrics: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )


def test_pagerank_shuffle_bytes_per_edge_are_bounded(cluster, tmp_path):
    rng, num_nodes = random.Random(1), 2_000
    edges = [
        (rng.randrange(1_900), rng.randrange(1_950), rng.randint(1, 9))
        for _ in range(8_000)
    ]
    edges += [edge for n in range(1, 1_000) for edge in ((0, n, 1), (n, 0, 2))]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[target, source] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = create_small_df(
        cluster, dict.fromkeys(("source", "target", "weight"), "bigint"), edges
    )
    with finished_tasks(cluster, tmp_path) as task_metrics:
        scores = dict(pagerank(cluster.range(num_nodes), edges_df).collect())
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-7)
    assert 0 < sum_shuffle_write_bytes(task_metrics) < 600 * len(edges)


@pytest.mark.parametrize("copies", [1, 30_000])
def test_duplicate_plays_do_not_add_transitions(cluster, copies):
    rng = random.Random(2)
    songs = [rng.choice("abcde") for _ in range(10_000)]
    plays = [
        make_play_event(song=song, ts=millis(1, minute=7 * n))
        for n, song in enumerate(songs)
    ]
    events_df = create_table_df(
        cluster, LISTEN_EVENTS, plays + plays[::3] + [plays[9]] * copies
    )
    transition_counts = Counter(pair for pair in pairwise(songs) if pair[0] != pair[1])
    expected = [(*pair, count) for pair, count in transition_counts.items()]
    assert to_multiset(
        track_transitions(get_session_plays(events_df), "song")
    ) == to_multiset(expected)


def test_trailing_charts_limit_replicated_counts_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(charts, "COUNTS_PER_TASK", 2_100, raising=False)
    plays = [make_play_event(song=f"{n:04}") for n in range(6_000)] + [
        make_play_event(song="5999", ts=millis(0))
    ]
    events_df = create_table_df(spark, LISTEN_EVENTS, plays)
    chart_df = charts.trailing_top_tracks(events_df, Period(november(1), november(1)))
    with finished_tasks(spark, tmp_path) as task_metrics:
        actual = to_multiset(chart_df.select("place", "song", "plays"))
    assert actual == to_multiset(
        [(1, "5999", 2)] + [(n + 2, f"{n:04}", 1) for n in range(9)]
    )
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )
    assert 7 * max_records_read < 1.5 * 2_100


def test_track_embedding_shuffle_bytes_per_play_are_bounded(cluster, tmp_path):
    rng = random.Random(3)
    tracks = [(str(rng.randrange(200)), str(rng.randrange(20))) for _ in range(20_000)]
    plays = [
        make_play_event(
            artist=artist, song=song, sessionid=n // 20, ts=millis(1, minute=n % 20)
        )
        for n, (artist, song) in enumerate(tracks)
    ]
    with finished_tasks(cluster, tmp_path) as task_metrics:
        embeddings = train_track_embeddings(
            create_table_df(cluster, LISTEN_EVENTS, plays)
        ).collect()
    assert to_multiset(row[:2] for row in embeddings) == to_multiset(set(tracks))
    assert 0 < sum_shuffle_write_bytes(task_metrics) < 500 * len(plays)


def test_propagation_matches_weighted_mean_with_shared_vectors_and_hub_node(cluster):
    rng, num_nodes = random.Random(4), 2_000
    edges = [
        (rng.randrange(1_900), rng.randrange(1_900), rng.randint(1, 9))
        for _ in range(4_000)
    ]
    edges += [(n, 0, 3) for n in range(1_500)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        if source != target:
            adjacency[[source, target], [target, source]] += weight
    degrees = np.maximum(adjacency.sum(axis=0), 1)
    ppmi_weights = np.log(
        np.maximum(adjacency * adjacency.sum() / np.outer(degrees, degrees), 1)
    ) + np.eye(num_nodes)
    shared_vectors_df = random_vectors(cluster.range(50), ["x", "y", "z"])
    weighted_sums = (
        ppmi_weights
        @ np.array(sorted(shared_vectors_df.collect()))[np.arange(num_nodes) % 50, 1:]
    )

    edges_df = create_small_df(
        cluster, dict.fromkeys(("source", "target", "weight"), "bigint"), edges
    )
    with Scratch(cluster) as scratch:
        propagated_df = propagate_vectors(
            cluster.range(num_nodes),
            edges_df,
            shared_vectors_df,
            scratch,
            source_id="id % 50",
        )
        actual = np.array(sorted(propagated_df.collect()))[:, 1:]
    assert np.allclose(
        actual,
        weighted_sums / np.linalg.norm(weighted_sums, axis=1, keepdims=True),
        atol=1e-6,
    )
