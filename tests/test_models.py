"""Tests for model quality on held-out data and model invariants on edge-case rows."""

from collections import defaultdict

import numpy as np
import pytest

from playmart.learning.churn import predict_churn_risk
from playmart.learning.embeddings import train_track_embeddings
from playmart.learning.forecast import forecast_hourly_plays
from playmart.learning.recommendations import recommend_tracks
from playmart.learning.segments import DAY_PARTS
from playmart.queries import graphs, models
from playmart.queries.workspace import read_staged_events
from playmart.sources.datasets import LISTEN_EVENTS
from tests.support import (
    to_multiset,
    connect_duckdb,
    create_table_df,
    millis,
    november,
    make_play_event,
)

CUTOFF_MS = models.LAST_WEEK.start_ms
TRACK_PLAYS_SQL = """
    SELECT DISTINCT * EXCLUDE (ds) FROM listen_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL"""
TRANSITIONS_SQL = f"""
    SELECT ts, [artist, song] AS track, lead([artist, song]) OVER (
        PARTITION BY sessionid ORDER BY ts, iteminsession NULLS FIRST, artist, song) AS next_track
    FROM ({TRACK_PLAYS_SQL}) WHERE sessionid IS NOT NULL"""


@pytest.fixture(scope="module")
def month(data_root) -> str:
    return str(data_root / "sf0.1")


def pairwise_auc(positive_scores, negative_scores) -> float:
    """Return ROC AUC: the fraction of pairs where the positive scores higher, counting ties as half."""
    return float(
        np.mean(
            np.sign(
                np.subtract.outer(np.array(positive_scores), np.array(negative_scores))
            )
            + 1
        )
        / 2
    )


def test_recommendations_outperform_popularity_baseline(spark, month):
    train_tracks = defaultdict(set)
    holdout_tracks = defaultdict(set)
    users_by_track = defaultdict(set)
    plays_sql = f"SELECT userid, artist, song, ts FROM ({TRACK_PLAYS_SQL}) WHERE userid IS NOT NULL"
    for userid, artist, song, ts in connect_duckdb(month).sql(plays_sql).fetchall():
        (train_tracks if ts < CUTOFF_MS else holdout_tracks)[userid].add((artist, song))
        if ts < CUTOFF_MS:
            users_by_track[artist, song].add(userid)
    recommendations = defaultdict(list)
    for row in sorted(models.track_recommendations(spark, month).collect()):
        recommendations[row.userid].append(row)

    assert recommendations.keys() == train_tracks.keys()
    popular_tracks = sorted(
        users_by_track, key=lambda track: (-len(users_by_track[track]), track)
    )
    hits = baseline_hits = 0
    for userid, rows in recommendations.items():
        tracks = {(row.artist, row.song) for row in rows}
        assert [row.place for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert (
            len(tracks) == 10
            and tracks <= users_by_track.keys()
            and not tracks & train_tracks[userid]
        )
        unplayed_tracks = [
            t
            for t in popular_tracks[: len(train_tracks[userid]) + 10]
            if t not in train_tracks[userid]
        ]
        hits += bool(tracks & holdout_tracks[userid])
        baseline_hits += bool(set(unplayed_tracks[:10]) & holdout_tracks[userid])
    assert hits > 2 * baseline_hits


def test_recommends_remaining_tracks_when_community_candidates_are_exhausted(spark):
    tracks_by_user = {1: range(12), 2: range(11), 3: [20], 4: [*range(12), 20]}
    plays = [
        make_play_event(
            userid=userid, artist=f"artist {track_id // 20}", song=str(track_id)
        )
        for userid, track_ids in tracks_by_user.items()
        for track_id in track_ids
    ]
    recommendations = defaultdict(set)
    for row in recommend_tracks(create_table_df(spark, LISTEN_EVENTS, plays)).collect():
        recommendations[row.userid].add(int(row.song))
    assert (recommendations[1], recommendations[2], recommendations[4]) == (
        {20},
        {11, 20},
        set(),
    )
    assert len(recommendations[3]) == 10 and 20 not in recommendations[3]


def test_churned_holdout_users_have_higher_risk_scores(spark, month):
    predictions = models.churn_prediction(spark, month).toPandas()
    cutoff = millis(16)
    expected = connect_duckdb(month).sql(
        f"""
        SELECT userid, userid % 5 = 0, count(*) FILTER (page = 'CancelDone') > 0
        FROM listen_events WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid
        HAVING min(ts) < {cutoff} AND count(*) FILTER (page = 'CancelDone' AND ts < {cutoff}) = 0"""
    )
    assert to_multiset(
        predictions.drop(columns="risk").itertuples(index=False)
    ) == to_multiset(expected.fetchall())
    assert predictions.risk.between(0, 1).all()
    risks_by_label = predictions[predictions.held_out].groupby("cancelled").risk
    assert (
        pairwise_auc(risks_by_label.get_group(True), risks_by_label.get_group(False))
        > 0.7
    )


def test_holdout_labels_do_not_leak_into_churn_training(spark):
    events = [
        make_play_event(userid=1),
        make_play_event(userid=5),
        make_play_event(userid=5, page="CancelDone", ts=millis(20)),
    ]
    risks_df = predict_churn_risk(
        create_table_df(spark, LISTEN_EVENTS, events), november(16)
    )
    assert to_multiset(risks_df) == to_multiset(
        [(1, False, False, 0.0), (5, True, True, 0.0)]
    )


def test_segments_are_compact_and_assign_listeners_to_nearest_centroid(spark, month):
    listeners = models.listener_segments(spark, month).toPandas()
    features = listeners[list(DAY_PARTS)].to_numpy()
    centroids = listeners.groupby("segment")[list(DAY_PARTS)].mean().to_numpy()
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), listeners.segment]
    assert len(centroids) == 4 and np.allclose(features.sum(axis=1), 1)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, month):
    forecast = (
        models.hourly_plays_forecast(spark, month).toPandas().sort_values("hour_start")
    )
    hour_offsets = connect_duckdb(month).sql(f"""
        SELECT (ts - {millis(1)}) // 3600000
        FROM (SELECT DISTINCT * EXCLUDE (ds) FROM listen_events)
        WHERE page = 'NextSong' AND ts >= {millis(1)} AND ts < {millis(31)}""")
    history, actual = np.split(
        np.bincount([h for (h,) in hour_offsets.fetchall()], minlength=720), [552]
    )
    assert forecast.actual_plays.tolist() == actual.tolist()
    mae = np.abs(forecast.forecast_plays - actual).mean()
    assert mae < 0.6 * np.abs(history.mean() - actual).mean()

    train_df = read_staged_events(spark, month).where(f"ts < {CUTOFF_MS}")
    train_only_forecast = forecast_hourly_plays(
        train_df, models.TRAINING_DAYS, models.LAST_WEEK
    ).toPandas()
    assert np.allclose(
        train_only_forecast.sort_values("hour_start").forecast_plays,
        forecast.forecast_plays,
    )


def test_track_embeddings_predict_unseen_transitions(spark, month):
    embeddings = train_track_embeddings(
        read_staged_events(spark, month).where(f"ts < {CUTOFF_MS}")
    ).collect()
    vectors = {(row.artist, row.song): np.array(row.vector) for row in embeddings}
    assert np.allclose(
        [np.linalg.norm(vector) for vector in vectors.values()], 1, atol=1e-5
    )

    unseen_transitions = connect_duckdb(month).sql(
        f"""
        SELECT least(track, next_track) AS a, greatest(track, next_track) AS b FROM ({TRANSITIONS_SQL})
        WHERE track != next_track GROUP BY a, b HAVING min(ts) >= {CUTOFF_MS} ORDER BY hash(a, b)"""
    )
    pairs = [(tuple(a), tuple(b)) for a, b in unseen_transitions.fetchall()]
    vector_pairs = np.array(
        [(vectors[a], vectors[b]) for a, b in pairs if a in vectors and b in vectors]
    )
    left = vector_pairs[:3000, 0]
    right = vector_pairs[:3000, 1]
    positive_scores, negative_scores = (
        (left * other).sum(axis=1) for other in (right, right[::-1])
    )
    assert pairwise_auc(positive_scores, negative_scores) > 0.8


def test_track_flow_rank_matches_exact_pagerank_on_edge_case_data(spark, odd_dir):
    transitions = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT track, next_track FROM ({TRANSITIONS_SQL})")
        .fetchall()
    )
    track_index = {
        track: n for n, track in enumerate({tuple(track) for track, _ in transitions})
    }
    transition_matrix = np.zeros((len(track_index), len(track_index)))
    for track, next_track in transitions:
        if next_track not in (None, track):
            transition_matrix[
                track_index[tuple(next_track)], track_index[tuple(track)]
            ] += 1
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    teleport_vector = np.full(len(track_index), 0.15 / len(track_index))
    expected = np.linalg.solve(
        np.eye(len(track_index)) - 0.85 * transition_matrix, teleport_vector
    )

    scores = {
        row[:2]: row.score for row in graphs.track_flow_rank(spark, odd_dir).collect()
    }
    assert scores == pytest.approx(
        {track: expected[n] for track, n in track_index.items()}, rel=1e-7
    )


def test_artist_communities_are_cohesive_and_balanced(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scenes = graphs.artist_scenes(spark, data_dir).toPandas().set_index("artist")
    assert scenes.index.is_unique
    edges = connect_duckdb(data_dir).sql("""
        SELECT DISTINCT userid, artist FROM listen_events
        WHERE page = 'NextSong' AND userid IS NOT NULL AND artist IS NOT NULL""")
    scenes_by_user = defaultdict(list)
    for userid, artist in edges.fetchall():
        scenes_by_user[userid].append(scenes.scene[artist])
    top_scene_edge_count = sum(
        max(map(user_scenes.count, user_scenes))
        for user_scenes in scenes_by_user.values()
    )
    assert top_scene_edge_count > 0.6 * scenes.listeners.sum()
    assert scenes.groupby("scene").listeners.sum().max() < 0.35 * scenes.listeners.sum()
    assert (scenes.scene_artists == scenes.scene.map(scenes.scene.value_counts())).all()
