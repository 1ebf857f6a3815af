"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

from playmart.queries import estimates
from tests.support import to_multiset, connect_duckdb


def test_approx_artist_listeners_within_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = connect_duckdb(data_dir).sql(
        """
        SELECT artist, period, count(DISTINCT userid)
        FROM (SELECT *, unnest([date_trunc('week', ds)::DATE::VARCHAR, 'all']) AS period
              FROM listen_events)
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL GROUP BY ALL"""
    )
    expected = {
        (artist, period): count for artist, period, count in exact_counts.fetchall()
    }
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_artist_listeners(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_approx_session_quantiles_within_rank_error_bound(awkward_spark, odd_dir):
    sessions = connect_duckdb(odd_dir).sql(
        """
        SELECT min(ds)::VARCHAR, max(ts) - min(ts) AS span FROM listen_events
        WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid ORDER BY span"""
    )
    durations = defaultdict(list)
    for day, duration in sessions.fetchall():
        durations[day].append(duration)
        durations["all"].append(duration)
    rows = estimates.approx_session_quantiles(awkward_spark, odd_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (period, pct, len(values))
        for period, values in durations.items()
        for pct in (50, 90, 99)
    )
    for period, pct, n, estimate in rows:
        min_rank = max(1, (pct - 1) * n // 100)
        max_rank = math.ceil((pct + 1) * n / 100)
        assert (
            durations[period][min_rank - 1]
            <= estimate
            <= durations[period][max_rank - 1]
        )


def test_approx_lookalike_accounts_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_pairs = connect_duckdb(data_dir).sql("""
        WITH heard AS (
            SELECT DISTINCT userid, artist, song FROM listen_events
            WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
        sized AS (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM heard QUALIFY n >= 10)
        SELECT a.userid, b.userid, count(*), count(*) / (max(a.n + b.n) - count(*)) AS similarity
        FROM sized a JOIN sized b USING (artist, song)
        WHERE a.userid < b.userid GROUP BY ALL HAVING similarity >= 0.5""")
    expected = to_multiset(exact_pairs.fetchall())
    actual = to_multiset(estimates.approx_lookalike_accounts(spark, data_dir))
    assert actual <= expected
    assert actual.total() >= 0.95 * expected.total() > 0
