"""Tests that compare the generic operators with brute-force results on small, skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pytest

from playmart.operators import cooccurrence, copies, similar_sets, skew
from playmart.operators.communities import detect_item_communities
from playmart.operators.components import connected_components
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import create_small_df
from playmart.operators.ids import add_global_row_number
from playmart.operators.kmeans import assign_clusters
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import top_groups
from playmart.operators.sequences import build_value_intervals, with_next_time
from playmart.warehouse.scratch import Scratch
from tests.support import to_multiset, edits_between, get_executed_plan


@pytest.fixture
def numbers(awkward_spark):
    def create_bigint_df(columns: str, rows):
        return create_small_df(
            awkward_spark, dict.fromkeys(columns.split(), "bigint"), list(rows)
        )

    return create_bigint_df


@pytest.fixture
def many_tasks(spark):
    """Return a session with eight uncoalesced shuffle partitions to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_skewed_join_inputs(session):
    left_df = session.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 900, 1)) AS key"
    )
    right_df = session.range(600).selectExpr("id % 400 AS key", "id AS value")
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(many_tasks, how):
    left_df, right_df = make_skewed_join_inputs(many_tasks)
    joined_df = skew.spread_join(left_df, right_df, ["key"], how, spread_by=["id"])
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(many_tasks):
    left_df, right_df = make_skewed_join_inputs(many_tasks)
    joined_df = skew.spread_join(
        left_df, right_df.filter("value < 400"), ["key"], "left", spread_by=["id"]
    )
    rows_per_partition = to_multiset(joined_df.selectExpr("spark_partition_id()"))
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def test_small_right_side_is_broadcast_without_salting(spark):
    left_df, right_df = make_skewed_join_inputs(spark)
    plan = get_executed_plan(
        skew.spread_join(left_df, right_df, ["key"], "left", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "join_lane" not in plan


@pytest.mark.parametrize("spread", [False, True])
def test_copies_are_numbered_across_blocks(numbers, monkeypatch, spread):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 4)
    counts = (1, 4, 5, 11)
    numbered_df = copies.explode_numbered_copies(
        numbers("n", [(n,) for n in counts]), "n", spread
    )
    assert to_multiset(numbered_df) == to_multiset(
        (n, copy_no) for n in counts for copy_no in range(n)
    )


def test_rows_are_numbered_across_partitions(many_tasks):
    unsorted_df = many_tasks.range(5_000).selectExpr("id * 7919 % 5000 AS value")
    with Scratch(many_tasks) as scratch:
        assert to_multiset(
            add_global_row_number(unsorted_df, ["value"], scratch)
        ) == to_multiset((n, n) for n in range(5_000))


def make_skewed_events() -> list[tuple[int, int, int]]:
    """Return sorted ``(key, ts, value)`` rows. Key 0 has most rows, nearly all within one hour."""
    rng = random.Random(5)
    burst_events = [(0, ts) for ts in rng.sample(range(3_600_000, 3_900_000), 3_000)]
    sparse_events = [
        (rng.randrange(4), ts) for ts in rng.sample(range(-(10**8), 10**8), 300)
    ]
    return sorted(
        (key, ts, rng.choice([1, 1, 1, 2]))
        for key, ts in {*burst_events, *sparse_events}
    )


def test_with_next_time_crosses_time_buckets_and_balances_partitions(many_tasks):
    rows = make_skewed_events()
    events_df = create_small_df(
        many_tasks, dict.fromkeys(["key", "ts", "value"], "bigint"), 2 * rows
    )
    result_df = with_next_time(events_df, "key")
    expected = [
        (*row, next_row[1] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*rows, (9,)])
    ]
    assert to_multiset(result_df) == to_multiset(2 * expected)
    rows_per_partition = to_multiset(
        result_df.filter("next_ts > ts").selectExpr("spark_partition_id()")
    )
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def test_value_intervals_are_merged_across_time_buckets(numbers):
    rows = make_skewed_events()
    expected = []
    for key, key_rows in groupby(rows, itemgetter(0)):
        starts = [
            (value, next(run)[1]) for value, run in groupby(key_rows, itemgetter(2))
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [(key, n + 1, *starts[n], end) for n, end in enumerate(ends)]
    intervals_df = build_value_intervals(numbers("key ts value", rows), "key", "value")
    assert to_multiset(intervals_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("group", "measure"), list(product(["shop", "brand"], ["paid", "price"]))
)
def test_top_groups_accepts_group_and_measure_from_fact_or_dimension(
    numbers, group, measure
):
    rng = random.Random(1)
    sales, items = (
        [dict(zip(columns, rng.choices([None, 1, 1, 2, 3, 4], k=3))) for _ in range(40)]
        for columns in (("key", "shop", "paid"), ("key", "brand", "price"))
    )
    totals = Counter()
    for sale, item in product(sales, items):
        if sale["key"] is not None and sale["key"] == item["key"]:
            totals[(sale | item)[group]] += (sale | item)[measure] or 0
    fact_df = numbers("key shop paid", (tuple(sale.values()) for sale in sales))
    dimension_df = numbers("key brand price", (tuple(item.values()) for item in items))
    ranking_df = top_groups(fact_df, dimension_df, "key", group, measure, size=3)
    expected = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0] or 9))[:3]
    assert to_multiset(ranking_df) == to_multiset(
        (rank, *entry) for rank, entry in enumerate(expected, start=1)
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("a\U0001f3b5", repeat=length)
    ]
    left_df, right_df = (
        create_small_df(spark, {name: "string"}, [(t,) for t in texts]) for name in "ab"
    )
    pairs_df = edit_distance_join(left_df, right_df, [], "a", "b", max_edits).distinct()
    all_pairs = ((a, b, edits_between(a, b)) for a, b in product(texts, texts))
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in all_pairs if pair[2] <= max_edits
    )


def test_connected_components_on_chain_star_and_pair(spark):
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 260)]
    edges += [(300, 301), (301, 300), (400, 400)]
    nodes_by_component = defaultdict(set)
    edges_df = create_small_df(spark, {"a": "int", "b": "int"}, edges)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(101)),
        set(range(200, 260)),
        {300, 301},
    ]


def test_pagerank_matches_exact_solution_with_hub_rank_sink_and_dangling_nodes(
    numbers, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 4)
    num_nodes, damping = 16, 0.6
    edges = [(0, n, n) for n in range(1, 12)] + [(n, 0, 1) for n in range(1, 8)]
    edges += [(8, 12, 2), (12, 13, 1), (13, 12, 1)]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[target, source] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )

    nodes_df = numbers("id", [(n,) for n in range(num_nodes)])
    scores_df = pagerank(nodes_df, numbers("source target weight", edges), damping)
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-7
    )


def test_recovers_planted_communities_despite_hub_item(numbers, scratch):
    rng = random.Random(2)
    edges = [(member, 999) for member in range(120)]
    for member in range(120):
        edges += [
            (member, member % 4 * 100 + item) for item in rng.sample(range(12), 7)
        ]
    communities_df = detect_item_communities(
        numbers("member item", edges), scratch
    ).filter("item != 999")
    label_pairs = {(row.item // 100, row.community) for row in communities_df.collect()}
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 4


def test_community_detection_converges_to_local_modularity_optimum(numbers, scratch):
    rng = random.Random(5)
    edges = {
        (n, (n // 3 + rng.randrange(9)) % 50) for n in range(150) for _ in range(4)
    }
    communities_df = detect_item_communities(numbers("member item", edges), scratch)
    item_labels = dict(communities_df.select("item", "community").collect())

    def find_best_moves(pairs: list[tuple], fixed_labels: dict) -> dict:
        volumes = Counter(fixed_labels[b] for _, b in pairs)
        degrees = Counter(a for a, _ in pairs)
        candidates = defaultdict(list)
        for (a, community), edge_count in Counter(
            (a, fixed_labels[b]) for a, b in pairs
        ).items():
            candidates[a].append(
                (edge_count - degrees[a] * (volumes[community] / len(pairs)), community)
            )
        return {a: max(moves) for a, moves in candidates.items()}

    member_moves = find_best_moves(list(edges), item_labels)
    item_moves = find_best_moves(
        [edge[::-1] for edge in edges], {m: move[1] for m, move in member_moves.items()}
    )
    assert sum(s for s, _ in item_moves.values()) == pytest.approx(
        sum(s for s, _ in member_moves.values())
    )


def brute_force_nearest_neighbors(baskets: list[list[int]]) -> list[tuple]:
    baskets_by_item, expected = defaultdict(set), []
    for basket_id, items in enumerate(baskets):
        for item in items:
            baskets_by_item[item].add(basket_id)
    for item, item_baskets in baskets_by_item.items():
        neighbors = [
            (
                other,
                len(item_baskets & other_baskets),
                len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(item_baskets & other_baskets) >= 2
        ]
        top_neighbors = sorted(
            neighbors, key=lambda neighbor: (-neighbor[2], neighbor[0])
        )[:5]
        expected += [
            (item, rank, *neighbor)
            for rank, neighbor in enumerate(top_neighbors, start=1)
        ]
    return expected


@pytest.mark.parametrize("large_sizes", [[110, 90, 70, 30, 12], [60] * 70])
def test_top_cooccurring_items_are_exact_without_enumerating_all_pairs(
    numbers, scratch, monkeypatch, large_sizes
):
    monkeypatch.setattr(cooccurrence, "TILE_ROWS", 32)
    monkeypatch.setattr(cooccurrence, "GROUP_ITEMS", 16)
    candidate_dfs = []
    for name in ("pairs_in_tiles", "unmet_candidates"):

        def record_candidates(*args, original=getattr(cooccurrence, name)):
            candidate_dfs.append(original(*args))
            return candidate_dfs[-1]

        monkeypatch.setattr(cooccurrence, name, record_candidates)

    rng = random.Random(3)
    sizes = [*large_sizes, *rng.choices(range(1, 9), k=60)]
    baskets = [rng.sample(range(120 if size > 8 else 45), size) for size in sizes]
    basket_items_df = numbers(
        "basket item", ((n, i) for n, items in enumerate(baskets) for i in items)
    )
    result_df = cooccurrence.find_top_cooccurring_items(basket_items_df, scratch)
    assert to_multiset(result_df) == to_multiset(brute_force_nearest_neighbors(baskets))
    naive_pair_count = sum(size * (size - 1) // 2 for size in sizes)
    assert sum(df.count() for df in candidate_dfs) < 0.6 * naive_pair_count


def test_splitting_oversized_buckets_preserves_similar_pairs(
    numbers, scratch, monkeypatch
):
    rng = random.Random(4)
    pools = [range(start, start + 16) for start in range(0, 100, 20)]
    sets = [{0, 1, 2, *rng.sample(pools[owner % 5], 9)} for owner in range(60)]
    true_pairs = to_multiset(
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(60), 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    )
    owner_items_df = numbers(
        "owner item", ((n, item) for n, items in enumerate(sets) for item in items)
    )
    actual_pairs = to_multiset(similar_sets.find_similar_sets(owner_items_df, scratch))
    assert (
        actual_pairs <= true_pairs
        and actual_pairs.total() >= 0.95 * true_pairs.total() > 50
    )

    monkeypatch.setattr(similar_sets, "CROWDED_BUCKET", 1)
    assert (
        to_multiset(similar_sets.find_similar_sets(owner_items_df, scratch))
        == actual_pairs
    )


@pytest.mark.parametrize(("values", "clusters"), [([1, 1, 2, 3, 3], 3), ([5, 5, 6], 2)])
def test_kmeans_avoids_empty_clusters_when_possible(numbers, values, clusters):
    points_df = numbers("x", [(value,) for value in values])
    assignments = set(
        to_multiset(assign_clusters(points_df, ["x"], [[0], [100], [200]]))
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_kmeans_raises_when_not_converged(numbers):
    with pytest.raises(RuntimeError, match="not converged"):
        assign_clusters(numbers("x", [(1,), (50,)]), ["x"], [[0], [100]], max_passes=1)
