"""Test the Jaccard join, signatures and prefix tree against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import prefix_tree
from playmart.llm.arrays import mix64
from playmart.llm.groups import find_min_reachable_nodes
from playmart.llm.jaccard_join import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    _assign_blocks,
    _with_shingles,
    jaccard_join,
    deduplicate_by_component,
)
from playmart.llm.prefix_tree import build_trie, find_similar_sets
from playmart.llm.shingle_sets import ShingleSets
from playmart.llm.sole_holders import count_exclusive_signatures
from playmart.llm.steps import working_space
from playmart.operators.frames import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_words,
    words_of,
)
from tests.support import to_multiset, get_executed_plan


def build_shingles(text: str | None, width: int) -> set:
    words = words_of(ascii_lower(text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    shingle_sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    return {
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate mixed-length near-duplicates, sliding windows, prefixes and shared-passage texts."""
    texts, shared_passage = [], generate_words(rng, 40)
    for size in (1, 2, 4, 7, 11, 17, 33, 66, 130, 260):
        base = generate_words(rng, size, longest=2)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 25))
            for _ in range(9)
        ]
    sequence = generate_words(rng, 200)
    texts += [sequence[start : start + 100] for start in range(0, 100, 4)]
    texts += [sequence[::-1][:size] for size in range(8, 44)]
    texts += [
        shared_passage + generate_words(rng, rng.randrange(30)) for _ in range(25)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent"), [(3, 90), (5, 80), (1, 30), (2, 100), (1, 1)]
)
def test_similar_sets_share_a_signature_and_trie_search_matches_brute_force(
    width, percent
):
    texts = generate_near_duplicates(random.Random(percent))
    texts = [text for text in texts if text]
    expected_pairs = brute_force_similar_pairs(texts, SimilarityConfig(width, percent))
    shingle_sets = ShingleSets.of(pa.array(texts), width)
    assert {
        (a, b)
        for a, neighbors in find_similar_sets(shingle_sets, percent)
        for b in neighbors
    } == expected_pairs
    for n_indexed in (0, 60, len(texts)):
        cross_pairs = {
            (a, b)
            for a, neighbors in find_similar_sets(shingle_sets, percent, n_indexed)
            for b in neighbors
        }
        assert cross_pairs == {(a, b) for a, b in expected_pairs if a < n_indexed <= b}

    views = shingle_sets.views(percent)
    signatures, view_indices = shingle_sets.signatures(views)
    signatures_by_view = {
        (set_id, size_class): (set(signatures[view_indices == n]), views.tolerances[n])
        for n, (set_id, size_class) in enumerate(zip(views.owners, views.classes))
    }
    for a, b in expected_pairs:
        size_class = int(
            min(shingle_sets.sizes[a], shingle_sets.sizes[b]) - 1
        ).bit_length()
        (sigs_a, tolerance_a), (sigs_b, tolerance_b) = (
            signatures_by_view[a, size_class],
            signatures_by_view[b, size_class],
        )
        assert sigs_a & sigs_b
        assert (
            len(sigs_a - sigs_b) <= tolerance_a and len(sigs_b - sigs_a) <= tolerance_b
        )


def test_trie_stores_shared_prefix_once():
    paths = [np.array(path) for path in ([1, 2, 3, 9], [1, 2], [1, 2, 3, 4, 5], [1, 2])]
    root = build_trie(paths, np.array([4, 2, 5, 3]))
    (branch_node,) = root.children
    assert (root.label.tolist(), root.ending, root.longest_rest) == ([1, 2], [1, 3], 3)
    assert (branch_node.label.tolist(), branch_node.smallest) == ([3], 4)
    assert sorted(child.label.tolist() for child in branch_node.children) == [
        [4, 5],
        [9],
    ]


def test_prunes_subtree_when_no_probe_can_match(monkeypatch):
    indexed_sets = [[*range(50), 100 + n, 101 + n] for n in range(30)]
    probe = list(range(40, 92))
    shingle_sets = ShingleSets(
        np.array([*indexed_sets, probe], np.uint64).ravel(), np.full(31, 52)
    )
    calls = []
    original_overlaps = prefix_tree._ProbeIndex.overlaps
    monkeypatch.setattr(
        prefix_tree._ProbeIndex,
        "overlaps",
        lambda *args: calls.append(args) or original_overlaps(*args),
    )
    assert list(find_similar_sets(shingle_sets, 80, 30)) == []
    assert len(calls) == 1


@pytest.mark.parametrize(
    ("similarity", "block_shingles", "count_links"),
    [
        (SimilarityConfig(3, 90), 10**6, True),
        (SimilarityConfig(), 900, True),
        (SimilarityConfig(), 300, False),
    ],
)
def test_join_matches_brute_force_reference(
    awkward_spark, similarity, block_shingles, count_links
):
    rng = random.Random(1)
    long_doc = generate_words(rng, 30_000)
    texts = generate_near_duplicates(rng) + [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 200)).upper(),
    ]
    texts += EDGE_CASE_TEXTS * 2 + [texts[0]] * 60
    edges = brute_force_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    expected = [
        (
            n,
            len(build_shingles(text, similarity.shingle_words)),
            component_ids[n],
            sum(n in e for e in edges),
        )
        for n, text in enumerate(texts)
    ]

    docs_df = create_documents_df(
        awkward_spark, [*enumerate(texts), (1, texts[1]), (2, ""), (None, texts[3])]
    )
    result_df = jaccard_join(
        docs_df, similarity, count_links=count_links, block_shingles=block_shingles
    )
    assert to_multiset(result_df) == to_multiset(
        row if count_links else row[:-1] for row in expected
    )
    deduplicated_df = deduplicate_by_component(docs_df, result_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(component_ids)
    )


def test_large_cluster_is_split_even_if_it_fits_one_task(scratch):
    sets_df = scratch.spark.range(2_050).selectExpr(
        "id AS doc_id", "id div 2000 AS cluster", "20L AS n_shingles"
    )
    blocks_df = _assign_blocks(
        sets_df.drop("cluster"), sets_df.drop("n_shingles"), BLOCK_SHINGLES, scratch
    )
    block_sizes = to_multiset(blocks_df.select("cluster", "block"))
    assert block_sizes.pop((1, 0)) == 50
    assert sum(block_sizes.values()) == 2_000 and max(block_sizes.values()) < 400


def test_splitting_large_cluster_preserves_all_edges(spark):
    rng = random.Random(3)
    base = generate_words(rng, 120)
    similarity = SimilarityConfig(3, 90)
    texts = [
        " ".join([*apply_random_edits(rng, base, rng.randrange(3)), str(n)])
        for n in range(400)
    ]
    expected = Counter(
        node for edge in brute_force_similar_pairs(texts, similarity) for node in edge
    )
    result_df = jaccard_join(
        create_documents_df(spark, list(enumerate(texts))), similarity
    )
    assert (
        dict(result_df.filter("n_links > 0").select("doc_id", "n_links").collect())
        == expected
    )


@pytest.mark.parametrize("expected_entries", [0, 1_000])
def test_counts_exclusive_signatures_at_any_partitioning_depth(spark, expected_entries):
    rng = random.Random(2)
    entries = [
        (rng.randrange(1, 30), rng.choice([0, rng.randrange(400)])) for _ in range(600)
    ]
    owners_by_signature = {
        signature: {owner for owner, s in entries if s == signature}
        for _, signature in entries
    }
    expected = Counter(
        min(owners) for owners in owners_by_signature.values() if len(owners) == 1
    )

    def extract_signatures(texts):
        owners, signatures = np.array(
            [text.split() for text in texts.to_pylist()], np.int64
        ).T
        return mix64(signatures), owners

    texts_df = create_documents_df(
        spark, [(None, f"{owner} {s}") for owner, s in entries]
    ).repartition(7)
    counts_df = count_exclusive_signatures(
        texts_df, extract_signatures, expected_entries, bucket_entries=70, fan_out=3
    )
    assert dict(counts_df.collect()) == expected


def test_bloom_filter_drops_non_candidate_texts_before_shuffle(awkward_spark):
    with working_space(awkward_spark) as scratch:
        df = awkward_spark.range(99).selectExpr(
            "id doc_id", "0L version", "1 copies", "'a' text"
        )
        texts_df = scratch.keep(df.drop("copies"))
        candidates_df = scratch.keep(df.drop("text").limit(3))
        assert "might_contain" in get_executed_plan(
            _with_shingles(candidates_df, texts_df, SimilarityConfig())
        )


@pytest.mark.parametrize("task_links", [3, 1_000])
def test_finds_component_minimum_in_distributed_and_single_task_modes(
    scratch, task_links
):
    edges = [(5, 9), (9, 2), (2, 7), (7, -1), (4, 4), (6, 8), (8, 6)]
    edges_df = create_small_df(scratch.spark, {"a": "bigint", "b": "bigint"}, edges)
    expected = {5: -1, 9: -1, 2: -1, 7: -1, -1: -1, 6: 6, 8: 6}
    assert (
        dict(find_min_reachable_nodes(edges_df, scratch, task_links).collect())
        == expected
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
