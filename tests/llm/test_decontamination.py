"""Test benchmark matching against a brute-force comparison of every window with every item."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from playmart.llm.simhash import HammingIndex
from playmart.llm.words import Words
from tests.llm.support import (
    create_df_with_extra_columns,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_edge_case_rows,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


class TokenizedText:
    def __init__(self, text: str | None):
        words = Words.folded(pa.array([text], pa.string()))
        self.words = words.strings().to_pylist()
        signs = [
            [1 if int(h) >> bit & 1 else -1 for bit in range(64)]
            for h in words.hashes()
        ]
        weights = [[min(len(word.encode()), 6)] for word in self.words]
        self.votes = np.array(signs) * np.array(weights)

    def fingerprint(self, start: int, length: int) -> np.ndarray:
        return self.votes[start : start + length].sum(axis=0) > 0

    def shingles(self, start: int, length: int) -> Counter:
        return Counter(
            tuple(self.words[n : n + 3]) for n in range(start, start + length - 2)
        )


def brute_force_matches(
    rows: list[tuple], benchmark: list[tuple], config: MatchConfig
) -> list[tuple]:
    items = [(item_id, TokenizedText(text)) for item_id, text in set(benchmark)]
    items = [
        (item_id, item, len(item.words))
        for item_id, item in items
        if len(item.words) >= 3
    ]
    item_frequency = Counter(
        shingle for _, item, size in items for shingle in item.shingles(0, size)
    )
    matches = []
    for doc_id, text in rows:
        doc = TokenizedText(text)
        for item_id, item, size in items:
            item_shingles, candidates = item.shingles(0, size), []
            inverse_frequency = {
                shingle: len(items) // item_frequency[shingle]
                for shingle in item_shingles
            }
            for start in range(len(doc.words) - size + 1):
                distance = (
                    doc.fingerprint(start, size) != item.fingerprint(0, size)
                ).sum()
                if distance <= config.radius:
                    window_shingles = doc.shingles(start, size)
                    intersection, union = (
                        sum(
                            n * inverse_frequency.get(s, len(items)).bit_length()
                            for s, n in counts.items()
                        )
                        for counts in (
                            item_shingles & window_shingles,
                            item_shingles | window_shingles,
                        )
                    )
                    candidates.append((-intersection / union, start, distance))
            if candidates and -min(candidates)[0] >= config.min_similarity:
                neg_similarity, start, distance = min(candidates)
                matches.append(
                    (doc_id, item_id, start, size, distance, -neg_similarity)
                )
    return matches


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 1), (3, 4), (14, 5), (9, 3), (20, 21)]
)
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    queries = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for fingerprint in fingerprints
        for n_flips in (0, radius, radius, radius + 1)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius, blocks)
    distances = [
        (i, j, (a ^ b).bit_count())
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
    ]
    actual = zip(*index.search(np.array(queries, np.uint64)))
    assert sorted(actual) == [entry for entry in distances if entry[2] <= radius]


@pytest.mark.parametrize("shard_bytes", [40_000, 10**8])
def test_matches_equal_brute_force_reference(awkward_spark, shard_bytes):
    rng = random.Random(1)
    template = generate_words(rng, 8)
    items = [
        template[: rng.choice([0, 8])] + generate_words(rng, rng.randint(3, 30))
        for _ in range(12)
    ]
    items.append(["la", "la", "la", "la", "la", "de"])
    benchmark = list(enumerate(map(" ".join, items)))
    benchmark += [
        benchmark[0],
        (None, benchmark[1][1]),
        (20, None),
        (21, ""),
        (22, "one two"),
    ]

    def generate_contaminated_passage() -> list[str]:
        passage = apply_random_edits(rng, rng.choice(items), rng.randrange(5))
        return generate_words(rng, rng.choice([0, 9])) + passage

    texts = [
        " ".join(generate_contaminated_passage() + generate_contaminated_passage())
        for _ in range(60)
    ]
    item_fragments = [" ".join(items[2][:3]), " ".join(items[2][3:])]
    rows = with_edge_case_rows([" ".join(items[0] * 2), *texts, *item_fragments])
    matches_df = find_benchmark_items(
        create_documents_df(awkward_spark, rows),
        create_df_with_extra_columns(awkward_spark, BENCHMARK_SCHEMA, benchmark),
        shard_bytes=shard_bytes,
    )
    expected = brute_force_matches(rows, benchmark, MatchConfig())
    assert len({match[-1] for match in expected}) > 20
    assert to_multiset(matches_df) == to_multiset(expected)


def test_detects_perturbed_items_at_any_offset_and_keeps_clean_documents(spark):
    rng = random.Random(2)
    item = generate_words(rng, 40)
    filler = generate_words(rng, 300_000)
    texts = [
        " ".join(filler + item),
        " ".join(filler[:50]) + " “" + ",\n".join(item).upper() + "!”",
        " ".join(item[:20] + ["another"] + item[21:]),
        " ".join(rng.sample(item, len(item))),
        " ".join(filler[:50] + item[:8] + filler[50:99]),
    ]
    docs_df = create_documents_df(spark, with_edge_case_rows(texts))
    matches_df = find_benchmark_items(
        docs_df,
        create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))]),
    )
    report = contamination_report(docs_df, matches_df).collect()
    assert len(report) == docs_df.count()
    flagged = [
        (row.doc_id, row.item_id, row.first_word) for row in report if row.contaminated
    ]
    assert sorted(flagged) == [(0, 7, 300_000), (0, 7, 300_000), (1, 7, 50), (2, 7, 0)]
    assert to_multiset(drop_contaminated(docs_df, matches_df)) == to_multiset(
        docs_df.filter("doc_id > 2 OR doc_id IS NULL")
    )


def test_detects_truncated_items_and_short_items_with_two_substitutions(spark):
    rng = random.Random(3)
    long_items, short_items = (
        [generate_words(rng, size) for _ in range(50)] for size in (40, 16)
    )
    passages = [item[:28] for item in long_items]
    passages += [
        [*item[:4], "other", *item[5:10], "words", *item[11:]] for item in short_items
    ]
    passages += [generate_words(rng, 40) for _ in range(50)]
    texts = (
        " ".join(generate_words(rng, 30) + passage + generate_words(rng, 30))
        for passage in passages
    )
    benchmark_df = create_df_with_extra_columns(
        spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, long_items + short_items))
    )
    matches_df = find_benchmark_items(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert to_multiset(matches_df.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n in range(100)
    )


def test_returns_no_matches_when_either_input_is_empty(spark):
    sample_rows = [(1, "three short words")]
    for rows, items in (([], sample_rows), (sample_rows, [])):
        matches_df = find_benchmark_items(
            create_documents_df(spark, rows),
            create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, items),
        )
        assert matches_df.collect() == []
