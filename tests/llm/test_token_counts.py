"""Tests for token counts against exhaustive segmentation and a reference unigram tokenizer."""

import math
import random
from functools import cache

import pytest
import sentencepiece
from tokenizers import models

from playmart.llm.queries import COUNTING_TOKENIZER, tokenizer_file
from playmart.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    PreTokenTrie,
    count_tokens,
    read_unigram_model,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_edge_case_rows,
    words_of,
)
from tests.support import to_multiset

# "a" + "b" has the same probability as "ab", which creates ties; "c" occurs only within a longer piece.
PIECES = {
    "▁": -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "▁a": -2.5,
    "bab": -3.0,
    "abca": -5.0,
}


@cache
def best_cut(text: str) -> tuple[float, int]:
    """Return (cost, token count) for the lowest-cost segmentation, breaking ties by fewest tokens."""
    if not text:
        return 0.0, 0
    prefixes = [
        (piece, -log_prob, 1)
        for piece, log_prob in PIECES.items()
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        n_bytes = len(text[0].encode())
        prefixes.append((text[0], n_bytes * (5.0 + UNKNOWN_PENALTY), n_bytes))
    candidates = [
        (cost, count, best_cut(text[len(piece) :])) for piece, cost, count in prefixes
    ]
    return min((cost + rest[0], count + rest[1]) for cost, count, rest in candidates)


@pytest.mark.parametrize("trie_nodes", [20, 100_000])
def test_counts_match_optimal_segmentation(spark, trie_nodes):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbcé \n", k=rng.randrange(60))) for _ in range(200)]
    rows = with_edge_case_rows([*texts, "abca bab " * 100_000])
    for length in range(0, 5_001, 100):
        best_cut("x" * length)

    def reference_counts(text: str | None) -> tuple:
        segmentations = [best_cut(WORD_START + word) for word in words_of(text)]
        return (
            len(segmentations),
            sum(count for _, count in segmentations),
            -sum(cost for cost, _ in segmentations),
        )

    counts_df = count_tokens(
        create_documents_df(spark, rows), PIECES, trie_nodes=trie_nodes
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_shared_prefix_is_scored_once():
    trie = PreTokenTrie(PIECES)
    for pre_token in ("▁abab", "▁abba", "▁ab", "▁abab"):
        trie.insert(pre_token)
    assert len(trie) == len("▁abab") + len("ba")


def test_production_model_matches_reference_tokenizers():
    path = tokenizer_file(COUNTING_TOKENIZER)
    model = read_unigram_model(path)
    words = generate_words(random.Random(2), 3_000)
    assert sum(map(math.exp, model.values())) == pytest.approx(1)

    trie = PreTokenTrie(model)
    reference_model = models.Unigram(list(model.items()), 0, False)
    counts = [trie.insert(WORD_START + word)[1] for word in words]
    assert counts == [
        len(reference_model.tokenize(WORD_START + word)) for word in words
    ]
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        " ".join(words)
    )
    assert sum(counts) == pytest.approx(len(sentencepiece_ids), rel=0.1)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(create_documents_df(spark, []), PIECES).collect() == []
