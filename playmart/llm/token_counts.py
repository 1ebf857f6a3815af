"""Token counts under a unigram model, using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix doesn't depend on what follows it. So each task inserts its
distinct pre-tokens into a trie, computes the forward (Viterbi) score once per node, and reads a
pre-token's count at its terminal node. Counts are then summed per document, with no shuffle.
"""

import math
from collections.abc import Mapping

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from playmart.llm.arrays import list_sums
from playmart.llm.batches import (
    map_text_batches,
    select_id_and_text,
    broadcast_with_code,
)
from playmart.llm.words import Words

WORD_START = "▁"
TRIE_NODES = 600_000

# Costs are fixed-point integers with this many units per nat, so that ties are exact.
COST_UNITS = 2**16
# An out-of-vocabulary character costs this many nats per byte more than the rarest piece.
UNKNOWN_PENALTY = 10

# A score packs a cost with a token count in its low bits, so ties go to fewer tokens.
_COUNT_BITS = 32
_CODE_POINT_BITS = 21
_SLICE_BYTES = 4 * 2**20


def read_unigram_model(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    Unigram models store log-probabilities directly. BPE models store integer ranks, which are
    converted using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        n for n in range(len(model)) if not any(check(n) for check in special_checks)
    ]
    scores = {model.id_to_piece(n): model.get_score(n) for n in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}


class PreTokenTrie:
    """A trie of pre-tokens that caches the best segmentation score of each prefix."""

    def __init__(
        self, log_probabilities: Mapping[str, float], max_nodes: int = TRIE_NODES
    ):
        # Every suffix of a piece is a key, so the backward scan can stop at the first miss.
        self._endings = {
            piece[n:]: 0 for piece in log_probabilities for n in range(len(piece))
        }
        self._endings.update(
            {piece: _encode_score(value) for piece, value in log_probabilities.items()}
        )
        self._unknown_byte = _encode_score(
            min(log_probabilities.values(), default=0) - UNKNOWN_PENALTY
        )
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._forward = [0]

    def __len__(self) -> int:
        """Return the number of cached prefixes."""
        return len(self._children)

    def insert(self, pre_token: str) -> tuple[int, int]:
        """Insert a pre-token and return its cost and token count. A full trie is reset first."""
        if len(self._children) >= self._max_nodes:
            self._children, self._forward = {}, [0]
        children, forward = self._children, self._forward
        node, prefix_scores = 0, [0]
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(forward)
                forward.append(self._best_step(pre_token, prefix_scores))
            prefix_scores.append(forward[node])
        return divmod(prefix_scores[-1], 1 << _COUNT_BITS)

    def _best_step(self, pre_token: str, prefix_scores: list[int]) -> int:
        """Compute the best score of the next prefix from the scores of all shorter prefixes."""
        end = len(prefix_scores)
        suffix_scores = self._endings
        char = pre_token[end - 1]
        best = prefix_scores[-1] + (
            suffix_scores.get(char) or self._unknown_byte * len(char.encode())
        )
        for start in range(end - 2, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            if piece_score and prefix_scores[start] + piece_score < best:
                best = prefix_scores[start] + piece_score
        return best


def count_tokens(
    docs: DataFrame,
    log_probabilities: Mapping[str, float],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    trie_nodes: int = TRIE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each row.

    Text is split on ASCII whitespace into pre-tokens of any length, each prefixed with the
    word-start marker. Each gets its most probable segmentation, with ties going to the fewest
    pieces. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Null and empty texts
    have no tokens, duplicate rows are counted separately, and other columns are ignored.
    ``trie_nodes`` bounds memory per task and does not affect the result.
    """
    model = broadcast_with_code(docs.sparkSession, dict(log_probabilities))

    def init_task():
        trie = PreTokenTrie(model.value, trie_nodes)

        def count_batch(texts):
            words = Words.between_spaces(texts)
            encoded = words.strings().dictionary_encode()
            word_scores = (
                trie.insert(WORD_START + word)
                for word in encoded.dictionary.to_pylist()
            )
            costs, counts = np.fromiter(word_scores, np.dtype((np.int64, 2))).T
            word_ids = encoded.indices.to_numpy()
            offsets = words.offsets
            return {
                "n_pre_tokens": words.counts,
                "n_tokens": list_sums(counts[word_ids], offsets),
                "log_probability": -list_sums(costs[word_ids], offsets) / COST_UNITS,
            }

        return count_batch

    ddl = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    texts = select_id_and_text(docs, id_column, text_column)
    return map_text_batches(texts, init_task, ddl, _SLICE_BYTES)


def _encode_score(log_probability: float) -> int:
    return round(-log_probability * COST_UNITS) << _COUNT_BITS | 1
