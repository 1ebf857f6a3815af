"""SimHash fingerprints of word windows, and a multi-index for Hamming distance search."""

from itertools import combinations, pairwise

import numpy as np

from playmart.llm.arrays import parent_indices, concat_ranges

BITS = 64


def window_fingerprints(
    hashes: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> np.ndarray:
    """Return the SimHash of each window: the bitwise weighted majority of its word hashes.

    Windows must be sorted by both start and end. Votes are accumulated in one prefix sum over the
    covered words, so each window costs one subtraction regardless of its length.
    """
    ends = starts + lengths
    new_word_counts = np.minimum(np.diff(ends, prepend=0), lengths)
    covered = concat_ranges(ends - new_word_counts, new_word_counts)
    bits = np.unpackbits(hashes[covered].view(np.uint8)).reshape(-1, BITS).view(np.int8)
    votes = np.zeros((len(covered) + 1, BITS), np.int32)
    np.multiply(2 * bits - 1, weights[covered, None], out=votes[1:])
    np.cumsum(votes, axis=0, out=votes)
    end_offsets = np.cumsum(new_word_counts)
    return np.packbits(votes[end_offsets] > votes[end_offsets - lengths]).view(
        np.uint64
    )


class HammingIndex:
    """Finds all indexed fingerprints within ``radius`` bits (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``blocks``. If two differ in at most ``radius`` bits, then in some
    block they differ in at most ``radius // blocks``. Each block is indexed under every value
    within that distance, so a search needs one lookup per block and has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(BITS * n // blocks for n in range(blocks + 1)):
            bits, block_radius = [
                1 << bit for bit in range(low, high)
            ], radius // blocks
            flips = [
                sum(combo)
                for n in range(block_radius + 1)
                for combo in combinations(bits, n)
            ]
            mask = np.uint64(sum(bits))
            keys = ((fingerprints & mask)[:, None] ^ np.array(flips, np.uint64)).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(flips)).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of each distinct match."""
        pairs = []
        for mask, keys, postings in self._tables:
            starts = np.searchsorted(keys, queries & mask)
            sizes = np.searchsorted(keys, queries & mask, side="right") - starts
            query_idx = parent_indices(sizes)
            stored_idx = postings[concat_ranges(starts, sizes)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            pairs.append(
                query_idx[is_match] * len(self._fingerprints) + stored_idx[is_match]
            )
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._fingerprints)
        )
        return (
            query_idx,
            stored_idx,
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx]),
        )
