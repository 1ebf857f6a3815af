"""Jaccard similarity join between two blocks of sorted sets, using a prefix tree.

One block is stored in a path-compressed trie. All sets of the other block (the probes) traverse it
together, each accumulating its overlap, so a prefix shared by many stored sets is counted once. A
probe is pruned from a subtree when the remaining lengths on both sides can no longer reach the
required overlap, and a subtree with no active probes is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from playmart.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from playmart.llm.shingle_sets import ShingleSets


@dataclass
class Node:
    """A trie node. ``label`` holds the shingles on the edge from the parent, and ``ending`` the
    indices of the sets that end here. Over all sets in the subtree, ``smallest`` is the minimum set
    size and ``longest_rest`` the maximum number of remaining shingles."""

    label: np.ndarray
    ending: list[int]
    smallest: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


def find_similar_sets(
    sets: ShingleSets, percent: int, n_stored: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each stored set that has matches, along with the indices of its matches.

    A match has a Jaccard similarity of at least ``percent``. The first ``n_stored`` sets are stored
    and the rest are probes. The default is a self-join, which reports each pair once, under its
    lower index.
    """
    # Drop shingles unique to one set, as they can't add to an overlap. Ranks preserve sort order.
    _, ranks, frequencies = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[ranks] > 1
    offsets = sizes_to_offsets(list_sums(is_shared, sizes_to_offsets(sets.sizes)))
    ranks = ranks[is_shared].astype(np.int32)

    first_probe, n_stored = (
        (0, len(sets.sizes)) if n_stored is None else (n_stored, n_stored)
    )
    paths = [ranks[start:end] for start, end in pairwise(offsets[: n_stored + 1])]
    probes = _ProbeIndex(
        ranks[offsets[first_probe] :], np.diff(offsets[first_probe:]), len(frequencies)
    )
    probe_sizes = sets.sizes[first_probe:]

    def meets_threshold(
        overlaps: np.ndarray, active: np.ndarray, stored_size: int
    ) -> np.ndarray:
        return (100 + percent) * overlaps >= percent * (
            probe_sizes[active] + stored_size
        )

    stack = (
        [(build_trie(paths, sets.sizes), np.arange(len(probe_sizes)), 0)]
        if paths
        else []
    )
    while stack:
        node, active, overlaps = stack.pop()
        overlaps = overlaps + probes.overlaps(node.label)[active]
        for stored_idx in node.ending:
            matches = (
                first_probe
                + active[meets_threshold(overlaps, active, sets.sizes[stored_idx])]
            )
            if len(matches := matches[matches > stored_idx]):
                yield stored_idx, matches
        if node.children:
            max_remaining = np.minimum(
                probes.remaining(active, node.label.max(initial=-1)), node.longest_rest
            )
            is_candidate = meets_threshold(
                overlaps + max_remaining, active, node.smallest
            )
            if is_candidate.any():
                active, overlaps = active[is_candidate], overlaps[is_candidate]
                stack.extend((child, active, overlaps) for child in node.children)


def build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Build a trie from one or more ascending paths. ``sizes`` holds each path's full set size."""
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [0, *(_common_prefix_length(a, b) for a, b in pairwise(paths))]
    )

    roots = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = prefix_lengths[low + 1 : high].min(initial=lengths[low])
        child_start = low + np.count_nonzero(lengths[low:high] == depth)
        node = Node(
            label=paths[low][parent_depth:depth],
            ending=order[low:child_start],
            smallest=sizes[low:high].min(),
            longest_rest=lengths[low:high].max() - depth,
        )
        siblings.append(node)
        if child_start < high:
            splits = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start + 1 : high] == depth)
            )
            stack += [
                (node.children, a, b, depth)
                for a, b in pairwise([child_start, *splits, high])
            ]
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    differences = np.flatnonzero(a[: len(b)] != b[: len(a)])
    return differences[0] if len(differences) else min(len(a), len(b))


class _ProbeIndex:
    """An inverted index from shingle to probe sets.

    If most probes contain a shingle, its posting list stores the probes that lack it instead. For
    near-duplicates, the cost of an edge then scales with their edits rather than their lengths.
    """

    def __init__(self, ranks: np.ndarray, lengths: np.ndarray, n_ranks: int):
        self._size, self._n_ranks = len(lengths), n_ranks
        probe_indices = parent_indices(lengths)
        self._in_order = probe_indices * n_ranks + ranks
        self._ends = np.cumsum(lengths)

        self._usual = 2 * np.bincount(ranks, minlength=n_ranks) > self._size
        frequent_ranks = np.flatnonzero(self._usual)
        is_frequent = self._usual[ranks]
        is_missing = np.ones((len(frequent_ranks), self._size), bool)
        is_missing[
            np.searchsorted(frequent_ranks, ranks[is_frequent]),
            probe_indices[is_frequent],
        ] = False
        missing_shingles, missing_probes = np.nonzero(is_missing)
        keys = np.concatenate([ranks[~is_frequent], frequent_ranks[missing_shingles]])
        self._listed = np.concatenate(
            [probe_indices[~is_frequent], self._size + missing_probes]
        )[np.argsort(keys)]
        self._list_sizes = np.bincount(keys, minlength=n_ranks)
        self._list_starts = sizes_to_offsets(self._list_sizes)

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of ``shingles`` each probe contains."""
        postings = self._listed[
            concat_ranges(self._list_starts[shingles], self._list_sizes[shingles])
        ]
        n_present, n_missing = np.bincount(postings, minlength=2 * self._size).reshape(
            2, self._size
        )
        return np.count_nonzero(self._usual[shingles]) - n_missing + n_present

    def remaining(self, probe_indices: np.ndarray, shingle: int) -> np.ndarray:
        """Count the shingles that sort after ``shingle`` in each of the given probes."""
        positions = np.searchsorted(
            self._in_order, probe_indices * self._n_ranks + shingle, side="right"
        )
        return self._ends[probe_indices] - positions
