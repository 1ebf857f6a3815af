"""Represent texts as sorted sets of shingle hashes, and generate signatures for a similarity join.

All sets are sorted by hash. The hash range is split into more partitions than the maximum number of
shingles by which two similar sets can differ, so they must agree on at least one whole partition.
A partition's content is a *signature*. It covers several shingles, so it is rarely shared by
chance, even in a corpus where most individual shingles are.

The number of partitions depends on the size class (the next power of two) of the smaller set in a
pair. A set therefore has one *view* for its own class, and one for each lower class that could
contain a match.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from playmart.llm.batches import to_binary_array
from playmart.llm.words import Words

_SPARE_PARTS = 16


@dataclass(frozen=True)
class SizeClassViews:
    """Each view's set index, size class, tolerance and number of hash partitions.

    The tolerance is the maximum number of shingles by which a matching set can differ.
    """

    owners: np.ndarray
    classes: np.ndarray
    tolerances: np.ndarray
    parts: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated sets of hashes, each sorted ascending, with their lengths in ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles, lowercasing ASCII letters.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        counts = np.maximum(words.window_counts(width), words.counts > 0)
        hashes = words.shingles(width)[words.first(counts)]
        set_indices = parent_indices(counts)
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct = run_offsets(set_indices, hashes)[:-1]
        return cls(
            hashes[distinct], np.bincount(set_indices[distinct], minlength=len(counts))
        )

    @classmethod
    def from_binaries(cls, column: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        serialized = column.to_pylist()
        sizes = np.array([len(hashes) // 8 for hashes in serialized], np.int64)
        return cls(np.frombuffer(b"".join(serialized), np.uint64), sizes)

    def to_binaries(self) -> pa.BinaryArray:
        return to_binary_array(self.hashes, sizes_to_offsets(self.sizes))

    def digest(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return list_sums(
            mix64(self.hashes + np.uint64(seed)),
            sizes_to_offsets(self.sizes),
            np.uint64,
        )

    def views(self, percent: int) -> SizeClassViews:
        """Return the views for a Jaccard threshold of ``percent``. Empty sets have no views."""
        own_class = _size_class(self.sizes)
        min_class = _size_class(-(-self.sizes * percent // 100))
        counts = np.where(self.sizes > 0, own_class - min_class + 1, 0)
        set_indices = parent_indices(counts)
        classes = concat_ranges(min_class, counts)
        tolerances = (
            np.minimum(self.sizes[set_indices], 1 << classes)
            * (100 - percent)
            // percent
        )
        n_partitions = _SPARE_PARTS + (3 << classes) * (100 - percent) // (2 * percent)
        return SizeClassViews(set_indices, classes, tolerances, n_partitions)

    def signatures(self, views: SizeClassViews) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and the view index of each.

        Empty partitions produce no signature, so two similar sets may share none, but only if
        neither has more signatures than its tolerance. Such views get a fallback signature shared
        across their size class.
        """
        sizes = self.sizes[views.owners]
        hashes = self.hashes[
            concat_ranges(sizes_to_offsets(self.sizes)[views.owners], sizes)
        ]
        view_indices = parent_indices(sizes)
        partition_ids = (hashes >> np.uint64(33)).view(np.int64) * views.parts[
            view_indices
        ] >> 31
        offsets = run_offsets(view_indices, partition_ids)
        hash_sums = list_sums(hashes, offsets, np.uint64)
        view_indices = view_indices[offsets[:-1]]
        sparse_views = np.flatnonzero(
            np.bincount(view_indices, minlength=len(sizes)) <= views.tolerances
        )
        hash_sums = np.pad(hash_sums, (0, len(sparse_views)))
        view_indices = np.append(view_indices, sparse_views)
        return (
            mix64(hash_sums + views.classes[view_indices].view(np.uint64)),
            view_indices,
        )


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
