"""Detect exact and near-duplicate copies of benchmark items in documents.

Each item is compared against a sliding window with the same word count, at every position of every
text. A multi-index finds candidate windows whose SimHash is within a Hamming radius of the item's,
and exact weighted-shingle similarity verifies them. The benchmark is indexed in shards of bounded
size that are broadcast, so document text is never shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from playmart.llm.arrays import list_sums, sizes_to_offsets, parent_indices
from playmart.llm.batches import (
    arrow_schema,
    to_list_array,
    map_text_batches,
    flatten_lists,
    select_id_and_text,
    list_sizes,
    named,
    record_batch,
    broadcast_with_code,
    slice_batches,
)
from playmart.llm.simhash import HammingIndex, window_fingerprints
from playmart.llm.words import Words
from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import Scratch

SHARD_BYTES = 64 * 2**20

_WINDOW_BATCH_SIZE = 4_096
_SHINGLE_BATCH_SIZE = 2**18
_PREFILTER_BITS = 22
# A word's fingerprint weight is its byte length, capped at this value, as short words are common.
_FULL_WEIGHT_BYTES = 6


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item if their fingerprints differ in at most ``radius`` of 64 bits and
    their shingles of ``shingle_words`` words have a similarity of at least ``min_similarity``.

    The defaults target excerpts covering at least 60% of an item, and short items with two words
    replaced. A lower similarity threshold needs a wider radius, or valid matches are filtered out.
    ``blocks`` only trades off index size against the number of candidates.
    """

    shingle_words: int = 3
    min_similarity: float = 0.3
    radius: int = 23
    blocks: int = 8

    @property
    def index_bytes_per_item(self) -> int:
        block_bits = -(-64 // self.blocks)
        block_radius = self.radius // self.blocks
        return (
            12
            * self.blocks
            * sum(math.comb(block_bits, n) for n in range(block_radius + 1))
        )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the best window per document and matching benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``hamming`` and
    ``similarity``. Words are case-insensitive runs of letters and digits. The similarity is the
    weighted Jaccard similarity of the two shingle multisets. A shingle found in ``k`` of the ``n``
    items has weight ``1 + floor(log2(n / k))``, which down-weights shared templates. A shingle
    missing from the item gets the maximum weight.

    Ties go to the first window. Null and empty texts, and items shorter than one shingle, never
    match. Items are deduplicated, duplicate documents are reported each time, null ids are
    preserved, and other columns are ignored. The documents are scanned once per ``shard_bytes``
    of index; the shard size does not affect the result.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    result_scratch, shard_matches = Scratch(spark), []
    with Scratch(spark) as scratch:
        items = scratch.keep(_fingerprint_items(benchmark, config.shingle_words))
        n_items, n_words = items.selectExpr(
            "count(*)", "coalesce(sum(n_words), 0)"
        ).first()
        n_shards = (
            n_items * config.index_bytes_per_item + 32 * n_words
        ) // shard_bytes + 1
        weighted_items = scratch.keep(_with_shingle_weights(items, n_items))
        for shard in range(n_shards):
            table = weighted_items.filter(
                f"pmod(xxhash64(serial), {n_shards}) = {shard}"
            ).toArrow()
            index = broadcast_with_code(spark, _ItemIndex(table, n_items, config))
            shard_matches.append(
                result_scratch.keep(
                    _search(texts, index, dict(items.dtypes)["item_id"])
                )
            )
            index.destroy()
    return union_all(shard_matches)


def contamination_report(
    docs: DataFrame, matches: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_items`` and best match for each row of ``docs``.

    Ties go to the lowest ``item_id``. Rows with the same id, including a null id, get the same
    result.
    """
    best_expr = (
        "min(struct(-similarity, item_id, first_word, n_words, hamming, similarity))"
    )
    per_doc = aggregate_by(
        matches.distinct(), ["doc_id AS found_in"], n_items="count(*)", best=best_expr
    )
    doc_ids = docs.select(named(id_column).alias("doc_id"))
    return doc_ids.join(per_doc, expr("doc_id <=> found_in"), "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.similarity, 0) AS similarity",
        *(f"best.{name}" for name in ("item_id", "first_word", "n_words", "hamming")),
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in ``matches`` using a null-safe anti join, keeping all columns."""
    matched_ids = matches.selectExpr("doc_id AS found_in")
    return docs.join(
        matched_ids, docs[id_column].eqNullSafe(matched_ids["found_in"]), "left_anti"
    )


def _word_weights(words: Words) -> np.ndarray:
    return np.minimum(words.ends - words.starts, _FULL_WEIGHT_BYTES).astype(np.int8)


def _fingerprint_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def extract_features(texts):
        words = Words.folded(texts)
        hashes = words.hashes()
        shingle_counts = words.window_counts(shingle_words)
        fingerprints = window_fingerprints(
            hashes, _word_weights(words), words.offsets[:-1], words.counts
        )
        shingles = words.shingles(shingle_words, hashes)[
            words.first(shingle_counts)
        ].view(np.int64)
        return {
            "n_words": words.counts,
            "fingerprint": fingerprints.view(np.int64),
            "shingles": to_list_array(shingles, sizes_to_offsets(shingle_counts)),
        }

    distinct_items = benchmark.selectExpr(
        "item_id", "cast(text AS string) AS text"
    ).distinct()
    ddl = "n_words bigint, fingerprint bigint, shingles array<bigint>"
    items = map_text_batches(distinct_items, lambda: extract_features, ddl).filter(
        f"n_words >= {shingle_words}"
    )
    return items.withColumn("serial", monotonically_increasing_id())


def _with_shingle_weights(items: DataFrame, n_items: int) -> DataFrame:
    """Return the items with ``shingles`` and their IDF ``weights`` as parallel arrays."""
    item_shingles = items.selectExpr("explode(array_distinct(shingles)) AS shingle")
    weights = aggregate_by(
        item_shingles, ["shingle"], weight=f"length(bin({n_items} div count(*)))"
    )
    exploded = items.selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
    weighted = spread_join(exploded, weights, ["shingle"], spread_by=["serial"])
    group_keys = ["serial", "item_id", "n_words", "fingerprint"]
    per_item = aggregate_by(
        weighted, group_keys, held="collect_list(struct(shingle, weight))"
    )
    return per_item.selectExpr(
        *group_keys, "held.shingle AS shingles", "held.weight AS weights"
    )


def _search(texts: DataFrame, index: Broadcast, item_id_type: str) -> DataFrame:
    ddl = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, item_id {item_id_type},"
        " first_word bigint, n_words bigint, hamming int, similarity double"
    )
    schema = arrow_schema(ddl)

    def search_partition(batches):
        for batch in slice_batches(batches):
            if matches := index.value.best_windows(Words.folded(batch["text"])):
                columns = dict(zip(schema.names, map(list, zip(*matches))))
                columns["doc_id"] = batch["doc_id"].take(columns["doc_id"])
                columns["item_id"] = index.value.item_ids.take(columns["item_id"])
                yield record_batch(schema, columns)

    return texts.mapInArrow(search_partition, ddl)


def _prefilter_slots(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hash each (shingle, item) pair to its slot in the prefilter."""
    return (shingles.view(np.int64) ^ items) & 2**_PREFILTER_BITS - 1


class _ItemIndex:
    """One benchmark shard, with a Hamming index per item length."""

    def __init__(self, items: pa.Table, n_items: int, config: MatchConfig):
        self.item_ids = items["item_id"].combine_chunks()
        self._matching = config
        self._rarest = n_items.bit_length()
        self._offsets = sizes_to_offsets(list_sizes(items["shingles"]))
        self._shingles = flatten_lists(items["shingles"]).view(np.uint64)
        self._weights = flatten_lists(items["weights"])
        self._known, first_indices = np.unique(self._shingles, return_index=True)
        self._known_weights = self._weights[first_indices]
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[self._known >> np.uint64(64 - _PREFILTER_BITS)] = True
        self._item_screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._item_screen[
            _prefilter_slots(self._shingles, parent_indices(np.diff(self._offsets)))
        ] = True

        lengths = items["n_words"].to_numpy()
        total_weights = list_sums(self._weights, self._offsets)
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._least_shared = np.floor(config.min_similarity * total_weights).astype(
            np.int64
        )
        self._by_length = []
        for length in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == length)
            index = HammingIndex(
                fingerprints[item_indices], config.radius, config.blocks
            )
            min_overlap = int(self._least_shared[item_indices].min())
            self._by_length.append((length, item_indices, min_overlap, index))

    def best_windows(self, words: Words) -> list[tuple]:
        """Return (text, item, first word, length, distance, similarity) for each best match."""
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = words.shingles(self._matching.shingle_words, hashes)
        best_matches = {}
        for text_idx, item_idx, start, length, distance in self._close_windows(
            words, hashes, shingles
        ):
            window = shingles[start : start + length - self._matching.shingle_words + 1]
            similarity = self._similarity(item_idx, window)
            if similarity >= self._matching.min_similarity:
                match = (
                    text_idx,
                    item_idx,
                    start - offsets[text_idx],
                    length,
                    distance,
                    similarity,
                )
                if (
                    best_matches.setdefault((text_idx, item_idx), match)[-1]
                    < similarity
                ):
                    best_matches[text_idx, item_idx] = match
        return list(best_matches.values())

    def _close_windows(
        self, words: Words, hashes: np.ndarray, shingles: np.ndarray
    ) -> Iterator:
        """Yield candidate windows within the Hamming radius of an item of the same length.

        A window's weighted overlap with the whole shard is an upper bound on its overlap with any
        one item. If that bound is too low, the window cannot pass verification and is pruned before
        fingerprinting. Pairs within the radius that cannot pass verification are also pruned.
        """
        prefix_sums = self._known_so_far(shingles)
        weights = _word_weights(words)
        offsets = words.offsets
        for length, item_indices, min_overlap, index in self._by_length:
            span = length - self._matching.shingle_words + 1
            candidates = np.flatnonzero(
                prefix_sums[span:] - prefix_sums[:-span] >= min_overlap
            )
            for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
                starts = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                text_indices = np.searchsorted(offsets, starts, side="right") - 1
                in_bounds = starts + length <= offsets[text_indices + 1]
                starts = starts[in_bounds]
                text_indices = text_indices[in_bounds]
                hits = index.search(
                    window_fingerprints(hashes, weights, starts, length)
                )
                mask = self._may_match(
                    item_indices[hits[1]], starts[hits[0]], span, shingles, prefix_sums
                )
                for window, neighbor, distance in zip(
                    *(column[mask].tolist() for column in hits)
                ):
                    yield text_indices[window], item_indices[neighbor], starts[
                        window
                    ], length, distance

    def _may_match(self, items, starts, span: int, shingles, prefix_sums) -> np.ndarray:
        """Flag the (item, window) pairs whose upper bound on weighted overlap meets the minimum."""
        max_overlap = np.zeros(len(items), np.int64)
        batch_size = _SHINGLE_BATCH_SIZE // span + 1
        for batch_start in range(0, len(items), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            positions = starts[batch, None] + np.arange(span)
            in_prefilter = self._item_screen[
                _prefilter_slots(shingles[positions], items[batch, None])
            ]
            max_overlap[batch] = (
                (prefix_sums[positions + 1] - prefix_sums[positions]) * in_prefilter
            ).sum(axis=1)
        return max_overlap >= self._least_shared[items]

    def _known_so_far(self, shingles: np.ndarray) -> np.ndarray:
        """Return prefix sums of the weights of shingles found in this shard. Sums may overflow."""
        weights = np.zeros(len(shingles) + 1, np.int32)
        candidates = np.flatnonzero(
            self._screen[shingles >> np.uint64(64 - _PREFILTER_BITS)]
        )
        positions = np.searchsorted(self._known, shingles[candidates], side="right") - 1
        in_shard = self._known[positions] == shingles[candidates]
        weights[candidates[in_shard] + 1] = self._known_weights[positions[in_shard]]
        return np.cumsum(weights, out=weights)

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        item_slice = slice(self._offsets[item_idx], self._offsets[item_idx + 1])
        shingles = self._shingles[item_slice].tolist()
        weights = self._weights[item_slice].tolist()
        weight_by_shingle = dict(zip(shingles, weights))
        unmatched = Counter(shingles)
        intersection, union = 0, sum(weights)
        for shingle in window.tolist():
            if unmatched.get(shingle):
                unmatched[shingle] -= 1
                intersection += weight_by_shingle[shingle]
            else:
                union += weight_by_shingle.get(shingle, self._rarest)
        return intersection / union
