"""Exact Jaccard similarity self-join over word n-grams, using prefix trees.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets with more exclusive signatures than their tolerance, which can't match any other set
   (``shingle_sets``). This removes most of a corpus while shuffling only a few bytes per signature
   (``sole_holders``).
3. Cluster the remaining sets by their rarest signatures. Similar sets always share a cluster.
4. Self-join each cluster using a prefix tree (``prefix_tree``). Large clusters are split into
   blocks of bounded size, and each block pair is one unit of work.

Matching pairs are never materialized: the trees produce link counts and a spanning forest. Counting
links requires comparing all block pairs in a cluster. Computing only connected components is
cheaper: adjacent blocks are compared first, which connects most of a large group of
near-duplicates, and only the sets outside the largest component are then compared with all blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from playmart.llm.arrays import sizes_to_offsets
from playmart.llm.batches import (
    arrow_schema,
    to_list_array,
    map_text_batches,
    select_id_and_text,
    record_batch,
    slice_batches,
)
from playmart.llm.groups import MAX_EDGES_PER_TASK, find_min_reachable_nodes
from playmart.llm.prefix_tree import find_similar_sets
from playmart.llm.shingle_sets import ShingleSets, SizeClassViews
from playmart.llm.sole_holders import count_exclusive_signatures
from playmart.llm.steps import working_space
from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.skew import spread_join
from playmart.session import get_parallelism
from playmart.warehouse.scratch import Scratch, materialize

BLOCK_SHINGLES = 1_000_000

_SIGNATURES_PER_TOLERANCE = 3
_SET_OVERHEAD = 100
_SETS_PER_ADDED_TILE = 64
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_ALL_BLOCKS = "sequence(0L, blocks - 1) AS others"
_ADJACENT_BLOCKS = (
    "sequence(greatest(block - 1, 0), least(block + 1, blocks - 1)) AS others"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``shingle_words``-grams have Jaccard similarity >= ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a word or more, and a percentage from 1 to 100"
            )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the minimum id in the document's connected component. ``n_links`` counts the
    other documents it matches, including exact duplicates, and is omitted if ``count_links`` is
    false. Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by
    64-bit hash. A text shorter than one shingle is treated as a single shingle, and null or blank
    texts match nothing. Texts are not truncated.

    Ids must be integers. Rows with a null id are dropped, duplicate ids keep the text with the most
    shingles, and other columns are ignored. ``block_shingles`` and ``task_links`` limit per-task
    memory and do not affect the result.
    """
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.selectExpr(
        "cast(doc_id AS bigint)", "xxhash64(text) AS version", "text"
    )
    with working_space(docs.sparkSession) as scratch:
        sets = scratch.keep(_summarize_shingle_sets(texts, similarity))
        distinct_sets = scratch.keep(_deduplicate_sets(sets))
        candidate_keys = _filter_candidate_sets(
            distinct_sets, texts, similarity, scratch
        )
        candidates = scratch.keep(_with_shingles(candidate_keys, texts, similarity))
        edges = _link_by_rarest_signatures(candidates, similarity.percent, scratch)
        clusters = find_min_reachable_nodes(edges, scratch, task_links).toDF(
            "doc_id", "cluster"
        )
        assignments = _assign_blocks(candidates, clusters, block_shingles, scratch)

        def find_matches(assignments: DataFrame) -> DataFrame:
            return scratch.keep(
                _join_blocks(candidates.join(assignments, "doc_id"), similarity.percent)
            )

        def merge_components(matches: DataFrame) -> DataFrame:
            forest = matches.filter("blocks > 1").selectExpr(
                "doc_id AS a", "leader AS b"
            )
            return find_min_reachable_nodes(forest, scratch, task_links).toDF(
                "doc_id", "leader"
            )

        matches = find_matches(
            assignments.selectExpr(
                "*", _ALL_BLOCKS if count_links else _ADJACENT_BLOCKS
            )
        )
        components = merge_components(matches)
        if (
            not count_links
            and (
                reassigned := _reassign_outlier_blocks(assignments, components, scratch)
            )
            is not None
        ):
            matches = matches.union(find_matches(reassigned))
            components = merge_components(matches)
        result = _build_document_results(
            sets, distinct_sets, union_all([matches, components])
        )
        return materialize(result if count_links else result.drop("n_links"))


def deduplicate_by_component(
    docs: DataFrame, components: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    If several rows share that id, an arbitrary one is kept. Rows with a null id are dropped.
    """
    leaders = components.filter("doc_id = component_id").selectExpr("doc_id AS leader")
    leader_docs = docs.join(leaders, docs[id_column] == leaders["leader"], "left_semi")
    return leader_docs.dropDuplicates([id_column])


def _view_keys(sets: ShingleSets, views: SizeClassViews) -> np.ndarray:
    return sets.digest(1)[views.owners].view(np.int64) + views.classes


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize_batch(texts):
        sets = ShingleSets.of(texts, similarity.shingle_words)
        views = sets.views(similarity.percent)
        offsets = sizes_to_offsets(np.bincount(views.owners, minlength=len(texts)))
        return {
            "n_shingles": sets.sizes,
            "digest_a": sets.digest(1).view(np.int64),
            "digest_b": sets.digest(2).view(np.int64),
            "views": to_list_array(_view_keys(sets, views), offsets),
            "tolerances": to_list_array(views.tolerances, offsets),
        }

    ddl = (
        "n_shingles bigint, digest_a bigint, digest_b bigint,"
        " views array<bigint>, tolerances array<bigint>"
    )
    largest_set_expr = (
        "max(struct(n_shingles, version, digest_a, digest_b, views, tolerances))"
    )
    summaries = map_text_batches(texts, lambda: summarize_batch, ddl)
    return aggregate_by(summaries, ["doc_id"], chosen=largest_set_expr).select(
        "doc_id", "chosen.*"
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    first_expr = "min(struct(doc_id, version, n_shingles, views, tolerances))"
    deduplicated = aggregate_by(
        sets.filter("n_shingles > 0"),
        _DIGEST_COLUMNS,
        copies="count(*)",
        first=first_expr,
    )
    return deduplicated.select(*_DIGEST_COLUMNS, "copies", "first.*")


def _filter_candidate_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Keep sets with at least one view whose exclusive signature count is within its tolerance."""

    def compute_signatures(texts):
        sets = ShingleSets.of(texts, similarity.shingle_words)
        views = sets.views(similarity.percent)
        signatures, view_indices = sets.signatures(views)
        return signatures, _view_keys(sets, views)[view_indices]

    explode_expr = "inline(arrays_zip(views, tolerances)) AS (holder, tolerance)"
    views = distinct_sets.selectExpr("doc_id", "version", "copies", explode_expr)
    (total_tolerance,) = views.selectExpr("coalesce(sum(tolerance + 1), 0)").first()
    exclusive_counts = count_exclusive_signatures(
        texts, compute_signatures, _SIGNATURES_PER_TOLERANCE * total_tolerance
    )
    candidates = views.join(exclusive_counts, "holder", "left").filter(
        "coalesce(own, 0) <= tolerance"
    )
    return scratch.keep(candidates.select("doc_id", "version", "copies").distinct())


def _with_shingles(
    candidate_keys: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_shingles(texts):
        sets = ShingleSets.of(texts, similarity.shingle_words)
        return {"n_shingles": sets.sizes, "shingles": sets.to_binaries()}

    # Spark only builds a Bloom filter from a join side with a predicate, so add an always-true one.
    join_keys = ["doc_id", "version"]
    candidate_texts = texts.join(
        candidate_keys.filter("copies > 0"), join_keys
    ).dropDuplicates(join_keys)
    ddl = "n_shingles bigint, shingles binary"
    return map_text_batches(
        candidate_texts.select("doc_id", "copies", "text"),
        lambda: compute_shingles,
        ddl,
    )


def _link_by_rarest_signatures(
    candidates: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Link each set to the minimum doc id for each of its ``tolerance + 1`` rarest signatures.

    The rarest signature shared by two similar sets is always in this prefix for both. Widely quoted
    passages produce frequent signatures, so they don't pull documents into the same cluster.
    """
    ddl = "doc_id bigint, size_class int, to_share bigint, signature bigint"
    schema = arrow_schema(ddl)

    def explode_signatures(batches):
        for batch in slice_batches(batches, "shingles"):
            sets = ShingleSets.from_binaries(batch["shingles"])
            views = sets.views(percent)
            signatures, view_indices = sets.signatures(views)
            columns = {
                "doc_id": batch["doc_id"].take(views.owners[view_indices]),
                "size_class": views.classes[view_indices],
                "to_share": (np.bincount(view_indices) - views.tolerances)[
                    view_indices
                ],
                "signature": signatures.view(np.int64),
            }
            yield record_batch(schema, columns)

    postings = scratch.keep(
        candidates.select("doc_id", "shingles").mapInArrow(explode_signatures, ddl)
    )
    frequencies = aggregate_by(
        postings, ["signature"], holders="count(*)", first_holder="min(doc_id)"
    )
    shared = spread_join(
        postings, frequencies.filter("holders > 1"), ["signature"], spread_by=["doc_id"]
    )
    frequency_window = (
        "PARTITION BY doc_id, size_class ORDER BY holders DESC, signature"
    )
    rank_expr = f"row_number() OVER ({frequency_window})"
    rarest = shared.withColumn("from_last", expr(rank_expr)).filter(
        "from_last >= to_share"
    )
    return rarest.selectExpr("doc_id AS a", "first_holder AS b")


def _assign_blocks(
    candidates: DataFrame, clusters: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Assign each clustered set a ``block`` and add its cluster's block count as ``blocks``.

    A large cluster of short texts may fit in one task's memory, but its cost is quadratic in the
    number of sets. The number of tiles (block pairs) therefore also scales with the set count;
    ``n`` blocks produce about ``n * n / 2`` tiles.
    """
    members = candidates.join(clusters, "doc_id")
    blocks_for_memory = f"sum(n_shingles + {_SET_OVERHEAD}) div {block_shingles} + 1"
    blocks_for_compute = f"floor(sqrt(2 * count(*) / {_SETS_PER_ADDED_TILE}))"
    blocks_expr = (
        f"least(count(*), greatest({blocks_for_memory}, {blocks_for_compute}))"
    )
    large_clusters = scratch.keep(
        aggregate_by(members, ["cluster"], blocks=blocks_expr).filter("blocks > 2")
    )
    with_block_counts = spread_join(
        clusters, large_clusters, ["cluster"], "left", spread_by=["doc_id"]
    ).fillna(1)
    return with_block_counts.selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")


def _reassign_outlier_blocks(
    assignments: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Reassign blocks in multi-block clusters with outliers, or return None if there are none.

    Outliers are sets outside their cluster's largest component. Their blocks are compared with all
    blocks, while blocks of the largest component are not compared with each other.
    """
    members = assignments.filter("blocks > 1").join(components, "doc_id", "left")
    members = members.withColumn("leader", coalesce("leader", "doc_id"))
    main_components = aggregate_by(
        aggregate_by(members, ["cluster", "blocks", "leader"], size="count(*)"),
        ["cluster"],
        main="max(struct(size, leader)).leader",
        stray_blocks="ceil(max(blocks) * ((sum(size) - max(size)) / sum(size)))",
    )
    if (
        main_components := scratch.keep(main_components.filter("stray_blocks > 0"))
    ).isEmpty():
        return None
    return spread_join(
        members, main_components, ["cluster"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "cluster",
        "blocks",
        "if(leader = main, stray_blocks + block, pmod(xxhash64(doc_id), stray_blocks)) AS block",
        "sequence(0L, stray_blocks - 1 + if(leader = main, 0, blocks)) AS others",
    )


def _join_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Join each set's ``block`` with the blocks listed in ``others``. Each block pair is a *tile*.

    Return one row per tile and matched set, with its match count (``links``) and the minimum id of
    its connected component (``leader``) within that tile.
    """

    def join_tile(tile):
        tile = tile.sort_by("block")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        n_indexed = (
            None if low == high else np.count_nonzero(tile["block"].to_numpy() == low)
        )
        link_counts = np.zeros(len(ids), np.int64)
        leaders = ids.copy()
        sets = ShingleSets.from_binaries(tile["shingles"])
        for set_index, match_indices in find_similar_sets(sets, percent, n_indexed):
            link_counts[set_index] += copies[match_indices].sum()
            link_counts[match_indices] += copies[set_index]
            if (leaders[match_indices] != leaders[set_index]).any():
                leaders_to_merge = np.unique(
                    np.append(leaders[match_indices], leaders[set_index])
                )
                leaders[np.isin(leaders, leaders_to_merge)] = leaders_to_merge[0]
        columns = {
            "doc_id": ids,
            "leader": leaders,
            "links": link_counts,
            "blocks": tile["blocks"],
        }
        return pa.table(columns).filter(link_counts > 0)

    tiles = sets.selectExpr(
        "* EXCEPT (n_shingles, others)", "explode(others) AS other"
    ).selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    # Tiles are small but CPU-heavy, so repartition explicitly to stop Spark coalescing by size.
    tile_keys = ["cluster", "low", "high"]
    repartitioned = tiles.repartition(get_parallelism(sets.sparkSession), *tile_keys)
    ddl = "doc_id bigint, leader bigint, links bigint, blocks bigint"
    return repartitioned.groupBy(*tile_keys).applyInArrow(join_tile, ddl)


def _build_document_results(
    sets: DataFrame, distinct_sets: DataFrame, matches: DataFrame
) -> DataFrame:
    link_totals = aggregate_by(
        matches, ["doc_id"], leader="min(leader)", links="sum(links)"
    )
    per_set = distinct_sets.join(link_totals, "doc_id", "left").selectExpr(
        *_DIGEST_COLUMNS,
        "coalesce(leader, doc_id) AS leader",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    joined = spread_join(
        sets, per_set.filter("links > 0"), _DIGEST_COLUMNS, "left", spread_by=["doc_id"]
    )
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
