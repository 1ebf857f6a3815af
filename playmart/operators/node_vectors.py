"""Graph node embeddings using FastRP (Chen, Sultan, Tian, Chen and Skiena, CIKM 2019).

Nodes start with random vectors and repeatedly take the weighted mean of their neighbours' vectors,
so nodes with similar neighbourhoods get similar embeddings. Edges are partitioned into blocks by
target, and each hop sends a vector once to each block that needs it. Unlike word2vec, this never
holds the full embedding table on a single machine.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import hash_of, find_hot_key_hashes, spread_join
from playmart.warehouse.scratch import Scratch

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 4_000_000


def random_vectors(nodes: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Return each node's ``id`` and 1 or -1 in each of ``vector_cols``, based on the id's hash."""
    bits = [
        f"bit_get(xxhash64(id, {i // 64}), {i % 64})" for i in range(len(vector_cols))
    ]
    return nodes.selectExpr(
        "id", *(f"float(2 * {bit} - 1) AS {col}" for bit, col in zip(bits, vector_cols))
    )


def build_association_graph(
    nodes: DataFrame, links: DataFrame, scratch: Scratch, source_id: str = "id"
) -> DataFrame:
    """Build bidirectional (``source``, ``target``, ``pull``) edges from the counts in ``links``.

    The edge weight ``pull`` is the positive pointwise mutual information (PPMI): how much more
    often two nodes co-occur than their totals predict. A node that co-occurs with all others
    therefore has no influence on them. Each node also gets a self-loop of weight 1.

    Source nodes are identified by ``source_id``, so that many nodes can share one source vector.
    Each undirected pair is aggregated and joined once before being expanded to both directions.
    """
    pairs = links.filter("source != target").selectExpr(
        "least(source, target) AS a", "greatest(source, target) AS b", "weight"
    )
    pair_counts = scratch.keep(aggregate_by(pairs, ["a", "b"], weight="sum(weight)"))
    (total_weight,) = pair_counts.selectExpr("2 * coalesce(sum(weight), 0)").first()
    endpoints = pair_counts.selectExpr("stack(2, a, b) AS id", "weight")
    strengths = aggregate_by(endpoints, ["id"], strength="double(sum(weight))")
    node_attrs = scratch.keep(
        strengths.join(nodes.selectExpr("id", f"{source_id} AS source"), "id")
    )
    enriched_pairs = pair_counts
    for side, other_side in (("a", "b"), ("b", "a")):
        lookup = node_attrs.toDF(side, f"{side}_strength", f"{side}_source")
        enriched_pairs = spread_join(
            enriched_pairs, lookup, [side], spread_by=[other_side], probe=pair_counts
        )
    edge_exprs = (
        f"{side}_source, {other_side}, ln(weight * {total_weight}D / {side}_strength / {other_side}_strength)"
        for side, other_side in (("a", "b"), ("b", "a"))
    )
    edges = enriched_pairs.selectExpr(
        f"stack(2, {', '.join(edge_exprs)}) AS (source, target, pull)"
    )
    self_loops = nodes.selectExpr(
        f"{source_id} AS source", "id AS target", "1D AS pull"
    )
    return edges.filter("pull > 0").union(self_loops)


def propagate_vectors(
    nodes: DataFrame,
    links: DataFrame,
    vectors: DataFrame,
    scratch: Scratch,
    hops: int = 1,
    source_id: str = "id",
) -> DataFrame:
    """Return each node's unit vector after ``hops`` propagation steps over the association graph.

    See ``build_association_graph`` for the edge weights. With a custom ``source_id``, a single hop
    starts from the ``vectors`` that nodes share under that id. A hot target would skew its block,
    so its edges are partitioned by source and summed with a regular join and aggregation.
    """
    vector_cols = vectors.columns[1:]
    endpoints = links.selectExpr("stack(2, source, target) AS target").union(
        nodes.select("id")
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, endpoints.count() // EDGES_PER_BLOCK + 1)
    (hot_hashes,) = find_hot_key_hashes(endpoints, ["target"])
    is_hot = is_in(hash_of(["target"]), hot_hashes)
    block_expr = (
        f"int(pmod(xxhash64(if({is_hot}, source, target)), {num_blocks})) AS block"
    )
    graph = build_association_graph(nodes, links, scratch, source_id).selectExpr(
        block_expr, "*"
    )
    graph = graph.repartitionById(num_blocks, "block").persist()
    try:
        routing_table = scratch.keep(
            aggregate_by(graph, ["source"], blocks="collect_set(block)")
        )
        edges_by_block = graph.filter(f"NOT ({is_hot})").groupBy("block")
        hot_sum_expr = f"array({', '.join(f'sum(pull * vector[{i}])' for i in range(len(vector_cols)))})"
        for _ in range(hops):
            # Force a sort-merge join: Spark estimates an array's size as that of one element, and
            # would otherwise broadcast far more data than it expects.
            source_vectors = vectors.selectExpr(
                "id AS source", f"array({', '.join(vector_cols)}) AS vector"
            )
            source_vectors = source_vectors.hint("merge")
            messages = source_vectors.join(routing_table, "source").selectExpr(
                "explode(blocks) AS block", "source AS id", "vector"
            )
            cogrouped = edges_by_block.cogroup(
                messages.repartitionById(num_blocks, "block").groupBy("block")
            )
            hot_edges = graph.filter(is_hot).join(source_vectors, "source")
            hot_sums = aggregate_by(hot_edges, ["target AS id"], sums=hot_sum_expr)
            block_sums = cogrouped.applyInArrow(
                _sum_weighted_vectors, hot_sums.schema.toNullable()
            )
            vectors = scratch.keep(
                _normalize_vectors(block_sums.union(hot_sums), vector_cols)
            )
        return vectors
    finally:
        graph.unpersist()


def _sum_weighted_vectors(links: pa.Table, vectors: pa.Table) -> pa.Table:
    """Sum the source vectors, weighted by ``pull``, for each target in a block."""
    vector_indices = pc.index_in(links["source"], vectors["id"].combine_chunks())
    links = links.append_column("row", vector_indices).drop_null()
    targets = links["target"].combine_chunks().dictionary_encode()
    target_idx, source_idx, weights = (
        col.to_numpy() for col in (targets.indices, links["row"], links["pull"])
    )
    flat_values = pc.list_flatten(vectors["vector"]).to_numpy()
    num_targets = len(targets.dictionary)
    num_dims = len(flat_values) // max(len(vectors), 1)
    sums = np.zeros((num_targets, num_dims))
    for dim in range(num_dims):
        sums[:, dim] = np.bincount(
            target_idx,
            weights * flat_values[dim::num_dims].copy()[source_idx],
            num_targets,
        )
    offsets = pa.array(np.arange(num_targets + 1) * num_dims, pa.int32())
    summed_vectors = pa.ListArray.from_arrays(offsets, sums.ravel())
    return pa.table({"id": targets.dictionary, "sums": summed_vectors})


def _normalize_vectors(
    summed_vectors: DataFrame, vector_cols: Sequence[str]
) -> DataFrame:
    components = summed_vectors.selectExpr(
        "id", *(f"sums[{i}] AS {col}" for i, col in enumerate(vector_cols))
    )
    norm_expr = f"greatest(sqrt({' + '.join(f'{col} * {col}' for col in vector_cols)}), 1e-30) AS length"
    return components.selectExpr("*", norm_expr).selectExpr(
        "id", *(f"float({col} / length) AS {col}" for col in vector_cols)
    )
