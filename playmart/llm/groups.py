"""Label each node with the minimum node id in its connected component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.operators.components import connected_components
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import Scratch

MAX_EDGES_PER_TASK = 1_000_000


def find_min_reachable_nodes(
    edges: DataFrame, scratch: Scratch, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its component's minimum as ``least``.

    Self-loops are ignored. Distinct edges are counted first: up to ``max_edges_per_task`` are
    processed in one task; larger graphs use distributed contraction, which takes several passes.
    """
    distinct_edges = scratch.keep(edges.filter("a != b").select("a", "b").distinct())
    if distinct_edges.count() <= max_edges_per_task:
        return scratch.keep(
            distinct_edges.coalesce(1).mapInArrow(_settle, "node bigint, least bigint")
        )
    components = connected_components(distinct_edges)
    min_nodes = aggregate_by(components, ["component"], least="min(node)")
    labeled_nodes = spread_join(
        components, min_nodes, ["component"], spread_by=["node"]
    )
    return scratch.keep(labeled_nodes.select("node", "least"))


def _settle(batches):
    if batches := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, (a, b) = np.unique(np.stack(endpoints), return_inverse=True)
        parents = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            a, b = parents[a], parents[b]
        yield pa.record_batch({"node": nodes, "least": nodes[parents]})
