"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the node with the smallest hash among itself
and its neighbours. This removes a constant fraction of the nodes regardless of graph topology, so
even a long chain contracts in a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by, union_all
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import Scratch

_BIDIRECTIONAL_EDGES_SQL = "stack(2, a, b, b, a) AS (node, neighbour)"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with endpoints ``a`` and ``b``.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    """
    edges = input_edges.filter("a != b")
    # One state table holds both the remaining edges (``member`` is null) and the mapping from each
    # original node (``member``) to its current representative (``a``).
    members = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL).selectExpr(
        "node AS member", "node AS a"
    )
    scratch = Scratch(input_edges.sparkSession)
    state = scratch.keep(union_all([edges, members]).distinct())
    for iteration in count():
        edges = state.filter("member IS NULL")
        if edges.isEmpty():
            return state.selectExpr("member AS node", "a AS component")
        sort_keys = [
            f"struct(xxhash64({iteration}, {col}), {col} AS node)"
            for col in ("node", "neighbour")
        ]
        leaders = aggregate_by(
            edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL),
            ["node"],
            leader=f"min(least({', '.join(sort_keys)})).node",
        )
        edges = _replace_with_leader(
            _replace_with_leader(edges, "a", "b", leaders),
            "b",
            "a",
            leaders,
            probe=edges,
        )
        contracted = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        members = _replace_with_leader(
            state.filter("member IS NOT NULL"), "a", "member", leaders
        )
        prev_scratch = scratch
        scratch = Scratch(input_edges.sparkSession)
        state = scratch.keep(union_all([contracted.distinct(), members]))
        prev_scratch.discard()


def _replace_with_leader(
    df: DataFrame,
    node_col: str,
    other_col: str,
    leaders: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative from ``leaders``, if it has one."""
    lookup = leaders.withColumnRenamed("node", node_col)
    joined = spread_join(
        df, lookup, [node_col], "left", spread_by=[other_col], probe=probe
    )
    return joined.selectExpr(other_col, f"coalesce(leader, {node_col}) AS {node_col}")
