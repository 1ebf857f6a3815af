"""Community detection in a member-item graph by maximising bipartite modularity.

Every item starts in its own community. Members and items are then alternately reassigned to the
community where their edge count most exceeds the count expected from the community's size
(Barber, "Modularity and community detection in bipartite networks", 2007). This size correction
prevents a very popular item from merging all communities into one.
"""

from pyspark.sql import DataFrame

from playmart.operators.frames import max_by_key, aggregate_by
from playmart.operators.skew import salted_join_by_degree, spread_join
from playmart.warehouse.scratch import Scratch

# Tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-12


def detect_item_communities(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each item a ``community``, given distinct (``member``, ``item``) edges.

    Each community is labelled with an item id. ``item_degree`` counts the item's members, and
    ``inside`` counts those in the same community. Modularity never decreases, and iteration stops
    once it no longer improves. The result is materialized in ``scratch``.
    """
    base_edges = edges = scratch.keep(edges)
    for side, other_side in (("member", "item"), ("item", "member")):
        degrees = aggregate_by(base_edges, [side], **{f"{side}_degree": "count(*)"})
        edges = spread_join(
            edges, degrees, [side], spread_by=[other_side], probe=base_edges
        )
    edges = scratch.keep(edges)
    edge_count = max(edges.count(), 1)

    items = degrees.selectExpr("*", "item AS community")
    prev_modularity, prev_scratch = -1.0, None
    while True:
        iter_scratch = Scratch(edges.sparkSession)
        members = iter_scratch.keep(
            _reassign_communities(edges, edge_count, items, "item", "member")
        )
        items = iter_scratch.keep(
            _reassign_communities(edges, edge_count, members, "member", "item")
        )
        if prev_scratch:
            prev_scratch.discard()
        modularity = (
            items.selectExpr("coalesce(sum(surplus), 0)").first()[0] / edge_count
        )
        if modularity <= prev_modularity + _EPSILON:
            with iter_scratch:
                return scratch.keep(items.drop("surplus"))
        prev_modularity = modularity
        prev_scratch = iter_scratch


def _reassign_communities(
    edges: DataFrame,
    edge_count: int,
    fixed_nodes: DataFrame,
    fixed_side: str,
    update_side: str,
) -> DataFrame:
    """Assign each ``update_side`` node its best community, holding ``fixed_side`` constant."""
    fixed_degree = f"{fixed_side}_degree"
    update_degree = f"{update_side}_degree"
    fixed_nodes = fixed_nodes.select(fixed_side, fixed_degree, "community")
    volumes = aggregate_by(fixed_nodes, ["community"], volume=f"sum({fixed_degree})")
    labels = spread_join(fixed_nodes, volumes, ["community"], spread_by=[fixed_side])
    candidates = aggregate_by(
        salted_join_by_degree(
            edges, labels, fixed_side, fixed_degree, spread_by=[update_side]
        ),
        [update_side, update_degree, "community", "volume"],
        inside="count(*)",
    )
    gain_expr = f"inside - {update_degree} * (volume / {edge_count}) AS surplus"
    return max_by_key(
        candidates, [update_side, update_degree], [gain_expr, "community", "inside"]
    )
