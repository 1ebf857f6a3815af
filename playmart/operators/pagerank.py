"""Weighted PageRank by power iteration."""

from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.operators.frames import aggregate_by
from playmart.operators.link_blocks import MESSAGE_SCHEMA, Block, LinkBlocks
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import Scratch, materialize

ITERATIONS_PER_JOB = 14


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each node's ``id`` and ``score``, given (``source``, ``target``, ``weight``) edges.

    Weights must be positive. Dangling nodes distribute their score uniformly across all nodes.
    Iteration stops when no score's relative change exceeds ``tolerance``. Scores sum to 1.

    Uniformly distributed score only rescales the solution of ``x = 1 + damping * P x``, so
    iterations need no global sum and several can run in one job. The scale is corrected between
    jobs, where the lineage is truncated. Edges are partitioned into blocks once, and each iteration
    shuffles only scores.
    """
    with Scratch(nodes.sparkSession) as scratch, ExitStack() as stack:
        edges = scratch.keep(edges)
        out_degrees = scratch.keep(_compute_out_degrees(nodes, edges))
        node_count, edge_count, mean_weight = out_degrees.selectExpr(
            "count(*)", "sum(fan_out)", "avg(out_weight)"
        ).first()
        if node_count == 0:
            return nodes.selectExpr("id", "0D AS score")
        transitions = _compute_transition_weights(edges, out_degrees, damping)
        graph = stack.enter_context(
            LinkBlocks(out_degrees, transitions, node_count + edge_count, scratch)
        )
        scores = graph.pack(_initialize_scores(out_degrees, mean_weight, damping))
        scale, max_change, prev_scratch = 1.0, None, None
        while max_change is None or max_change > tolerance:
            iter_scratch = stack.enter_context(Scratch(nodes.sparkSession))
            scores = iter_scratch.keep(_steps(graph, scores, scale))
            if prev_scratch:
                prev_scratch.discard()
            prev_scratch = iter_scratch
            prev_sum, new_sum, max_change = scores.selectExpr(
                "sum(before)", "sum(after)", "max(change)"
            ).first()
            scale = node_count / (node_count + prev_sum - new_sum)
        total_score = node_count + (new_sum - node_count) * scale
        score_expr = f"(1 + (number - 1) * {scale}D) / {total_score}D AS score"
        return materialize(graph.unpack(scores).selectExpr("id", score_expr))


def _compute_out_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``id``, out-degree (``fan_out``) and total outgoing edge weight."""
    weights = edges.selectExpr("source AS id", "weight").union(
        nodes.selectExpr("id", "0")
    )
    valid_weights = weights.filter("id IS NOT NULL")
    return aggregate_by(
        valid_weights, ["id"], fan_out="count_if(weight > 0)", out_weight="sum(weight)"
    )


def _compute_transition_weights(
    edges: DataFrame, out_degrees: DataFrame, damping: float
) -> DataFrame:
    """Return edges with their damped transition probability (``share``) and source out-degree."""
    sources = out_degrees.withColumnRenamed("id", "source")
    with_degrees = spread_join(
        edges.filter("weight > 0"), sources, ["source"], spread_by=["target"]
    )
    transition_expr = f"{damping}D * weight / out_weight AS share"
    return with_degrees.selectExpr("source", "fan_out", "target", transition_expr)


def _initialize_scores(
    out_degrees: DataFrame, mean_weight: float, damping: float
) -> DataFrame:
    """Estimate initial scores from each node's outgoing weight.

    When edge weights are traffic counts, a node's score is roughly proportional to its traffic.
    """
    score_per_weight = damping / (1 - damping) / (mean_weight or 1)
    return out_degrees.selectExpr(
        "id", f"1 + out_weight * {score_per_weight}D AS number"
    )


def _steps(graph: LinkBlocks, scores: DataFrame, scale: float) -> DataFrame:
    """Apply ``ITERATIONS_PER_JOB`` power iterations and return the updated scores.

    Each block also reports its score sums ``before`` and ``after`` the final iteration, and its
    maximum relative ``change``.
    """

    def rescale_and_send(block: Block, messages: pa.Table) -> pa.Table:
        return block.send(1 + (block.held(messages) - 1) * scale)

    def iterate(block: Block, messages: pa.Table) -> pa.Table:
        return block.send(1 + block.receive(messages))

    def iterate_and_save_state(block: Block, messages: pa.Table) -> pa.Table:
        new_scores = 1 + block.receive(messages)
        return pa.concat_tables([block.send(new_scores), block.hold(new_scores)])

    def run_final_iteration(block: Block, messages: pa.Table) -> pa.Table:
        prev_scores = block.held(messages)
        new_scores = 1 + block.receive(messages)
        max_change = (abs(new_scores - prev_scores) / new_scores).max(initial=0)
        state = block.hold(new_scores)
        for name, metric in (
            ("before", prev_scores.sum()),
            ("after", new_scores.sum()),
            ("change", max_change),
        ):
            state = state.append_column(name, pa.array([metric], pa.float64()))
        return state

    for step_func in (
        rescale_and_send,
        *[iterate] * (ITERATIONS_PER_JOB - 2),
        iterate_and_save_state,
    ):
        scores = graph.deliver(scores, step_func)
    metrics_schema = "before double, after double, change double"
    return graph.deliver(
        scores, run_final_iteration, f"{MESSAGE_SCHEMA}, {metrics_schema}"
    )
