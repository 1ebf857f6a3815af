"""K-means with explicit initial centroids, which ``pyspark.ml`` doesn't support.

Fixed initial centroids make the result deterministic and the cluster ids meaningful.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import literal
from playmart.operators.frames import aggregate_by

Point = Sequence[float]


def assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Sequence[Point],
    tolerance: float = 0.002,
    max_passes: int = 100,
) -> DataFrame:
    """Run k-means until no centroid moves by more than ``tolerance``, and add a ``cluster`` column.

    ``points`` should already be materialized. Each iteration is one aggregation that returns a row
    per cluster. An empty cluster is reinitialized at the point farthest from its assigned centroid,
    unless all points coincide with their centroids. Raises ``RuntimeError`` if the centroids have
    not converged after ``max_passes`` iterations.
    """
    centroids, point_expr = list(centroids), f"array({', '.join(feature_cols)})"
    for _ in range(max_passes):
        assigned = _with_nearest_centroid(points, feature_cols, centroids)
        cluster_stats = aggregate_by(
            assigned,
            ["cluster"],
            mean=f"array({', '.join(f'avg({col})' for col in feature_cols)})",
            radius="max(distance)",
        ).collect()
        max_shift = max(
            (math.dist(centroids[row.cluster], row.mean) for row in cluster_stats),
            default=0,
        )
        empty_clusters = set(range(len(centroids))) - {
            row.cluster for row in cluster_stats
        }
        can_split = bool(empty_clusters) and any(
            row.radius > 1e-20 for row in cluster_stats
        )
        if max_shift <= tolerance and not can_split:
            return assigned.drop("distance")
        for row in cluster_stats:
            centroids[row.cluster] = row.mean
        if can_split:
            farthest_expr = f"max(struct(distance, {point_expr} AS point)).point"
            centroids[min(empty_clusters)] = assigned.selectExpr(farthest_expr).first()[
                0
            ]
    raise RuntimeError(f"k-means has not converged after {max_passes} passes")


def _with_nearest_centroid(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    squared_distances = [
        " + ".join(
            f"pow({col} - {literal(float(value))}, 2)"
            for col, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    ]
    return points.selectExpr(
        "*", f"array({', '.join(squared_distances)}) AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "array_min(distances) AS distance",
        "cast(array_position(distances, array_min(distances)) - 1 AS int) AS cluster",
    )
