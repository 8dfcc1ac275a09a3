"""Lloyd's k-means initialised from existing cluster assignments, which MLlib doesn't support."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.workspace import materialize

MAX_ITERATIONS = 1000


def refine_clusters(points: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    """Reassign points to the nearest centroid until convergence and add ``squared_distance``.

    ``cluster_no`` holds the initial assignments and is overwritten. The number of clusters should
    be small. No iteration increases the total squared distance, so the result is no worse than the
    initial clustering. Each iteration is one aggregation that collects only the centroids.
    """
    points = materialize(points)
    centroid_sql = f"array({', '.join(f'avg({vector_col}[{axis}])' for axis in range(dimensions))})"
    previous, assigned = "NULL", "cluster_no"
    for _ in range(MAX_ITERATIONS):
        clusters = (
            points.selectExpr(
                vector_col, f"{assigned} AS assigned", f"{previous} AS previous"
            )
            .groupBy("assigned")
            .agg(
                *named_columns(
                    mean=centroid_sql,
                    moved="count_if(assigned IS DISTINCT FROM previous)",
                )
            )
            .collect()
        )
        if not clusters:
            return points.selectExpr("*", "double(NULL) AS squared_distance")
        nearest = _nearest_centroid_sql(
            vector_col, {row.assigned: row.mean for row in clusters}
        )
        if not any(row.moved for row in clusters):
            other_cols = [name for name in points.columns if name != "cluster_no"]
            return points.selectExpr(*other_cols, f"inline(array({nearest}))")
        previous = assigned
        assigned = f"{nearest}.cluster_no"
    raise RuntimeError(f"the groups had not settled after {MAX_ITERATIONS} steps")


def _nearest_centroid_sql(vector_col: str, centroids: dict[int, list[float]]) -> str:
    """Build SQL for the ``squared_distance`` and ``cluster_no`` of the nearest centroid."""
    candidates = []
    for cluster_no, centroid in sorted(centroids.items()):
        centroid_sql = f"array({', '.join(f'{value!r}D' for value in centroid)})"
        squared_diffs = (
            f"zip_with({vector_col}, {centroid_sql}, (x, c) -> (x - c) * (x - c))"
        )
        distance = f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
        candidates.append(
            f"struct({distance} AS squared_distance, {cluster_no} AS cluster_no)"
        )
    return f"array_min(array({', '.join(candidates)}))"
