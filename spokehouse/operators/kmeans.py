"""Lloyd's k-means from given initial labels. MLlib's initialization depends on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, posexplode


def refine_kmeans_clusters(
    points: DataFrame, vector_column: str, cluster_column: str
) -> DataFrame:
    """Update the integer labels in ``cluster_column`` until each point has its nearest centroid.

    No iteration increases the within-cluster sum of squares, so the result is never worse than the
    initial labels, and the centroids eventually repeat. ``points`` is scanned once per iteration.
    """
    labelled_points, centroid_history = points, []
    while (
        centroids := _compute_centroids(labelled_points, vector_column, cluster_column)
    ) and centroids not in centroid_history:
        labelled_points = points.withColumn(
            cluster_column, _nearest_centroid_label(vector_column, centroids)
        )
        centroid_history.append(centroids)
    return labelled_points


def _compute_centroids(
    points: DataFrame, vector_column: str, cluster_column: str
) -> dict[int, list[float]]:
    # Decimal sums are exact, so the centroids do not depend on row order.
    mean = avg(col("col").cast("decimal(24, 12)"))
    means = (
        points.select(cluster_column, posexplode(vector_column))
        .groupBy(cluster_column, "pos")
        .agg(mean)
    )
    centroids: dict[int, list[float]] = {}
    for label, _, value in sorted(means.collect()):
        centroids.setdefault(label, []).append(float(value))
    return centroids


def _nearest_centroid_label(
    vector_column: str, centroids: dict[int, list[float]]
) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        literals = ", ".join(f"{value!r}D" for value in centroid)
        squared_diffs = (
            f"zip_with({vector_column}, array({literals}), (a, b) -> (a - b) * (a - b))"
        )
        return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"

    candidates = ", ".join(
        f"({squared_distance_sql(centroid)} AS distance, {label} AS label)"
        for label, centroid in centroids.items()
    )
    return expr(f"array_min(array({candidates})).label")
