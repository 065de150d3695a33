"""Liquidity regimes from k-means clustering of order book spread and depth.

Most iterations of Lloyd's algorithm run on a coarse grid of weighted cells, which stays small
regardless of input size. Typically only one or two passes over the full data are then needed to
make the cluster assignments exact.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    get,
    lit,
    ln,
    max_by,
    struct,
    width_bucket,
)

from tickloom.functions.columns import basis_points, named_struct
from tickloom.functions.levels import total_notional
from tickloom.operators import books
from tickloom.workspace import materialize

FEATURE_COLUMNS = ("log_spread", "log_depth")
GRID_CELLS_PER_AXIS = 128
GRID_KMEANS_ITERATIONS = 200
MAX_ITERATIONS = 500


def liquidity_features(snapshots: DataFrame, depth: int = 5) -> DataFrame:
    """Return the log spread and log notional of the top levels for each distinct uncrossed book."""
    bid = get("bid", 0)["price"]
    ask = get("ask", 0)["price"]
    return (
        books.with_levels(snapshots, depth)
        .where(ask > bid)
        .select(
            "seq",
            ln(basis_points(ask - bid, (ask + bid) / 2)).alias("log_spread"),
            ln(total_notional("bid") + total_notional("ask")).alias("log_depth"),
        )
        .distinct()
    )


def liquidity_regimes(
    snapshots: DataFrame, count: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each book's regime and centroid. Regimes are numbered from 1 by ascending spread."""
    points = materialize(liquidity_features(snapshots))
    centroids = fit_centroids(points, count, tolerance)
    regime = _nearest_centroid(centroids)["place"]

    def centroid_coordinate(axis: int) -> Column:
        return get(lit(centroids[:, axis].tolist()), col("regime") - 1)

    return points.withColumn("regime", regime + 1).withColumns(
        {
            "centre_spread": centroid_coordinate(0),
            "centre_depth": centroid_coordinate(1),
        }
    )


def fit_centroids(points: DataFrame, count: int, tolerance: float) -> np.ndarray:
    """Return sorted k-means centroids, each within ``tolerance`` of the mean of its cluster.

    No cluster is empty, so fewer than ``count`` centroids are returned only if there are fewer
    distinct points.
    """
    cells = _aggregate_to_grid(points)
    if not len(cells):
        return np.zeros((1, len(FEATURE_COLUMNS)))
    centroids = _weighted_kmeans(cells[:, :-1], cells[:, -1], count)
    for _ in range(MAX_ITERATIONS):
        centroids = np.unique(centroids, axis=0)
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.place")
            .agg(
                array(*map(avg, FEATURE_COLUMNS)).alias("mean"),
                F.max("nearest.distance").alias("reach"),
                max_by(array(*FEATURE_COLUMNS), "nearest.distance").alias("outlier"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in sorted(clusters)])
        widest_cluster = max(clusters, key=lambda cluster: cluster.reach)
        centroids = centroids[sorted(cluster.place for cluster in clusters)]
        if len(centroids) < count and widest_cluster.reach > 0:
            centroids = np.vstack([centroids, widest_cluster.outlier])
        elif np.linalg.norm(means - centroids, axis=1).max() <= tolerance:
            return centroids
        else:
            centroids = means
    raise RuntimeError(f"the regimes did not settle within {MAX_ITERATIONS} passes")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``place``)."""

    def squared_distance(centroid: list[float]) -> Column:
        deltas = [
            col(feature) - value for feature, value in zip(FEATURE_COLUMNS, centroid)
        ]
        return sum(delta * delta for delta in deltas)

    candidates = [
        named_struct(distance=squared_distance(centroid), place=lit(index))
        for index, centroid in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Bucket points into a grid over their range and return each non-empty cell's mean and count."""
    bounds = points.agg(
        *[struct(F.min(feature), F.max(feature)) for feature in FEATURE_COLUMNS]
    ).first()
    buckets = [
        width_bucket(feature, lit(low), lit(high), GRID_CELLS_PER_AXIS)
        for feature, (low, high) in zip(FEATURE_COLUMNS, bounds)
    ]
    summary = array(*map(avg, FEATURE_COLUMNS), F.count("*")).alias("summary")
    return np.array(
        sorted(row.summary for row in points.groupBy(*buckets).agg(summary).collect())
    )


def _weighted_kmeans(cells: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Run weighted k-means with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(0)
    centroids = cells[[weights.argmax()]]
    for _ in range(min(count, len(cells)) - 1):
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(GRID_KMEANS_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = weights * (assignments == np.unique(assignments)[:, None])
        centroids, previous = (
            member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return centroids
