"""Cluster devices with similar faults, using k-means on their shares of late and resent rows."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    hypot,
    lit,
    max_by,
    stddev_pop,
    struct,
)

from fleettally.operators.expected import LATE, RESEND, has_pattern
from fleettally.sources.scratch import materialize

_FEATURE_COLUMNS = {"x": "late_share", "y": "resend_share"}
_CELLS_PER_DEVIATION = 16
_NUM_RESTARTS = 32
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_devices(log: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Return each device's late and resend shares, ``cluster`` and ``distance`` to its centroid.

    K-means is prone to local minima on skewed data, so many restarts are run on a coarse grid
    summary of the fleet. The best result is then refined over all devices until it converges.
    """
    shares = materialize(
        log.groupBy("di").agg(
            (count_if(has_pattern(LATE)) / count("*")).alias("late_share"),
            (count_if(has_pattern(RESEND)) / count("*")).alias("resend_share"),
        )
    )
    points = _standardize_features(shares)
    centroids, means = _refine_centroids(
        points, _find_initial_centroids(points, num_clusters), num_clusters
    )
    return (
        points.withColumn("cluster", _nearest_centroid(centroids))
        .withColumn("distance", get(_distances(means), "cluster"))
        .drop(*_FEATURE_COLUMNS)
    )


def _standardize_features(shares: DataFrame) -> DataFrame:
    feature_stats = shares.agg(
        *(
            struct(avg(s), stddev_pop(s), F.min(s) < F.max(s))
            for s in _FEATURE_COLUMNS.values()
        )
    ).first()
    return shares.withColumns(
        {
            axis: (col(share_col) - mean) / stddev if has_variance else lit(0.0)
            for (axis, share_col), (mean, stddev, has_variance) in zip(
                _FEATURE_COLUMNS.items(), feature_stats
            )
        }
    )


def _distances(centroids: np.ndarray) -> Column:
    return array([hypot(col("x") - x, col("y") - y) for x, y in centroids.tolist()])


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_initial_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Cluster the occupied grid cells. Cells widen with distance from the mean, so even a
    trillion devices span fewer than 500 cells on each axis."""
    cell_keys = [
        floor(asinh(axis) * _CELLS_PER_DEVIATION).alias(f"cell_{axis}")
        for axis in _FEATURE_COLUMNS
    ]
    cells = points.groupBy(cell_keys).agg(avg("x"), avg("y"), count("*")).collect()
    if not cells:
        return np.zeros((1, 2))
    summary = np.array(sorted(cells), dtype=float)
    rng = np.random.default_rng(0)
    runs = [
        _k_means(summary[:, 2:4], summary[:, 4], num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    _, centroids = min(runs, key=lambda run: np.float32(run[0]))
    return np.array(sorted(centroids.tolist()))


def _k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    best_cost = np.inf
    while (cost := weights @ squared_distances(centroids).min(axis=1)) < best_cost:
        best_cost, labels = cost, squared_distances(centroids).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in cluster_masks]
        )
    return best_cost, centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm over all devices and return the final centroids and cluster means."""
    point = struct("x", "y")
    while True:
        distance = array_min(_distances(centroids))
        cluster_stats = sorted(
            points.groupBy(_nearest_centroid(centroids).alias("cluster"))
            .agg(
                array(avg("x"), avg("y")).alias("mean"),
                max_by(point, struct(distance, point)).alias("farthest"),
                (F.min(point) != F.max(point)).alias("divisible"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in cluster_stats] or centroids)
        if (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() < _CONVERGENCE_TOLERANCE
        ):
            candidate_centroids = [
                cluster.farthest for cluster in cluster_stats if cluster.divisible
            ]
            if len(means) == num_clusters or not candidate_centroids:
                return centroids, means
            means = np.vstack([means, candidate_centroids[0]])
        centroids = means
