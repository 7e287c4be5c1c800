"""K-means clustering for 2D points.

A single initialization often converges to a poor local optimum, and trying many on the full dataset
would take many passes. Instead, Spark aggregates the points into a grid of bounded size,
initializations are compared on the grid, and the best one is refined in Spark on the full dataset.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.sources.storage import materialize

GRID_CELLS = 5_000
# A level-n grid has 2**n intervals on each side of 0. Double precision limits it to 52 levels.
_COARSEST_LEVEL, _FINEST_LEVEL = 5, 52
_NUM_INITIALIZATIONS = 24
_GRID_STEPS = 100

Centroid = tuple[float, float]


def kmeans(
    df: DataFrame, x: str, y: str, k: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Fit `k` centroids, or one per distinct point if there are fewer. Coordinates must be finite.

    Returns `centre_x`, `centre_y`, a 1-based `cluster_no` ordered by those columns, and `point_count`,
    the number of rows assigned to the cluster. Every centroid is within `tolerance` of its cluster's mean.
    """
    points = df.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count("*").alias("weight")
    )
    points = materialize(points, "points")
    centroids = _init_centroids(
        _aggregate_to_grid(points), k, np.random.default_rng(seed)
    )
    while centroids:
        means = {
            row["cluster"]: (row["x"], row["y"])
            for row in _compute_cluster_means(
                points, _nearest_centroid_index(centroids)
            ).collect()
        }
        if len(means) < len(centroids):
            nonempty_centroids = sorted(means.values())
            centroids = sorted(
                {*nonempty_centroids, _find_farthest_point(points, nonempty_centroids)}
            )
        elif all(
            np.hypot(*np.subtract(means[i], centroid)) <= tolerance
            for i, centroid in enumerate(centroids)
        ):
            break
        else:
            centroids = sorted(means.values())
    centroid = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )[F.col("cluster")]
    return _compute_cluster_means(points, _nearest_centroid_index(centroids)).select(
        (F.col("cluster") + 1).alias("cluster_no"),
        centroid[0].alias("centre_x"),
        centroid[1].alias("centre_y"),
        F.col("weight").alias("point_count"),
    )


def _squared_distances(centroids: list[Centroid]) -> Column:
    return F.array(
        *[(F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids]
    ).cast("array<double>")


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    """Return the 0-based index of the nearest centroid; ties go to the lowest index."""
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_farthest_point(points: DataFrame, centroids: list[Centroid]) -> Centroid:
    return tuple(
        points.agg(
            F.max_by(F.array("x", "y"), F.array_min(_squared_distances(centroids)))
        ).first()[0]
    )


def _compute_cluster_means(points: DataFrame, cluster: Column) -> DataFrame:
    weight = F.col("weight")
    means = [
        (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(axis) for axis in ("x", "y")
    ]
    return points.groupBy(cluster.alias("cluster")).agg(
        *means, F.sum(weight).alias("weight")
    )


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return (x, y, weight) for each non-empty cell of a square grid, with at most `GRID_CELLS` rows.

    Each level splits a cell into up to four, so the grid is refined only while the worst case fits the limit.
    """
    max_abs_coord, distinct_count = points.agg(
        F.max(F.greatest(F.abs("x"), F.abs("y"))), F.count("*")
    ).first()
    level = _COARSEST_LEVEL
    while True:
        cell = F.struct(
            *[
                F.floor(F.col(axis) / (max_abs_coord or 1.0) * 2.0**level)
                for axis in ("x", "y")
            ]
        )
        cells = (
            _compute_cluster_means(points, cell).select("x", "y", "weight").collect()
        )
        extra_levels = min(
            int(math.log(GRID_CELLS / max(len(cells), 1), 4)), _FINEST_LEVEL - level
        )
        if len(cells) == distinct_count or extra_levels < 1:
            return np.array(sorted(cells), dtype=float).reshape(-1, 3)
        level += extra_levels


def _init_centroids(
    cells: np.ndarray, k: int, rng: np.random.Generator
) -> list[Centroid]:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest inertia."""
    coords, weights = cells[:, :2], cells[:, 2]
    if len(coords) <= k:
        return sorted(map(tuple, coords.tolist()))

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    coords[
                        rng.choice(
                            len(coords), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_STEPS):
            assignments = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)]
                * weights[:, None]
            )
            sizes = assignments.sum(axis=0)[:, None]
            previous = centroids
            centroids = np.divide(
                assignments.T @ coords, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.array_equal(previous, centroids):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(_NUM_INITIALIZATIONS))
    best_centroids = min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return sorted(map(tuple, best_centroids.tolist()))
