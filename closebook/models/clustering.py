"""Cluster tickers into sector-like groups using k-means on their return profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from closebook.functions import vectors
from closebook.operators.profiles import ReturnProfiles


def cluster_profiles(
    profiles: ReturnProfiles,
    n_clusters: int = 8,
    n_init: int = 8,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each ticker's ``cluster_no`` and its ``distance`` to that cluster's centroid.

    Multiple initializations share the same passes over the data, and the one with the lowest inertia is kept.
    Seeds are the first tickers by symbol rather than a random sample, so unlike MLlib's k-means the result
    is independent of input partitioning. Iteration stops when the fraction of tickers that would change
    cluster is at most ``tolerance``. Convergence is guaranteed because every reassignment reduces inertia.
    """
    if not profiles.count:
        return profiles.rows.selectExpr(
            "requested_symbol", "0 AS cluster_no", "0D AS distance"
        )
    n_clusters = min(n_clusters, profiles.count)
    n_init = min(n_init, profiles.count // n_clusters)
    seeds = (
        profiles.rows.orderBy("requested_symbol").limit(n_init * n_clusters).toArrow()
    )
    prev_centroids = vectors.to_matrix(seeds["profile"]).reshape(n_init, n_clusters, -1)

    # Tickers are assigned to the nearest of ``prev_centroids``; ``centroids`` are the means of those clusters.
    centroids, _, _ = _update_centroids(profiles, prev_centroids, prev_centroids)
    while True:
        next_centroids, explained_variance, reassigned_counts = _update_centroids(
            profiles, centroids, prev_centroids
        )
        best_init = int(explained_variance.round(9).argmax())
        if reassigned_counts[best_init] <= tolerance * profiles.count:
            return _assign_clusters(
                profiles.rows, prev_centroids[best_init], centroids[best_init]
            )
        prev_centroids = centroids
        centroids = next_centroids


def _update_centroids(
    profiles: ReturnProfiles, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one iteration for all initializations; return new centroids, explained variance and reassignment counts."""
    n_init, n_clusters, n_features = centroids.shape

    def sum_by_cluster(batch: np.ndarray) -> np.ndarray:
        sums = []
        for current, previous in zip(centroids, prev_centroids):
            labels = vectors.nearest_centroid(batch, current)
            is_reassigned = labels != vectors.nearest_centroid(batch, previous)
            sums.append(
                np.eye(n_clusters)[labels].T
                @ np.column_stack([batch, np.ones(len(batch)), is_reassigned])
            )
        return np.stack(sums)

    totals = profiles.total(sum_by_cluster, (n_init, n_clusters, n_features + 2))
    sums, sizes, reassigned_counts = np.split(
        totals, [n_features, n_features + 1], axis=2
    )
    next_centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return (
        next_centroids,
        (sums * next_centroids).sum(axis=(1, 2)) / profiles.count,
        reassigned_counts.sum(axis=(1, 2)),
    )


def _assign_clusters(
    df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    @arrow_udf("cluster_no int, distance double")
    def predict_cluster(profile: pa.Array) -> pa.Array:
        batch = vectors.to_matrix(profile)
        labels = vectors.nearest_centroid(batch, prev_centroids)
        distances = np.linalg.norm(batch - centroids[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster_no", "distance"]
        )

    return df.withColumn("placement", predict_cluster("profile")).selectExpr(
        "requested_symbol", "placement.*"
    )
