"""Deterministic k-means, independent of row order and partitioning.

Spark ML's k-means samples its initial centers per partition, so the same rows can produce different
clusters between runs. Here randomness comes from a hash of each point. Sampling a center, scoring
the initializations and running a Lloyd iteration each take one aggregation over all rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, let

NUM_INITIALIZATIONS = 8
MAX_ITERATIONS = 100
MEAN_DECIMALS = 11
# K-means has converged once at most this fraction of points would be reassigned.
CONVERGENCE_THRESHOLD = 0.002


@dataclass(frozen=True)
class KMeansResult:
    """Fitted clusters: ``centers`` determine assignment; ``means`` are the resulting centroids."""

    vector: str
    centers: np.ndarray
    means: np.ndarray

    def cluster(self) -> Column:
        """Return the zero-based cluster index of each point."""
        return _nearest_center_index(self.vector, self.centers)

    def distance(self) -> Column:
        """Return the Euclidean distance from each point to its cluster mean."""
        return F.sqrt(_squared_distances(self.vector, self.means)[self.cluster()])


def kmeans(points_df: DataFrame, vector: str, num_clusters: int) -> KMeansResult | None:
    """Fit non-empty clusters on the ``vector`` array column, or return None for empty input.

    With fewer distinct points than clusters, each distinct point is a cluster. The input is scanned
    once per iteration, so pass a materialized table.
    """
    centers = _first_centers(points_df, vector, num_clusters)
    if not len(centers):
        return None
    num_clusters, result = len(centers), None
    for _ in range(MAX_ITERATIONS):
        means, reassigned_fraction = _run_lloyd_iteration(
            points_df, vector, centers, result
        )
        if result and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return result
        if len(means) < num_clusters:
            result = None
            centers = np.vstack([means, _find_farthest_point(points_df, vector, means)])
        else:
            result = KMeansResult(vector, centers, means)
            centers = means
    raise RuntimeError(f"k-means didn't settle within {MAX_ITERATIONS} iterations")


def _run_lloyd_iteration(
    points_df: DataFrame, vector: str, centers: np.ndarray, before: KMeansResult | None
) -> tuple[np.ndarray, float]:
    """Assign points to centers; return non-empty cluster means and the fraction reassigned."""
    is_reassigned = F.col("cluster") != before.cluster() if before else F.lit(True)
    mean = F.array(*(F.avg(F.col(vector)[index]) for index in range(centers.shape[1])))
    cluster_stats = sorted(
        points_df.withColumn("cluster", _nearest_center_index(vector, centers))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            mean.alias("mean"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )
    # Round away floating-point differences caused by summation order.
    return (
        np.array([row.mean for row in cluster_stats]).round(MEAN_DECIMALS),
        reassigned_fraction,
    )


def _find_farthest_point(
    points_df: DataFrame, vector: str, centers: np.ndarray
) -> list[float]:
    return points_df.agg(
        F.max_by(vector, F.struct(_cost(vector, centers), vector))
    ).first()[0]


def _cost(vector: str, centers: np.ndarray) -> Column:
    """Return the squared distance from each point to its nearest center."""
    return F.array_min(_squared_distances(vector, centers))


def _squared_distances(vector: str, centers: np.ndarray) -> Column:
    def squared_distance(center: Column) -> Column:
        return array_sum(F.zip_with(vector, center, lambda a, b: (a - b) * (a - b)))

    return F.transform(F.array(*map(F.lit, centers)), squared_distance)


def _nearest_center_index(vector: str, centers: np.ndarray) -> Column:
    distances = _squared_distances(vector, centers)
    return let(
        distances, lambda dists: F.array_position(dists, F.array_min(dists)) - 1
    ).cast("int")


def _first_centers(points_df: DataFrame, vector: str, num_clusters: int) -> np.ndarray:
    """Return the lowest-cost set of distinct centers from parallel k-means++ initializations."""
    center_sets = [[] for _ in range(NUM_INITIALIZATIONS)]
    for step in range(num_clusters):
        sample_exprs = (
            _sample_next_center(vector, centers, step * NUM_INITIALIZATIONS + i)
            for i, centers in enumerate(center_sets)
        )
        sampled_points = points_df.agg(*sample_exprs).first()
        if None in tuple(sampled_points):
            break
        center_sets = [
            [*centers, point]
            for centers, point in zip(center_sets, sampled_points, strict=True)
        ]
    if not center_sets[0]:
        return np.empty(0)
    costs = points_df.agg(
        *(F.avg(_cost(vector, np.array(centers))) for centers in center_sets)
    ).first()
    return np.array(center_sets[np.round(tuple(costs), MEAN_DECIMALS).argmin()])


def _sample_next_center(vector: str, centers: list[list[float]], seed: int) -> Column:
    """Build an aggregate that samples a point weighted by cost; null if all points are centers."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), vector), 12) + 0.5) / 2**52
    weight = _cost(vector, np.array(centers)) if centers else F.lit(1.0)
    return F.min_by(vector, F.try_divide(-F.log(uniform), weight))
