"""Cluster stores by seasonal sales profile using k-means.

Lloyd's algorithm is sensitive to initialization, and MLlib's KMeans initializes only once. This
module samples many k-means++ initializations and optimizes them together, with one pass over all
stores per iteration. The lowest-cost run is then iterated until its centroids converge.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.star import StarSchema
from tillhouse.sources.scratch import materialize

_MONTH_COLUMNS = [f"month_{month}" for month in range(1, 13)]
_NUM_INITIALIZATIONS = 48
# Runs are compared once none reduces its cost by more than this fraction in an iteration.
_CONVERGENCE_TOLERANCE = 0.002
# Points closer than this are treated as identical.
_NEGLIGIBLE = 1e-9


def build_seasonal_profiles(star: StarSchema) -> DataFrame:
    """Compute each store's mean sales per calendar month, normalized by the 12-month average.

    Stores with a missing month or a non-positive average are excluded.
    """
    monthly_df = star.sales.groupBy(
        "store_id", F.month("store_date").alias("month")
    ).agg(F.avg("weekly_sales").alias("mean"))
    pivot_exprs = (
        f"max(IF(month = {n}, mean, NULL)) AS {name}"
        for n, name in enumerate(_MONTH_COLUMNS, 1)
    )
    pivoted_df = monthly_df.groupBy("store_id").agg(*map(F.expr, pivot_exprs))
    return (
        pivoted_df.withColumn("average", F.expr(f"({' + '.join(_MONTH_COLUMNS)}) / 12"))
        .filter("average > 0")
        .selectExpr(
            "store_id", *(f"{name} / average AS {name}" for name in _MONTH_COLUMNS)
        )
    )


def season_clusters(star: StarSchema, clusters: int = 4) -> DataFrame:
    """Return each store's cluster and its distance to the centroid.

    Clusters are numbered in order of their lowest store ID.
    """
    profiles_df = materialize(build_seasonal_profiles(star))
    if profiles_df.isEmpty():
        return profiles_df.selectExpr("store_id", "0 AS cluster_id", "0D AS distance")
    centroids = _best_start(profiles_df, _init_centroids(profiles_df, clusters))
    seen_centroids = set()
    while centroids.tobytes() not in seen_centroids:
        seen_centroids.add(centroids.tobytes())
        assigned_df = profiles_df.withColumn(
            "distances", _centroid_distances(centroids)
        ).withColumn(
            "nearest",
            F.expr("int(array_position(distances, array_min(distances))) - 1"),
        )
        cluster_stats = assigned_df.groupBy("nearest").agg(
            F.min("store_id").alias("first_store"),
            F.array(*map(F.avg, _MONTH_COLUMNS)).alias("mean"),
            F.max(F.array_min("distances")).alias("radius"),
        )
        cluster_stats = sorted(cluster_stats.collect(), key=lambda row: row.first_store)
        means = np.array([row.mean for row in cluster_stats])
        centroid_indices = [row.nearest for row in cluster_stats]
        if (
            len(cluster_stats) < clusters
            and max(row.radius for row in cluster_stats) > _NEGLIGIBLE
        ):
            farthest_df = assigned_df.agg(
                F.max_by(F.array(*_MONTH_COLUMNS), F.array_min("distances"))
            )
            centroids = np.vstack([centroids[centroid_indices], farthest_df.first()[0]])
        elif np.abs(means - centroids[centroid_indices]).max() > _NEGLIGIBLE:
            centroids = means
        else:
            cluster_id = F.array_position(
                F.lit(centroid_indices), F.col("nearest")
            ).cast("int")
            distance = F.array_min("distances").alias("distance")
            return assigned_df.select(
                "store_id", cluster_id.alias("cluster_id"), distance
            )
    raise ArithmeticError("the clusters have stalled before converging")


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Build an array column of Euclidean distances from a profile to each centroid."""
    squared_distance_exprs = (
        " + ".join(
            f"pow({name} - {float(value)}D, 2)"
            for name, value in zip(_MONTH_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.array(*(F.expr(f"sqrt({expr})") for expr in squared_distance_exprs))


def _init_centroids(profiles_df: DataFrame, clusters: int) -> np.ndarray:
    """Sample the initial centroids for every run using k-means++.

    Each store is weighted by its squared distance to the nearest centroid chosen so far. Dividing
    the weights by exponential random variates and taking the maximum gives a weighted sample.
    """
    centroids = np.empty((_NUM_INITIALIZATIONS, 0, len(_MONTH_COLUMNS)))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sq_distances = _compute_squared_distances(batch, centroids)
            weights = sq_distances.min(axis=1) if centroids.size else 1
            scores = (
                weights
                / batch["luck"].flatten().to_numpy().reshape(-1, _NUM_INITIALIZATIONS).T
            )
            candidates = {
                "bid": scores.max(axis=1),
                "profile": list(points[scores.argmax(axis=1)]),
            }
            yield pa.record_batch({"start": range(_NUM_INITIALIZATIONS), **candidates})

    for centroid_index in range(clusters):
        uniform_sql = f"(shiftrightunsigned(xxhash64(store_id, {centroid_index}, start), 12) + 0.5) / pow(2, 52)"
        exponential_variates = F.expr(
            f"transform(sequence(1, {_NUM_INITIALIZATIONS}), start -> -ln({uniform_sql}))"
        )
        candidates_df = profiles_df.withColumn("luck", exponential_variates)
        candidates_df = candidates_df.mapInArrow(
            sample_candidates, "start long, bid double, profile array<double>"
        )
        sampled_rows = sorted(
            candidates_df.groupBy("start").agg(F.max_by("profile", "bid")).collect()
        )
        centroids = np.concatenate(
            [centroids, [[profile] for _, profile in sampled_rows]], axis=1
        )
    return centroids


def _best_start(profiles_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all initializations at once and return the lowest-cost centroids."""
    num_runs, clusters, _ = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sq_distances = _compute_squared_distances(batch, centroids)
            membership = (
                sq_distances.argmin(axis=1, keepdims=True)
                == np.arange(clusters)[:, None]
            )
            sums = np.dstack(
                [
                    membership.sum(axis=2),
                    (membership * sq_distances).sum(axis=2),
                    membership @ points,
                ]
            )
            yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    previous_costs = np.full(num_runs, np.inf)
    while True:
        sums_df = (
            profiles_df.mapInArrow(compute_partial_sums, "slot long, value double")
            .groupBy("slot")
            .sum("value")
        )
        sums = (
            sums_df.toArrow()
            .sort_by("slot")[1]
            .to_numpy()
            .reshape(num_runs, clusters, -1)
        )
        sizes = sums[..., :1]
        costs = sums[..., 1].sum(axis=1)
        centroids = np.where(sizes > 0, sums[..., 2:] / np.maximum(sizes, 1), centroids)
        if not (
            previous_costs - costs > _CONVERGENCE_TOLERANCE * costs + _NEGLIGIBLE
        ).any():
            return centroids[costs.argmin()]
        previous_costs = costs


def _compute_squared_distances(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's profiles and their squared distances, indexed by (run, centroid, profile)."""
    points = np.column_stack([batch[name].to_numpy() for name in _MONTH_COLUMNS])
    sq_norms = (centroids**2).sum(axis=2, keepdims=True) + (points**2).sum(axis=1)
    return points, np.maximum(sq_norms - 2 * centroids @ points.T, 0)
