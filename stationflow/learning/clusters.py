"""Cluster stations into climate types with k-means on their average weather.

MLlib's k-means uses random initialisation and may leave clusters empty. This implementation
initialises one run per feature from equal-frequency bins. Every iteration reduces the error, so
the result is at least as good as the best of those binnings, and no random seed is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    size,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from stationflow.functions.documents import collection_literal
from stationflow.session import checkpoint

# A run has converged when at most this fraction of the points would still change cluster.
_CONVERGENCE_THRESHOLD = 0.015
_MAX_ITERATIONS = 500

# Squared distances below this are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-20

_KMEANS_RUNS_TYPE = (
    "array<struct<centres: array<array<double>>, previous: array<array<double>>>>"
)


def climate_clusters(
    observations: DataFrame, k: int = 5, min_rows: int = 24
) -> DataFrame:
    """Return each station's mean temperature, cloud, wind, share of wet rows and `cluster_id`."""
    features = {
        "mean_temp_c": avg("temp_c"),
        "mean_cloud_cover": avg("cloud_cover"),
        "mean_wind_kmph": avg("windspeed_kmph"),
        "wet_share": avg((col("precipmm") > 0).cast("int")),
    }
    profiles = (
        observations.dropna(
            subset=["temp_c", "cloud_cover", "windspeed_kmph", "precipmm"]
        )
        .groupBy("station_id")
        .agg(
            *(expr.alias(name) for name, expr in features.items()),
            count("*").alias("n"),
        )
        .filter(col("n") >= min_rows)
        .drop("n")
    )
    return with_clusters(checkpoint(profiles), list(features), k)


def with_clusters(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add `cluster_id` to a checkpointed DataFrame using k-means on its standardised features.

    All runs advance together. Each iteration is a single aggregation by run and cluster.
    """
    n_rows, point = _standardise_features(df, features)
    if not n_rows:
        return df.withColumn("cluster_id", lit(0))
    points = df.select(point.alias("point"))
    # The last run starts from the overall mean and adds the farthest point in each iteration.
    inits = [
        *_init_centroids(points, len(features), n_rows, k),
        np.zeros((1, len(features))),
    ]
    runs = [_KMeansRun(centroids) for centroids in inits]

    for _ in range(_MAX_ITERATIONS):
        active_runs = [run for run in runs if not run.settled]
        if not active_runs:
            break
        stats = _aggregate_clusters(points, active_runs)
        for index, run in enumerate(active_runs):
            run.advance([row for row in stats if row.search == index], k)
    else:
        raise ArithmeticError("k-means did not settle")

    best_run = max(runs, key=lambda run: run.explained)
    centroids = collection_literal(best_run.previous.tolist(), "array<array<double>>")
    return df.withColumn("cluster_id", _nearest_centroid(point, centroids))


@dataclass
class _KMeansRun:
    """State of one k-means run. After convergence, the `previous` centroids define its clusters.

    `explained` is the between-cluster sum of squares. Higher means less within-cluster variance.
    """

    centres: np.ndarray
    previous: np.ndarray | None = None
    explained: float = 0.0
    settled: bool = False

    def advance(self, stats: list[Row], k: int) -> None:
        """Update `centres` from their cluster statistics, or mark the run as converged."""
        if sum(row.moved for row in stats) <= _CONVERGENCE_THRESHOLD * sum(
            row.n for row in stats
        ):
            self.settled = True
            return
        sizes = np.zeros(len(self.centres))
        totals = np.zeros_like(self.centres)
        for row in stats:
            sizes[row.cluster] += row.n
            totals[row.cluster] += row.total
        non_empty = sizes > 0
        means = totals[non_empty] / sizes[non_empty, None]
        self.explained = np.sum(means * totals[non_empty])
        self.previous, self.centres = self.centres, means
        widest_cluster = max(stats, key=lambda row: row.reach)
        if len(means) < k and widest_cluster.reach > _DISTANCE_EPSILON:
            self.previous, self.centres = None, np.vstack(
                [means, widest_cluster.farthest]
            )


def _aggregate_clusters(points: DataFrame, runs: list[_KMeansRun]) -> list[Row]:
    """Assign points to their nearest centroid in each run and collect per-cluster statistics."""
    states = [
        {"centres": run.centres.tolist(), "previous": np.asarray(run.previous).tolist()}
        for run in runs
    ]
    point = col("point")
    centroids = col("state.centres")
    run_states = posexplode(collection_literal(states, _KMEANS_RUNS_TYPE)).alias(
        "search", "state"
    )
    is_unchanged = col("cluster").eqNullSafe(
        _nearest_centroid(point, col("state.previous"))
    )
    axes = range(runs[0].centres.shape[1])
    return (
        points.select(point, run_states)
        .withColumn("cluster", _nearest_centroid(point, centroids))
        .withColumn("reach", array_min(_squared_distances(point, centroids)))
        .groupBy("search", "cluster")
        .agg(
            count("*").alias("n"),
            count_if(~is_unchanged).alias("moved"),
            array(*(F.sum(point[axis]) for axis in axes)).alias("total"),
            F.max("reach").alias("reach"),
            max_by(point, "reach").alias("farthest"),
        )
        .collect()
    )


def _standardise_features(df: DataFrame, features: Sequence[str]) -> tuple[int, Column]:
    """Return the row count and an array column of feature z-scores (0 for constant features)."""
    moments = [
        array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in features
    ]
    n_rows, *feature_stats = df.agg(count("*"), *moments).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    return n_rows, array(z_scores)


def _init_centroids(
    points: DataFrame, n_dims: int, n_rows: int, k: int
) -> list[np.ndarray]:
    """Return initial centroids for each axis: the means of `k` quantile bins along it."""
    bin_ends = accumulate(n_rows // k + (index < n_rows % k) for index in range(k))
    quantiles = [(end - 0.5) / n_rows for end in bin_ends]
    axes = [col("point")[axis] for axis in range(n_dims)]
    bounds = points.agg(*(percentile_approx(axis, quantiles) for axis in axes)).first()
    axis_bounds = collection_literal(list(bounds), "array<array<double>>")[col("axis")]
    bins = (
        points.select("point", posexplode("point").alias("axis", "value"))
        .groupBy(
            "axis", size(F.filter(axis_bounds, lambda bound: bound < col("value")))
        )
        .agg(array(*map(avg, axes)).alias("mean"))
        .collect()
    )
    return [
        np.array([b.mean for b in sorted(bins) if b.axis == axis])
        for axis in range(n_dims)
    ]


def _squared_distances(point: Column, centroids: Column) -> Column:
    """Return the squared Euclidean distance from a point to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroids, squared_distance)


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return the index of the centroid nearest to a point, breaking ties by lowest index."""
    distances = _squared_distances(point, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
