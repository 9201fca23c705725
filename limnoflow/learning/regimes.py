"""Cluster temperature profiles into thermal regimes with k-means.

MLlib's k-means initialises from a sample that depends on partitioning, and may leave a cluster
empty. This implementation initialises from a histogram, so the results are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    posexplode,
    size,
    struct,
)

from limnoflow.functions.arrays import interpolate
from limnoflow.functions.numeric import clip
from limnoflow.schemas import PROFILE_KEY

_N_DEPTHS = 5
_HISTOGRAM_TEMPERATURE_RANGE = (-5.0, 45.0)
_HISTOGRAM_BIN_WIDTH = 0.25
_DECIMALS = 12
_DISTANCE_TOLERANCE = 1e-9

# Scaling by a power of two is exact. These prevent overflow in sums and squares if a model diverges.
_SUM_SCALE = 2.0**64
_SQUARE_SCALE = 2.0**520


@dataclass(frozen=True)
class RegimeModel:
    """Fitted k-means model: ``anchors`` are the assignment centroids, ``centres`` the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Return each profile's ``regime`` (1 is the coldest surface) and distance to its centre."""
        distance = element_at(_centroid_distances(self.centres), col("regime")).alias(
            "distance"
        )
        assigned = points.withColumn(
            "regime", _nearest_centroid_index(self.anchors) + 1
        )
        return assigned.select(*PROFILE_KEY, "regime", distance)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per regime, for storage."""
        centroid_pairs = arrays_zip(
            _centroids_literal(self.centres).alias("centre"),
            _centroids_literal(self.anchors).alias("anchor"),
        )
        rows = spark.range(1, numPartitions=1).select(posexplode(centroid_pairs))
        return rows.select((col("pos") + 1).alias("regime"), "col.*")


def extract_profile_features(profiles: DataFrame) -> DataFrame:
    """Resample each profile with at least two readings to five evenly spaced depths, top to bottom."""
    depths = col("depths")
    temperatures = col("temperatures")
    top, bottom = depths[0], element_at(depths, -1)
    interpolated = [
        interpolate(depths, temperatures, top + (bottom - top) * step / (_N_DEPTHS - 1))
        for step in range(1, _N_DEPTHS - 1)
    ]
    point = array(temperatures[0], *interpolated, element_at(temperatures, -1))
    return profiles.where(size(depths) >= 2).select(*PROFILE_KEY, point.alias("point"))


def fit_regimes(
    points: DataFrame, n_clusters: int = 6, tolerance: float = 0.005
) -> RegimeModel:
    """Run Lloyd's algorithm until at most a ``tolerance`` fraction of ``points`` change cluster.

    Each iteration is one aggregation to ``n_clusters`` rows. An empty cluster is reinitialised at
    the point farthest from its centroid. ``points`` is read every iteration, so materialize it first.
    """
    centroids = _init_centroids(points, n_clusters)
    prev_centroids = None
    if not len(centroids):
        return RegimeModel(centroids, centroids)
    while True:
        clusters = _summarize_clusters(
            points, centroids, centroids if prev_centroids is None else prev_centroids
        )
        reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.n for cluster in clusters
        )
        if prev_centroids is not None and reassigned_fraction <= tolerance:
            order = np.lexsort(centroids.T[::-1])
            return RegimeModel(prev_centroids[order], centroids[order])
        non_empty = centroids[[cluster.number for cluster in clusters]]
        if (
            len(non_empty) < n_clusters
            and (farthest := _find_farthest_point(points, non_empty)).gap
            > _DISTANCE_TOLERANCE
        ):
            centroids = np.vstack([non_empty, farthest.point])
            prev_centroids = None
        else:
            centroids = np.array([cluster.mean for cluster in clusters])
            prev_centroids = non_empty


def _summarize_clusters(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    cluster_id = col("number")
    clusters = (
        points.withColumn("number", _nearest_centroid_index(centroids))
        .groupBy(cluster_id)
        .agg(
            count("*").alias("n"),
            _rounded_centroid().alias("mean"),
            count_if(cluster_id != _nearest_centroid_index(prev_centroids)).alias(
                "moved"
            ),
        )
    )
    return sorted(clusters.collect())


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> Row:
    min_distance = array_min(_centroid_distances(centroids))
    return points.agg(F.max(struct(min_distance.alias("gap"), "point"))).first()[0]


def _init_centroids(points: DataFrame, n_clusters: int) -> np.ndarray:
    """Cluster a histogram of top and bottom temperature (at most 201 x 201 bins) on the driver."""
    top_bin, bottom_bin = (
        floor(
            clip(element_at("point", index), *_HISTOGRAM_TEMPERATURE_RANGE)
            / _HISTOGRAM_BIN_WIDTH
        )
        for index in (1, -1)
    )
    bins = sorted(
        points.groupBy(top_bin, bottom_bin)
        .agg(count("*"), _rounded_centroid())
        .collect()
    )
    weights = np.array([row[2] for row in bins], dtype=float)
    means = np.array([row[3] for row in bins]).reshape(-1, _N_DEPTHS)
    if len(means) <= n_clusters:
        return means
    return _weighted_kmeans(means / _SUM_SCALE, weights, n_clusters) * _SUM_SCALE


def _weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run seeded k-means++ initialisation and Lloyd's algorithm on weighted histogram bins."""

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return np.hypot.reduce(means[:, None] - centroids, axis=2)

    rng = np.random.default_rng(0)
    centroids = means[[weights.argmax()]]
    while len(centroids) < n_clusters:
        min_distances = compute_distances(centroids).min(axis=1)
        sampling_weights = weights * (min_distances / min_distances.max()) ** 2
        centroids = np.vstack(
            [centroids, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
    while True:
        labels = compute_distances(centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                np.average(means, axis=0, weights=weights * (labels == k))
                for k in np.unique(labels)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            return centroids
        centroids = new_centroids


def _rounded_centroid() -> Column:
    """Return the mean point, rounded to mask differences in summation order across tasks."""
    means = [
        avg(col("point")[axis] / _SUM_SCALE) * _SUM_SCALE for axis in range(_N_DEPTHS)
    ]
    return array(*[F.round(mean, _DECIMALS) for mean in means])


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    distances = _centroid_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Return the distance to each centroid, using SQL as it is much faster to build than Column calls."""

    def build_distance_sql(centroid: list[float], scale: float) -> str:
        diffs = [
            f"(point[{i}] * {1 / scale!r}D - {coord / scale!r}D)"
            for i, coord in enumerate(centroid)
        ]
        return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)}) * {scale!r}D"

    overflow_fallback = "coalesce(nullif({}, double('inf')), {})"
    distances = [
        overflow_fallback.format(
            build_distance_sql(c, 1.0), build_distance_sql(c, _SQUARE_SCALE)
        )
        for c in centroids.tolist()
    ]
    return expr(f"array({', '.join(distances)})").cast("array<double>")


def _centroids_literal(centroids: np.ndarray) -> Column:
    return array(*[lit(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
