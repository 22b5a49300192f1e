"""Cluster devices into broad audiences using k-means on their segment memberships.

The number of segments grows with the data, so the centroids are stored in a DataFrame with one row
per segment. Each iteration joins it to the distinct segment sets, and only each cluster's size and
squared norm are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.sets import (
    materialize_distinct_sets,
    aggregate_segment_parameters,
    explode_with_total_row,
)
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.audience import (
    get_current_devices,
    build_memberships,
    collect_segment_sets,
)
from slotcast.sources import Source, open_tables

log = logging.getLogger(__name__)

TOLERANCE = 1e-3


@dataclass(frozen=True)
class _Centroids:
    """Centroids stored as device ``counts`` per segment and cluster; divide by size for means."""

    counts: DataFrame
    sizes: list[int]
    norms: list[float]

    @property
    def explained(self) -> float:
        """The explained sum of squares: total memberships minus the sum of squared distances."""
        return sum(
            size * norm for size, norm in zip(self.sizes, self.norms, strict=True)
        )


@frees_scratch
def device_clusters(
    spark: SparkSession, source: Source, clusters: int = 8, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the cluster and squared distance to its centroid for each device that has a segment.

    Centroids are initialized from the most common segment sets. Iteration stops once the relative
    decrease in inertia (the sum of squared distances) is at most ``tolerance``.
    """
    tables = open_tables(spark, source)
    devices = materialize(
        collect_segment_sets(build_memberships(get_current_devices(tables), tables))
    )
    segment_sets = materialize_distinct_sets(devices, F.count("*").alias("devices"))
    total_memberships = (
        segment_sets.agg(F.sum(F.col("devices") * F.size("segments"))).first()[0] or 0
    )

    seeds = (
        segment_sets.orderBy(F.desc("devices"), "segments").limit(clusters).coalesce(1)
    )
    assignments = seeds.withColumn("cluster_id", F.monotonically_increasing_id())
    centroids = _compute_centroids(assignments, clusters)
    converged = False
    while not converged:
        nearest_cluster = (
            F.array_position("distances", F.array_min("distances")).cast("int") - 1
        )
        assignments = (
            _with_distances(segment_sets, centroids)
            .withColumn("cluster_id", nearest_cluster)
            .drop("distances")
        )
        prev_centroids = centroids
        centroids = _compute_centroids(assignments, clusters)
        inertia = abs(total_memberships - centroids.explained)
        converged = (
            centroids.explained - prev_centroids.explained <= tolerance * inertia
        )
        log.info("summed squared distance %.1f", inertia)

    distance = F.greatest(F.col("distances")[F.col("cluster_id")], F.lit(0.0)).alias(
        "distance"
    )
    clustered_sets = materialize(
        _with_distances(assignments, centroids).select(
            "segments", "cluster_id", distance
        )
    )
    segment_count = F.size("segments").alias("segments")
    return devices.join(clustered_sets, "segments").select(
        "stb_id", segment_count, "cluster_id", "distance"
    )


def _sum_by_cluster(clusters: int, value_fn: Callable[[int], Column]) -> Column:
    """Build an array with the sum of ``value_fn`` for each cluster, defaulting to 0."""
    return F.array(
        *(F.coalesce(F.sum(value_fn(cluster)), F.lit(0)) for cluster in range(clusters))
    )


def _compute_centroids(assignments: DataFrame, clusters: int) -> _Centroids:
    cluster_id = F.col("cluster_id")
    devices = F.col("devices")
    device_counts = _sum_by_cluster(
        clusters, lambda cluster: F.when(cluster_id == cluster, devices)
    )
    counts = materialize(
        explode_with_total_row(assignments)
        .groupBy("seg_id")
        .agg(device_counts.alias("counts"))
    )
    is_total_row = F.col("seg_id").isNull()
    counts_col = F.col("counts")
    sizes, sums_of_squares = counts.agg(
        _sum_by_cluster(
            clusters, lambda cluster: F.when(is_total_row, counts_col[cluster])
        ),
        _sum_by_cluster(
            clusters, lambda cluster: F.when(~is_total_row, counts_col[cluster] ** 2)
        ),
    ).first()
    squared_norms = [
        sum_sq / max(size, 1) ** 2
        for size, sum_sq in zip(sizes, sums_of_squares, strict=True)
    ]
    return _Centroids(counts, sizes, squared_norms)


def _with_distances(segment_sets: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add the squared ``distances`` to all centroids, as ``|x|^2 - 2 x.mean + |mean|^2``."""

    def squared_distance(cluster: int) -> Column:
        if not centroids.sizes[cluster]:
            return F.lit(float("inf"))
        dot = F.col("shared")[cluster] / centroids.sizes[cluster]
        return F.size("segments") - 2 * dot + centroids.norms[cluster]

    clusters = len(centroids.sizes)
    overlap_counts = _sum_by_cluster(
        clusters, lambda cluster: F.col("counts")[cluster]
    ).alias("shared")
    aggregated = aggregate_segment_parameters(
        segment_sets, centroids.counts, overlap_counts
    )
    return aggregated.withColumn(
        "distances", F.array(*map(squared_distance, range(clusters)))
    ).drop("shared")
