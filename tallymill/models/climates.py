"""Cluster stations into climates by running k-means on their twelve monthly mean temperatures.

MLlib's k-means initialises from samples that depend on partitioning and may leave clusters empty.
This implementation uses farthest-first initialisation, so clusters are deterministic and non-empty.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.operators.weather import usable_temperatures
from tallymill.runtime.workspace import materialize

MAX_ITERATIONS = 500
# K-means has converged when at most this fraction of stations would be reassigned.
CONVERGENCE_TOLERANCE = 0.001
_MONTHS = range(12)
# Means are rounded to this many places so that summation order cannot change cluster assignments.
_DECIMAL_PLACES = 10

Centroids = list[list[float]]


class _Cluster(NamedTuple):
    centre: list[float]
    first_station: int
    stations: int
    newcomers: int


def monthly_profiles(readings: DataFrame) -> DataFrame:
    """Return a ``profile`` of monthly mean temperatures for each station with all twelve months."""
    month = F.month("obs_date") - 1
    temperature = F.col("temperature")
    means = [
        F.round(F.avg(F.when(month == index, temperature)), _DECIMAL_PLACES)
        for index in _MONTHS
    ]
    by_station = usable_temperatures(readings).groupBy("station_id")
    profiles = by_station.agg(F.array_compact(F.array(*means)).alias("profile"))
    return profiles.filter(F.size("profile") == len(_MONTHS))


def climate_clusters(readings: DataFrame, k: int = 4) -> DataFrame:
    """Return each station's cluster and its distance to the centroid.

    A cluster is identified by its smallest station ID.
    """
    profiles = materialize(monthly_profiles(readings))
    seeds, clusters = _run_kmeans(profiles, _seed_farthest_first(profiles, [], k))
    cluster_index = _nearest_centroid(seeds)
    centroid = _centroids_literal([cluster.centre for cluster in clusters])[
        cluster_index
    ]
    cluster_ids = nested_literal(
        [cluster.first_station for cluster in clusters], "array<bigint>"
    )
    return profiles.select(
        "station_id",
        F.array_max("profile").alias("warmest_mean"),
        cluster_ids[cluster_index].alias("cluster_id"),
        F.sqrt(_squared_distance(centroid)).alias("distance"),
    )


def _run_kmeans(
    profiles: DataFrame, seeds: Centroids
) -> tuple[Centroids, list[_Cluster]]:
    """Run Lloyd's algorithm and return the final seeds and the cluster assigned to each."""
    clusters = _update_clusters(profiles, seeds, seeds)
    for _ in range(MAX_ITERATIONS):
        centroids = _seed_farthest_first(
            profiles, [cluster.centre for cluster in clusters], len(seeds)
        )
        new_clusters = _update_clusters(profiles, centroids, seeds)
        num_reassigned = sum(cluster.newcomers for cluster in new_clusters)
        max_reassigned = CONVERGENCE_TOLERANCE * sum(
            cluster.stations for cluster in clusters
        )
        if len(clusters) == len(seeds) and num_reassigned <= max_reassigned:
            return seeds, clusters
        seeds, clusters = centroids, new_clusters
    raise RuntimeError(f"the climates did not settle in {MAX_ITERATIONS} iterations")


def _update_clusters(
    profiles: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[_Cluster]:
    """Assign stations to ``centroids`` and return the non-empty clusters.

    Each cluster also counts its stations that were assigned elsewhere under ``prev_centroids``.
    """
    new_centroid = F.array(
        *(F.round(F.avg(F.col("profile")[index]), _DECIMAL_PLACES) for index in _MONTHS)
    )
    rows = (
        profiles.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "before": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy("now")
        .agg(
            new_centroid,
            F.min("station_id"),
            F.count("*"),
            F.expr("count_if(now != before)"),
        )
        .collect()
    )
    return [_Cluster(*row[1:]) for row in sorted(rows)]


def _seed_farthest_first(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Extend ``centroids`` to ``k`` by repeatedly adding the profile farthest from all of them.

    Stops early if no distinct profile remains.
    """
    while len(centroids) < k:
        min_squared_distance = (
            F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        )
        candidates = profiles.withColumn("gap", min_squared_distance).filter(
            F.col("gap") > 0
        )
        farthest = candidates.orderBy(F.desc("gap"), "station_id").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Centroids) -> Column:
    return F.transform(_centroids_literal(centroids), _squared_distance)


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: Centroids) -> Column:
    return nested_literal(centroids, "array<array<double>>")
