"""K-means clustering of tracks into sound profiles."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    nanvl,
    stddev_pop,
    struct,
)

from trackmill.catalogue.features import AUDIO_FEATURES
from trackmill.catalogue.tracks import DECIMAL_COLUMNS, deduplicate_tracks
from trackmill.workspace import materialize

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = (*DECIMAL_COLUMNS, "log_duration")
_MIN_PARTITIONS = 8
_TRACKS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class Clustering:
    """Per-track cluster assignments, and each cluster's centroid, size and mean popularity."""

    rows: DataFrame
    profiles: DataFrame


def cluster_by_sound(
    valid_tracks: DataFrame,
    nb_clusters: int = 8,
    seed: int = 0,
    max_misplaced: float = 0.01,
) -> Clustering:
    """Cluster tracks by standardised danceability, energy, tempo and log duration.

    At convergence, the fraction of tracks closer to another cluster's centroid than to their own
    is at most ``max_misplaced``.
    """
    unique_tracks = deduplicate_tracks(
        valid_tracks, ["decade", "popularity", *AUDIO_FEATURES]
    )
    unique_tracks = unique_tracks.dropna(subset=list(DECIMAL_COLUMNS))
    tracks = materialize(
        unique_tracks.withColumn("log_duration", ln("duration_ms")), "sounds"
    )
    stats = tracks.agg(
        count("*").alias("nb_tracks"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURE_COLUMNS),
    ).first()

    if stats.nb_tracks:
        scaled = [
            (col(name) - stats[name][0]) / (stats[name][1] or 1.0)
            for name in _FEATURE_COLUMNS
        ]
        point = array(*(nanvl(value, lit(0.0)) for value in scaled))
        points = tracks.withColumn("point", point)
        # Seeded initialisation is sensitive to row order, so the order must depend only on the data.
        nb_partitions = max(stats.nb_tracks // _TRACKS_PER_PARTITION, _MIN_PARTITIONS)
        training = points.repartition(nb_partitions, "id").sortWithinPartitions("id")
        vectors = training.select(array_to_vector(col("point")).alias("features"))
        initial_centroids = (
            KMeans(k=nb_clusters, seed=seed, tol=0.01).fit(vectors).clusterCenters()
        )
        assignments = _refine_clusters(
            points, dict(enumerate(map(list, initial_centroids))), max_misplaced
        )
    else:
        assignments = tracks.withColumn("cluster_id", lit(0))

    profiles = assignments.groupBy("cluster_id").agg(
        count("*").alias("nb_tracks"),
        avg("popularity").alias("avg_popularity"),
        *(avg(name).alias(name) for name in DECIMAL_COLUMNS),
        exp(avg("log_duration")).alias("duration_ms"),
    )
    for profile in sorted(profiles.collect()):
        log.info("sound profile: %s", profile.asDict())
    return Clustering(
        assignments.select("id", "decade", "popularity", "cluster_id"), profiles
    )


def _refine_clusters(
    points: DataFrame, centroids: dict[int, list[float]], max_misplaced: float
) -> DataFrame:
    """Add ``cluster_id``, iterating until the reassignment rate is at most ``max_misplaced``."""
    mean = array(*(avg(col("point")[i]) for i in range(len(_FEATURE_COLUMNS))))
    while True:
        assignments = points.withColumn("cluster_id", _nearest_centroid(centroids))
        centroids = dict(assignments.groupBy("cluster_id").agg(mean).collect())
        is_misplaced = _nearest_centroid(centroids) != col("cluster_id")
        if assignments.agg(avg(is_misplaced.cast("int"))).first()[0] <= max_misplaced:
            return assignments


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the nearest centroid's id. Centroids are rounded to remove summation-order noise."""

    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - {value:.10f}D, 2)" for i, value in enumerate(centroid)
        )

    candidates = (
        f"({squared_distance(centroid)}, {cluster_id})"
        for cluster_id, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)})).col2")
