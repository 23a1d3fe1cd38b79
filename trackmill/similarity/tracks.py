"""Exact k-nearest-neighbour search over track audio features.

The feature space is partitioned into balanced cells, each searched by one task. A track's own cell
is searched first. Other cells are searched only if they are closer than the farthest neighbour
found there. For most tracks that is at most one cell, so work scales linearly with the catalogue.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from trackmill.catalogue.features import AUDIO_FEATURES
from trackmill.catalogue.tracks import deduplicate_tracks
from trackmill.operators.ranking import top_per_group
from trackmill.similarity.cells import SpatialPartitioner
from trackmill.similarity.kdtree import to_matrix, find_nearest_candidates
from trackmill.similarity.twins import representatives, find_duplicate_neighbours
from trackmill.workspace import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Divisors that scale each feature's typical values to roughly the 0-1 range.
FEATURE_SCALES = {"danceability": 1, "energy": 1, "tempo": 200, "duration_ms": 600_000}

_NEIGHBOURS_FIELD = "found array<struct<distance: double, neighbour_id: string>>"
_SEARCH_RESULT_SCHEMA = f"id string, point array<double>, needs_search boolean, cell int, {_NEIGHBOURS_FIELD}, radius double"


def find_similar_tracks(valid_tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar tracks for each track with no missing audio features."""
    tracks = deduplicate_tracks(valid_tracks, AUDIO_FEATURES).dropna(
        subset=list(AUDIO_FEATURES)
    )
    point = array(*(col(feature) / scale for feature, scale in FEATURE_SCALES.items()))
    return find_nearest_neighbours(tracks.select("id", point.alias("point")), k)


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = 200_000
) -> DataFrame:
    """Return the ``k`` nearest other rows for each ``id`` by Euclidean distance on ``point``."""
    representative_points, metrics = materialize_with_metrics(
        representatives(points, "point", k),
        "distinct",
        nb_points=count("*"),
        nb_twins=count_if(~col("needs_search")),
    )
    partitioner = SpatialPartitioner(
        representative_points, metrics["nb_points"], cell_size
    )
    local_results = materialize(
        _search_own_cell(representative_points, partitioner, k), "home-cells"
    )
    queries = local_results.filter("needs_search")
    candidates = (
        queries.select("id", "found")
        .union(_search_neighbouring_cells(queries, local_results, partitioner, k))
        .select("id", inline("found"))
        .filter(col("id") != col("neighbour_id"))
    )
    neighbours = top_per_group(candidates, ["id"], ["distance", "neighbour_id"], k)
    neighbours = neighbours.select("id", "position", "neighbour_id", "distance")
    if not metrics["nb_twins"]:
        return neighbours
    duplicates = find_duplicate_neighbours(
        points, representative_points, "point", k
    ).withColumn("distance", lit(0.0))
    return neighbours.unionByName(duplicates)


def _search_own_cell(
    points: DataFrame, partitioner: SpatialPartitioner, k: int
) -> DataFrame:
    """Add each point's ``cell``, its neighbours in that cell (``found``) and their ``radius``."""

    def search(cell_points: pa.Table) -> pa.Table:
        neighbours, radii = _search_cell(
            cell_points, cell_points, k, np.full(len(cell_points), np.inf)
        )
        return cell_points.append_column("found", neighbours).append_column(
            "radius", pa.array(radii)
        )

    return partitioner.grouped(partitioner.homes(points)).applyInArrow(
        search, _SEARCH_RESULT_SCHEMA
    )


def _search_neighbouring_cells(
    queries: DataFrame, points: DataFrame, partitioner: SpatialPartitioner, k: int
) -> DataFrame:
    """Find each query's neighbours within its radius in every other cell the radius overlaps."""

    def search(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        neighbours, _ = _search_cell(
            cell_points, cell_queries, k, cell_queries["radius"].to_numpy()
        )
        return pa.table({"id": cell_queries["id"], "found": neighbours})

    query_points = queries.select("id", "point", "radius", col("cell").alias("home"))
    replicated = partitioner.within_radius(query_points).filter(
        col("cell") != col("home")
    )
    cogrouped = partitioner.grouped(replicated).cogroup(
        partitioner.grouped(points.select("id", "point", "cell"))
    )
    return cogrouped.applyInArrow(search, f"id string, {_NEIGHBOURS_FIELD}")


def _search_cell(
    cell_points: pa.Table, cell_queries: pa.Table, k: int, radii: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's nearest points in the cell, possibly including itself, and a radius.

    The radius is the distance to the farthest of ``k + 1`` candidates, or infinity if fewer exist.
    """
    distances = np.full((len(cell_queries), k + 1), np.inf)
    indices = np.full(distances.shape, -1)
    if len(cell_points) and len(cell_queries):
        points = to_matrix(cell_points["point"])
        queries = to_matrix(cell_queries["point"])
        indices = find_nearest_candidates(points, queries, k + 1, radii)
        norms = np.hypot.reduce(queries[:, None] - points[indices], axis=2, initial=0.0)
        distances = np.where(indices >= 0, norms, np.inf)
    in_radius = (indices >= 0) & (distances <= radii[:, None])
    ids = cell_points["id"].take(indices[in_radius]).combine_chunks()
    pairs = pa.StructArray.from_arrays(
        [distances[in_radius], ids], ["distance", "neighbour_id"]
    )
    return _to_list_array(in_radius.sum(axis=1), pairs), distances.max(axis=1)


def _to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
