"""Spatial partitioning of points into any number of cells with similar row counts.

The partitioning is built in tiers. Each tier splits every existing cell into up to 64 cells at the
medians of a sample of its points. A tier's split boundaries are stored in a DataFrame and joined to
the points, so no single process has to hold all boundaries or all samples.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array_repeat, coalesce, lit

from trackmill.operators.skew import salted_join
from trackmill.similarity.kdtree import KdTree, to_matrix
from trackmill.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIER_DEPTH = 6
_SAMPLE_PER_CELL = 128


class SpatialPartitioner:
    """Partitions ``nb_points`` (``id``, ``point``) rows into cells of about ``cell_size`` rows."""

    def __init__(self, points: DataFrame, nb_points: int, cell_size: int) -> None:
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        self._depth = math.ceil(math.log2(max(nb_points / cell_size, parallelism, 2)))
        self._tiers: list[tuple[int, DataFrame]] = []
        for start_depth in range(0, self._depth, _TIER_DEPTH):
            depth = min(self._depth - start_depth, _TIER_DEPTH)
            sample_size = _SAMPLE_PER_CELL << (start_depth + depth)
            sample = points.select("id", "point").sample(
                sample_size / max(sample_size, nb_points), seed=0
            )
            self._tiers.append(
                (depth, materialize(_walls(self.homes(sample), depth), "cell-walls"))
            )

    def homes(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the cell that contains each point."""
        return self._descended(points, with_neighbours=False)

    def within_radius(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every ``cell`` its ``radius`` may overlap, including its own."""
        return self._descended(points, with_neighbours=True)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group by cell with one partition per cell, avoiding the skew of hash partitioning."""
        return df.repartitionById(2**self._depth, "cell").groupBy("cell")

    def _descended(self, points: DataFrame, with_neighbours: bool) -> DataFrame:
        df = points.withColumn("cell", lit(0))
        for tier_index, (depth, splits) in enumerate(self._tiers):
            if tier_index:
                with_splits = salted_join(df, splits, ["cell"], "left", spread_by="id")
            else:
                # The first tier is a single row.
                root_splits = splits.first()
                with_splits = df.withColumns(
                    {
                        column: lit(root_splits and root_splits[column])
                        for column in ("axes", "cuts")
                    }
                )
            # Fall back to arbitrary splits for cells with no sampled points.
            default_splits = array_repeat(lit(0).cast("byte"), 2**depth)
            with_splits = with_splits.select(
                *df.columns,
                *(coalesce(c, default_splits).alias(c) for c in ("axes", "cuts"))
            )
            df = with_splits.mapInArrow(
                _make_tree_traversal(depth, with_neighbours), df.schema.toNullable()
            )
        return df


def _walls(sample: DataFrame, depth: int) -> DataFrame:
    def compute_splits(cell_sample: pa.Table) -> pa.Table:
        tree = KdTree.build(to_matrix(cell_sample["point"]), 2**depth)
        return pa.table(
            {"cell": cell_sample["cell"][:1], "axes": [tree.axes], "cuts": [tree.cuts]}
        )

    return sample.groupBy("cell").applyInArrow(
        compute_splits, "cell int, axes array<byte>, cuts array<double>"
    )


def _make_tree_traversal(depth: int, with_neighbours: bool):
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["point"])
            trees = KdTree(depth, to_matrix(batch["axes"]), to_matrix(batch["cuts"]))
            indices = np.arange(len(batch))
            leaves = trees.cell_of(points)
            if with_neighbours:
                replica_indices, nearby_leaves = trees.cells_within(
                    points, batch["radius"].to_numpy()
                )
                indices = np.append(indices, replica_indices)
                leaves = np.append(leaves, nearby_leaves)
            cells = (batch["cell"].to_numpy()[indices] - 1 << depth) + leaves
            output_batch = batch.drop_columns(["cell", "axes", "cuts"]).take(indices)
            yield output_batch.append_column("cell", pa.array(cells, pa.int32()))

    return traverse
