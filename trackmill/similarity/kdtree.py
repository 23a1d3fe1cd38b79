"""A k-d tree that partitions points into balanced cells, both across and within tasks."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    A point goes to the right child if its coordinate on the node's axis is at least the split value
    in ``cuts``. ``axes`` and ``cuts`` may also have one row per point, giving each its own tree.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_cells: int) -> "KdTree":
        """Bisect ``points`` along their widest axis until there are at least ``min_cells``."""
        depth = max(min_cells - 1, 0).bit_length()
        axes = np.zeros(2**depth, dtype=np.int8)
        split_values = np.zeros(2**depth)
        pending = {1: points}
        for node in range(1, 2**depth):
            node_points = pending.pop(node)
            axes[node], split_values[node] = _choose_median_split(node_points)
            is_right = node_points[:, axes[node]] >= split_values[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, split_values)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            axes, split_values = self._walls(indices, nodes)
            nodes = 2 * nodes + (points[indices, axes] >= split_values)
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every cell within its radius, excluding its own cell."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        cell_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes, split_values = self._walls(indices, nodes)
            split_offsets = points[indices, axes] - split_values
            near_nodes = 2 * nodes + (split_offsets >= 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(indices)), axes] = split_offsets
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radii[indices]
            indices = np.concatenate([indices, indices[crosses_split]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return indices[len(points) :], nodes[len(points) :]

    def _walls(
        self, indices: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indexer = nodes if self.cuts.ndim == 1 else (indices, nodes)
        return self.axes[indexer], self.cuts[indexer]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(
        len(lists), -1 if len(lists) else 1
    )


def find_nearest_candidates(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray
) -> np.ndarray:
    """Return indices into ``points`` that include each query's ``k`` nearest within its radius.

    Results with fewer than ``k`` candidates are padded with -1.
    """
    tree = KdTree.build(points, len(points) // _LEAF_SIZE)
    indices_by_cell = _group_by_cell(np.arange(len(points)), tree.cell_of(points))
    best_indices = np.full((len(queries), k), -1)
    best_sq_distances = np.full((len(queries), k), np.inf)

    def search_cells(indices: np.ndarray, cells: np.ndarray) -> None:
        for cell, query_indices in _group_by_cell(indices, cells).items():
            point_indices = indices_by_cell.get(cell, indices[:0])
            offsets = queries[query_indices, None] - points[point_indices]
            sq_distances = np.minimum(
                np.einsum("qpd,qpd->qp", offsets, offsets), sys.float_info.max
            )
            merged_sq_distances = np.hstack(
                [best_sq_distances[query_indices], sq_distances]
            )
            merged_indices = np.hstack(
                [
                    best_indices[query_indices],
                    np.broadcast_to(point_indices, sq_distances.shape),
                ]
            )
            top_k = np.argpartition(merged_sq_distances, k - 1, axis=1)[:, :k]
            best_sq_distances[query_indices] = np.take_along_axis(
                merged_sq_distances, top_k, axis=1
            )
            best_indices[query_indices] = np.take_along_axis(
                merged_indices, top_k, axis=1
            )

    query_cells = tree.cell_of(queries)
    for batch in np.array_split(
        np.argsort(query_cells), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        search_cells(batch, query_cells[batch])
        search_radii = np.minimum(
            np.sqrt(best_sq_distances[batch].max(axis=1)), radii[batch]
        )
        batch_positions, nearby_cells = tree.cells_within(queries[batch], search_radii)
        search_cells(batch[batch_positions], nearby_cells)
    return best_indices


def _choose_median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the widest axis, ignoring outliers, and a near-median split keeping ties together."""
    if len(points) < 2:
        return 0, 0.0
    sorted_coords = np.sort(points, axis=0)
    trim_count = len(points) // 10
    widths = sorted_coords[-1 - trim_count] - sorted_coords[trim_count]
    axis = int(
        np.argmax(widths if widths.any() else sorted_coords[-1] - sorted_coords[0])
    )
    values = sorted_coords[:, axis]
    split_indices = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(split_indices):
        return axis, values[0]
    return (
        axis,
        values[split_indices[np.argmin(np.abs(2 * split_indices - len(values)))]],
    )


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells)
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(
        zip(cell_ids.tolist(), np.split(indices[order], starts)[1:], strict=True)
    )
