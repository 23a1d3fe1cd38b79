"""Generate near-duplicate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a few digits of its MinHash signature. A tree is represented by its
sorted labels, so each document is adjacent to those that share its longest prefix. Only adjacent
documents are paired, which limits each document to two candidates per tree regardless of cluster
size and keeps the cluster connected as a chain. Dissimilar neighbours are paired too, since they
may be the only link between two near-duplicates on either side of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, greatest, lead, least, lit, substring

from trackmill.llm import arrays
from trackmill.llm.shingles import DIGIT_DTYPE
from trackmill.workspace import materialize

_NEIGHBOUR_SCHEMA = "tree int, label binary, node long, b long, is_last boolean"


@dataclass(frozen=True)
class LSHForest:
    """Parameters for an LSH forest of ``nb_trees`` trees with ``max_depth`` digits per label.

    Neighbours must share a prefix, whose length is chosen so that a pair at the similarity
    threshold is missed by all trees with probability at most ``miss_rate``. This length does not
    depend on how many documents share a prefix, so the bound also holds near a large cluster.
    """

    nb_trees: int = 24
    max_depth: int = 8
    miss_rate: float = 1e-5

    @property
    def nb_digits(self) -> int:
        """The number of digits in a MinHash signature."""
        return self.nb_trees * self.max_depth

    def min_depth(self, threshold: float) -> int:
        """Return the minimum prefix length, in digits, that neighbours must share."""
        depths = range(1, self.max_depth + 1)
        valid_depths = [
            d for d in depths if (1 - threshold**d) ** self.nb_trees <= self.miss_rate
        ]
        return max(valid_depths, default=1)


def find_forest_candidates(
    signatures: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return ``node`` pairs (``a``, ``b``) chaining signatures that may meet ``threshold``."""
    min_depth = forest.min_depth(threshold)
    label_bytes = forest.max_depth * DIGIT_DTYPE.itemsize
    label = substring("signature", col("tree") * label_bytes + 1, label_bytes)
    # Including the node avoids skew: even a label with a third of the rows is split into ranges.
    sort_keys = ["tree", "label", "node"]
    neighbours = materialize(
        signatures.withColumn("tree", explode(lit(list(range(forest.nb_trees)))))
        .select("tree", label.alias("label"), "node")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_pair_neighbours, min_depth), _NEIGHBOUR_SCHEMA),
        "forest-neighbours",
    )
    prefix = substring("label", 1, min_depth * DIGIT_DTYPE.itemsize)
    next_node = lead("node").over(
        Window.partitionBy("tree", prefix).orderBy("label", "node")
    )
    cross_batch_pairs = (
        neighbours.filter(col("b").isNull())
        .withColumn("b", next_node)
        .filter("is_last")
    )
    return (
        neighbours.unionByName(cross_batch_pairs)
        .filter(col("node") != col("b"))
        .select(least("node", "b").alias("a"), greatest("node", "b").alias("b"))
        .distinct()
    )


def _pair_neighbours(
    min_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair neighbours in each sorted batch and emit its boundary rows for cross-batch pairing."""
    for batch in filter(len, batches):
        labels = (
            arrays.flatten_bytes(batch["label"])[0]
            .view(DIGIT_DTYPE)
            .reshape(len(batch), -1)
        )
        nodes = batch["node"].to_numpy()
        prefix_lengths = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1)
        prefix_lengths[np.diff(batch["tree"].to_numpy()) != 0] = 0
        indices = np.flatnonzero(prefix_lengths >= min_depth)
        boundaries = batch.take([0, len(batch) - 1]).append_column(
            "b", pa.nulls(2, pa.int64())
        )
        boundaries = boundaries.append_column("is_last", pa.array([False, True]))
        null_cols = {
            field.name: pa.nulls(len(indices), field.type)
            for field in boundaries.schema
        }
        yield pa.record_batch(
            null_cols | {"node": nodes[indices], "b": nodes[indices + 1]}
        )
        yield pa.record_batch(boundaries.columns, boundaries.column_names)
