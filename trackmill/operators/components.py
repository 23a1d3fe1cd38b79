"""Connected components by iterative graph contraction.

Each pass merges every node into its neighbour of lowest random priority, which shrinks any graph,
long chains included, by a constant factor (Bögeholz, Brand and Todor, 2020). Before that, each task
contracts its own edges into star graphs, so locally connected nodes merge in a single step.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import materialize, materialize_with_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges ``a``-``b``.

    The label is one of the component's nodes. Nodes that have only self-loops are omitted.
    """
    prioritized = edges.where(col("a") != col("b")).select(
        "a",
        "b",
        *(
            xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}")
            for endpoint in "ab"
        ),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    star_edges = materialize(
        prioritized.mapInPandas(_contract_to_stars, f"a {node_type}, b {node_type}"),
        "stars",
    )
    min_priority_root = F.min(struct(xxhash64(lit(seed), "b"), "b"))["b"]
    node_labels = star_edges.groupBy(col("a").alias("node")).agg(
        min_priority_root.alias("label")
    )
    node_labels = materialize(node_labels, "merged")

    relabelled = star_edges
    for endpoint, other_endpoint in ("ab", "ba"):
        labels = node_labels.toDF(endpoint, f"label_{endpoint}")
        hot_keys = HotKeys(star_edges, endpoint)
        relabelled = salted_join(
            relabelled, labels, [endpoint], spread_by=other_endpoint, hot=hot_keys
        )
    cross_edges = relabelled.select("label_a", "label_b").where(
        col("label_a") != col("label_b")
    )
    contracted_edges, edge_count = materialize_with_count(
        cross_edges.distinct().toDF("a", "b"), "coarser-links"
    )
    if not edge_count:
        return node_labels
    final_labels = connected_components(contracted_edges, seed + 1).toDF(
        "label", "final_label"
    )
    return salted_join(
        node_labels, final_labels, ["label"], "left", spread_by="node"
    ).select("node", coalesce("final_label", "label").alias("label"))


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node to the lowest-priority node reachable within a bounded chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        priority_order = np.argsort(
            np.concatenate([edges["priority_a"], edges["priority_b"]])
        )
        codes = np.empty(len(endpoints), dtype=np.int64)
        codes[priority_order], nodes = pd.factorize(endpoints[priority_order])
        left, right = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        yield pd.DataFrame({"a": nodes, "b": nodes[root]})
