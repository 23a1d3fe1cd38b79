"""Exact Jaccard similarity edges within groups of sets, without enumerating all pairs.

Sets ``x`` and ``y`` meet a threshold ``p / q`` if and only if
``(q + p) * |x ^ y| <= (q - p) * (|x| + |y|)``, where ``^`` is the symmetric difference. Replacing
each set with its symmetric difference from a common core preserves this distance and shrinks the
sets in a large group of near-duplicates. The distance also satisfies the triangle inequality, so
most sets can be connected to a single hub without a comparison. Only the remaining sets are
compared against their group, block by block.

Large groups are first split by prefix filtering on each set's rarest elements, which never
separates a similar pair. Sets that share only a common passage are therefore never compared.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trackmill.llm import arrays
from trackmill.llm.bloom import BloomFilter
from trackmill.operators.components import connected_components
from trackmill.operators.metrics import get_parallelism
from trackmill.operators.sieve import Sieve
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Target block size in elements, including a fixed overhead of _SET_WEIGHT per set.
BLOCK_WEIGHT = 1 << 20
_SET_WEIGHT = 1 << 10
_MAX_SMALL_GROUP = 128
_CORE_SAMPLE_SIZE = 15


def find_spanning_edges(
    members: DataFrame, threshold: Fraction, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connectivity as all similar pairs within each group.

    Each row of ``members`` has a ``group``, a ``node`` and the distinct ``elements`` of its set.
    """
    members = materialize(
        members.withColumn("size", F.size("elements")), "shingle-sets"
    )
    small, large = _split_by_group_size(members, block_weight)
    edges = _compare_blocks(small, threshold)
    if large is None:
        return edges
    subgroups = materialize(
        _regroup_by_prefix_filter(large, threshold, block_weight), "split-groups"
    )
    small, large = _split_by_group_size(subgroups, block_weight)
    edges = edges.union(_compare_blocks(small, threshold))
    if large is None:
        return edges
    return edges.union(
        materialize(
            _find_large_group_edges(large, threshold, block_weight), "crowd-links"
        )
    )


def _split_by_group_size(
    members: DataFrame, block_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``members`` into groups that fit in one block and larger groups (``None`` if absent)."""
    large_groups, num_large_groups = materialize_with_count(
        members.groupBy("group")
        .agg(
            count("*").alias("nb_sets"),
            F.sum(col("size") + _SET_WEIGHT).alias("weight"),
        )
        .filter((col("nb_sets") > _MAX_SMALL_GROUP) | (col("weight") > block_weight))
        .select("group", "nb_sets"),
        "large-groups",
    )
    single_block_cols = {
        name: lit(0) for name in ("block", "left_block", "right_block")
    }
    if not num_large_groups:
        return members.withColumns(single_block_cols), None
    small = members.join(large_groups, "group", "left_anti").withColumns(
        single_block_cols
    )
    return small, salted_join(members, large_groups, ["group"], spread_by="node")


def _regroup_by_prefix_filter(
    members: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Split groups into subgroups connected by rare elements, dropping sets that cannot match.

    A set shares at least ``n = ceil(threshold * size)`` elements with any similar set, so the
    rarest shared element is not among its ``n - 1`` most frequent (Chaudhuri, Ganti and Kaushik,
    2006). This holds for any fixed ordering, so the group's core is ranked most frequent without
    being counted, and all sets with at least ``n`` core elements stay in the same subgroup.
    """
    p, q = threshold.as_integer_ratio()
    keys = ["group", "element"]
    cores = materialize(_estimate_group_cores(members), "cores")
    min_overlap = expr(f"(size * {p}L + {q - 1}) div {q}") - col("size") + F.size("own")
    non_core, metrics = materialize_with_metrics(
        salted_join(members, cores, ["group"], "left", spread_by="node")
        .withColumn("own", array_except("elements", coalesce("core", array())))
        .select("group", col("node").alias("a"), min_overlap.alias("nb_needed"), "own"),
        "beyond-core",
        nb_elements=F.sum(F.size("own")),
    )
    # Explode only elements that can connect two sets, and materialize them once for reuse in
    # counting, sampling and joining.
    shared_filter = _build_shared_element_filter(
        non_core, metrics["nb_elements"] // block_weight + 1
    )
    candidates = non_core.mapInArrow(
        partial(_prune_candidates, shared_filter), non_core.schema
    )
    exploded = materialize(
        candidates.select("group", "a", "nb_needed", explode("own").alias("element")),
        "held-elements",
    )
    core_members = (
        non_core.filter(col("nb_needed") <= 0).select("group", "a").distinct()
    )
    counts = materialize(
        exploded.groupBy(*keys).count().filter(col("count") > 1), "shared-elements"
    )
    prefix_length = greatest(F.size("shared") - col("nb_needed") + 1, lit(0)).cast(
        "int"
    )
    prefixes = materialize(
        salted_join(exploded, counts, keys, spread_by="a")
        .groupBy("group", "a", "nb_needed")
        .agg(sort_array(collect_list(struct("count", "element"))).alias("shared"))
        .select(
            "group",
            "a",
            explode(F.slice("shared.element", 1, prefix_length)).alias("element"),
        )
        .union(core_members.withColumn("element", lit(0))),
        "rarest-elements",
    )
    min_nodes = materialize(
        prefixes.groupBy(*keys).agg(F.min("a").alias("b")), "first-holders"
    )
    edges = (
        salted_join(prefixes, min_nodes, keys, spread_by="a")
        .select("a", "b")
        .distinct()
    )
    subgroups = connected_components(materialize(edges, "rare-links")).toDF(
        "node", "group"
    )
    return members.select("node", "size", "elements").join(subgroups, "node")


def _build_shared_element_filter(sets: DataFrame, num_ranges: int) -> Sieve:
    """Build a Bloom filter of the :func:`_hash_own_elements` hashes that occur in multiple sets.

    Hashes are range-partitioned to find the duplicates.
    """

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.sort(_hash_own_elements(batch)[0])
            # Two copies suffice to detect a duplicate; drop the rest to avoid skewing a range.
            hashes = np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
            range_ids = ((hashes >> 32) * num_ranges >> 32).view(np.int64)
            offsets = arrays.run_offsets(arrays.run_start_mask(range_ids))
            hashes_by_range = arrays.list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {"range": range_ids[offsets[:-1]], "hashes": hashes_by_range}
            )

    def find_duplicate_hashes(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            pc.list_flatten(table["hashes"]).to_numpy(), return_counts=True
        )
        return pa.table({"hash": hashes[counts > 1]})

    ranges = sets.select("group", "own").mapInArrow(
        partition_hashes, "range long, hashes array<long>"
    )
    duplicates, num_duplicates = materialize_with_count(
        ranges.groupBy("range").applyInArrow(find_duplicate_hashes, "hash long"),
        "repeated-elements",
    )
    return BloomFilter.of(duplicates, "hash", num_duplicates)


def _prune_candidates(
    repeated: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter ``own`` by ``repeated`` and drop sets left with fewer than ``nb_needed`` elements."""
    for batch in batches:
        hashes, offsets = _hash_own_elements(batch)
        is_shared = repeated.passes(hashes)
        num_shared = arrays.segment_sums(is_shared, offsets)
        shared = batch["own"].flatten().filter(is_shared)
        shared_lists = arrays.list_array(shared, arrays.lengths_to_offsets(num_shared))
        pruned = batch.drop_columns("own").append_column("own", shared_lists)
        yield pruned.filter(num_shared >= batch["nb_needed"].to_numpy())


def _hash_own_elements(sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``own`` element with its ``group``, returning flat hashes and per-set offsets."""
    lengths = pc.list_value_length(sets["own"]).to_numpy()
    group_hashes = np.repeat(arrays.splitmix64(sets["group"].to_numpy()), lengths)
    elements = sets["own"].flatten().to_numpy().astype(np.uint64)
    return arrays.splitmix64(group_hashes ^ elements), arrays.lengths_to_offsets(
        lengths
    )


def _find_large_group_edges(
    members: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    hot_keys = HotKeys(members, "group")

    def join_group_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
        stats = materialize(stats, "group-figures")
        return salted_join(df, stats, ["group"], "left", spread_by="node", hot=hot_keys)

    core = coalesce("core", array())
    difference = concat(array_except("elements", core), array_except(core, "elements"))
    deltas = (
        join_group_stats(members, _estimate_group_cores(members))
        .withColumn("elements", difference)
        .drop("core")
    )
    excess = _excess_distance(
        F.size("elements").cast("long"), col("size").cast("long"), threshold
    )
    deltas = materialize(deltas.withColumn("excess", excess), "differences")

    hubs = deltas.groupBy("group").agg(F.min(struct("excess", "node")).alias("hub"))
    near_hub = col("excess") + col("hub.excess") <= 0
    with_hubs = join_group_stats(deltas, hubs)
    hub_edges = with_hubs.filter(near_hub).select(
        col("node").alias("a"), col("hub.node").alias("b")
    )

    def count_blocks(condition: Column) -> Column:
        """Choose a block count that fits in memory and, if possible, gives every task a tile."""
        weight = when(condition, F.size("elements") + _SET_WEIGHT).otherwise(0)
        blocks_for_parallelism = least(
            count_if(condition) / _MAX_SMALL_GROUP,
            lit(math.sqrt(get_parallelism(members))),
        )
        return ceil(greatest(F.sum(weight) / block_weight, blocks_for_parallelism))

    # Blocks far from the hub are numbered first and compared with every block. Blocks near the hub
    # are never compared with each other.
    num_far, num_near = col("far"), col("near")
    block_counts = with_hubs.groupBy("group").agg(
        count_blocks(~near_hub), count_blocks(near_hub)
    )
    node_hash = xxhash64("node")
    block = when(near_hub, num_far + pmod(node_hash, num_near)).otherwise(
        pmod(node_hash, num_far)
    )
    paired_blocks = sequence(
        lit(0), when(near_hub, num_far).otherwise(num_far + num_near) - 1
    )
    tiled = (
        join_group_stats(with_hubs, block_counts.toDF("group", "far", "near"))
        .filter(num_far > 0)
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .withColumn("left_block", least("block", "partner"))
        .withColumn("right_block", greatest("block", "partner"))
    )
    return hub_edges.union(_compare_blocks(tiled, threshold))


def _estimate_group_cores(members: DataFrame) -> DataFrame:
    """Estimate each group's core as the elements found in a majority of sampled members.

    The choice of core does not affect correctness.
    """
    return (
        members.filter(pmod(xxhash64("node"), "nb_sets") < _CORE_SAMPLE_SIZE)
        .withColumn("nb_voters", count("*").over(Window.partitionBy("group")))
        .select("group", "nb_voters", explode("elements").alias("element"))
        .groupBy("group", "nb_voters", "element")
        .count()
        .filter(2 * col("count") > col("nb_voters"))
        .groupBy("group")
        .agg(collect_list("element").alias("core"))
    )


def _compare_blocks(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Find spanning edges between the sets of each ``left_block`` and ``right_block`` pair."""

    def compare(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.combine_chunks().to_batches()[0], threshold)

    keys = ["group", "left_block", "right_block"]
    projected = tiled.select(*keys, "block", "node", "size", "elements")
    return projected.groupBy(*keys).applyInArrow(compare, "a long, b long")


def _find_tile_edges(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    """Count overlaps with an inverted index and link each set to every new component it matches."""
    sizes = tile["size"].to_numpy().astype(np.int64)
    lengths = pc.list_value_length(tile["elements"]).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    codes = tile["elements"].flatten().dictionary_encode().indices.to_numpy()
    blocks = tile["block"].to_numpy()
    in_right_block = blocks == tile["right_block"].to_numpy()
    is_indexed = np.repeat(in_right_block, lengths)
    postings = arrays.parent_indices(offsets)[is_indexed][np.argsort(codes[is_indexed])]
    posting_counts = np.bincount(codes[is_indexed], minlength=len(codes))
    posting_offsets = arrays.lengths_to_offsets(posting_counts)

    components = np.arange(len(tile))
    edges = []
    for row in np.flatnonzero(blocks == tile["left_block"].to_numpy()):
        is_candidate = in_right_block & (components != components[row])
        if not is_candidate.any():
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        hits = postings[
            arrays.spread(posting_offsets[row_codes], posting_counts[row_codes])
        ]
        distances = lengths[row] + lengths - 2 * np.bincount(hits, minlength=len(tile))
        is_match = is_candidate & (
            _excess_distance(distances, sizes[row] + sizes, threshold) <= 0
        )
        if is_match.any():
            matched_components, first_indices = np.unique(
                components[is_match], return_index=True
            )
            edges += [(row, other) for other in np.flatnonzero(is_match)[first_indices]]
            components[np.isin(components, matched_components)] = components[row]
    endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _excess_distance(distance, size, threshold: Fraction):
    """Return the scaled excess of a symmetric difference over the limit for this total set size."""
    p, q = threshold.as_integer_ratio()
    return (q + p) * distance - (q - p) * size
