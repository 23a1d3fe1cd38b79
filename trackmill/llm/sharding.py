"""Size-limited sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose id hashes share a prefix. Only oversized buckets are split, on
the next bit, so shards that still fit remain stable as the corpus grows, and the directory alone
maps an id to its shard. The directory is a table with one slot per hash prefix. A slot that needed
further splitting stores a list of its deeper buckets. This stops a few deep buckets from inflating
the whole directory and lets documents be matched to buckets in a single join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from trackmill.llm.corpus import text_or_empty
from trackmill.operators.running import RunningAggregate, with_running_aggregates
from trackmill.operators.skew import salted_join
from trackmill.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

SHARD_BYTES = 64 << 20
HASH_BITS = 62
# Prefix bits added per level, starting from the depth that evenly sized shards would need.
_BITS_PER_LEVEL = 3


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each ``slot`` (the first ``levels[0]`` bits of a hash) to its ``buckets``.

    ``levels`` holds the maximum split depth of each pass. A bucket stores its local ``depth``, its
    hash ``prefix`` of that many bits, its total size ``n_bytes`` and the size of its ``largest``
    row. ``overflows`` is true if rows sharing a single id exceed the size limit.
    """

    slots: DataFrame
    levels: tuple[int, ...]
    overflows: bool

    def with_buckets(self, df: DataFrame, doc_id: Column) -> DataFrame:
        """Add the ``bucket`` for ``doc_id``, or null if no bucket covers its hash."""
        id_hash = _hash_doc_id(doc_id)
        with_slots = df.withColumn("slot", _hash_prefix(id_hash, self.levels[0]))
        matching_buckets = F.filter(
            "buckets",
            lambda bucket: _hash_prefix(id_hash, bucket["depth"]) == bucket["prefix"],
        )
        return (
            salted_join(with_slots, self.slots, ["slot"], "left", spread_by="slot")
            .withColumn("bucket", get(matching_buckets, 0))
            .drop("slot", "buckets")
        )


def build_shard_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each has at most ``max_bytes`` of UTF-8 text, or only a single id."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = documents.select(
        _hash_doc_id(col("doc_id")).alias("hash"), _text_bytes().alias("n_bytes")
    )
    pending, corpus_metrics = materialize_with_metrics(
        sizes, "sizes", n_rows=count("*"), n_bytes=F.sum("n_bytes")
    )
    nb_pending = corpus_metrics["n_rows"]
    min_depth = 0
    bits = ((corpus_metrics["n_bytes"] or 0) // max_bytes).bit_length()
    levels, has_overflow = {}, False
    while nb_pending or not levels:
        bits = min(bits + _BITS_PER_LEVEL, HASH_BITS)
        slots = _build_level(pending, min_depth, bits, max_bytes)
        is_first_slot = col("slot") == _first_slot(col("bucket"), bits)
        levels[bits], level_metrics = materialize_with_metrics(
            slots,
            "directory-level",
            n_rows=F.sum(when(is_first_slot, col("bucket.n_rows"))),
            overflows=bool_or(_is_oversized(max_bytes)),
        )
        nb_pending -= level_metrics["n_rows"] or 0
        has_overflow |= bool(level_metrics["overflows"])
        prev_pending, min_depth = pending, bits + 1
        if nb_pending:
            join_condition = _hash_prefix(col("hash"), bits) == col("slot")
            pending = materialize(
                prev_pending.join(levels[bits], join_condition, "left_anti"),
                "oversized",
            )
        release_materialized(prev_pending)
    slots = materialize(_group_by_root_slot(levels), "directory")
    release_materialized(*levels.values())
    return ShardDirectory(slots, tuple(levels), has_overflow)


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column with each row's shard name, replacing any existing one.

    The name is ``b`` followed by the bucket's prefix bits, e.g. ``b0110``. Null text counts as zero
    bytes. Rows with the same id, including null, share a bucket; if they exceed the limit they are
    split into overflow pages, e.g. ``b0110-2``. A shard exceeds the limit only if a single text
    does. All other columns are preserved, and empty input produces no shards.
    """
    directory = build_shard_directory(documents, max_bytes)
    df = documents.select(struct("*").alias("it"), _text_bytes().alias("n_bytes"))
    df = directory.with_buckets(df, col("it.doc_id")).withColumn("page", lit(None))
    if directory.overflows:
        overflow_df = _assign_pages(df.filter(_is_oversized(max_bytes)), max_bytes)
        df = df.filter(~_is_oversized(max_bytes)).unionByName(overflow_df)
    binary_prefix = lpad(F.bin("bucket.prefix"), col("bucket.depth"), lit("0"))
    shard_name = concat_ws(
        "-", concat(lit("b"), binary_prefix), col("page").cast("string")
    )
    return df.select(col("it").withField("shard", shard_name).alias("it")).select(
        "it.*"
    )


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and read the result back."""
    sharded = assign_shards(documents, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _build_level(df: DataFrame, min_depth: int, bits: int, max_bytes: int) -> DataFrame:
    """Build the ``bits``-bit slots for buckets that stop splitting at ``min_depth`` or deeper."""
    aggregations = (
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    row_stats = {"n_rows": lit(1), "largest": col("n_bytes"), "low": col("hash")}
    slot_stats = (
        df.withColumns(row_stats | {"high": col("hash")})
        .groupBy(_hash_prefix(col("hash"), bits))
        .agg(*aggregations)
    )
    buckets = (
        slot_stats.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
        .groupBy("depth", _hash_prefix(col("low"), col("depth")).alias("prefix"))
        .agg(*aggregations)
        .filter((col("n_bytes") <= max_bytes) | (col("low") == col("high")))
        .select(
            struct("depth", "prefix", "n_rows", "n_bytes", "largest").alias("bucket")
        )
    )
    first_slot = _first_slot(col("bucket"), bits)
    nb_slots = call_function(
        "shiftleft", lit(1).cast("long"), bits - col("bucket.depth")
    )
    slots = buckets.withColumn(
        "slot", explode(sequence(first_slot, first_slot + nb_slots - 1))
    )
    return slots.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _group_by_root_slot(levels: dict[int, DataFrame]) -> DataFrame:
    """Group the ``buckets`` from all levels by their first-level ``slot``.

    The lists stay short for any corpus: ids hash uniformly, the average slot holds an eighth of a
    shard, and all rows with the same id share a bucket.
    """
    root_bits = min(levels)
    rekeyed_levels = (
        level.withColumn("slot", shiftright("slot", bits - root_bits))
        for bits, level in levels.items()
    )
    buckets = collect_set("bucket").alias("buckets")
    return reduce(DataFrame.union, rekeyed_levels).groupBy("slot").agg(buckets)


def _assign_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets into pages by cumulative size, leaving headroom for one more row per page."""
    with_row_ids = df.withColumns(
        {"row": monotonically_increasing_id(), "hash": _hash_doc_id(col("it.doc_id"))}
    )
    materialized = materialize(with_row_ids.drop("page"), "overflow")
    with_offsets = with_running_aggregates(
        materialized, ["hash"], ["row"], before=RunningAggregate(F.sum, "n_bytes")
    )
    stride = greatest(max_bytes - col("bucket.largest") + 1, lit(1))
    page = call_function("div", coalesce("before", lit(0)), stride)
    return with_offsets.withColumn("page", page).select(df.columns)


def _hash_doc_id(doc_id: Column) -> Column:
    return shiftrightunsigned(xxhash64(doc_id.cast("long")), 64 - HASH_BITS)


def _hash_prefix(id_hash: Column, bits: Column | int) -> Column:
    return call_function("shiftright", id_hash, lit(HASH_BITS) - bits)


def _first_slot(bucket: Column, bits: int) -> Column:
    return call_function("shiftleft", bucket["prefix"], bits - bucket["depth"])


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def _is_oversized(max_bytes: int) -> Column:
    return col("bucket.n_bytes") > greatest("bucket.largest", lit(max_bytes))
