from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, crc32, least, lit, spark_partition_id

from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import get_executed_plan, collect_sorted_rows
from trackmill.llm.corpus import read_documents
from trackmill.llm.queries import document_shards
from trackmill.llm.sharding import assign_shards, build_shard_directory, write_shards


def size(text):
    return len((text or "").encode())


def hash_bits(doc_id):
    """Return Spark's ``xxhash64`` of a long as a bit string."""
    return format(
        xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42), "064b"
    )


def reference_shard_split(rows, max_bytes, prefix=""):
    if len(rows) <= 1 or sum(size(text) for _, text in rows) <= max_bytes:
        return [(doc_id, f"b{prefix}") for doc_id, _ in rows]
    children = {prefix + bit: [] for bit in "01"}
    for row in rows:
        children[hash_bits(row[0])[: len(prefix) + 1]].append(row)
    return [
        pair
        for child_prefix, child_rows in children.items()
        for pair in reference_shard_split(child_rows, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets(spark, like_a_cluster):
    rows = [
        (doc_id, random_text(doc_id, 300 if doc_id % 4 == 0 else 5))
        for doc_id in range(300)
    ]
    documents_df = make_documents_df(spark, rows)
    expected = sorted(reference_shard_split(rows, 3_000))
    assert (
        collect_sorted_rows(assign_shards(documents_df, 3_000), "doc_id", "shard")
        == expected
    )

    directory = build_shard_directory(documents_df, 3_000)
    assert len(directory.levels) > 1
    bucketed_df = directory.with_buckets(spark.range(300), col("id"))
    assert collect_sorted_rows(bucketed_df, "id", "bucket.prefix") == [
        (doc_id, int(shard[1:], 2)) for doc_id, shard in expected
    ]
    assert get_executed_plan(bucketed_df).count("Join") == 1


def test_hot_key_lookup_is_distributed_across_partitions(spark, like_a_cluster):
    ids_df = spark.range(0, 3_000, numPartitions=12).select(
        least("id", lit(9)).alias("doc_id")
    )
    directory = build_shard_directory(ids_df.withColumn("text", lit("text")), 1_000)
    bucketed_df = directory.with_buckets(ids_df, col("doc_id")).filter(
        "bucket IS NOT NULL"
    )
    partition_counts = collect_sorted_rows(
        bucketed_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_counts) == 3_000
    assert max(partition_counts) <= (2_000,)


def test_shards_respect_size_limit_with_edge_cases_and_hot_key(spark, tmp_path):
    rows = make_edge_case_rows() + [(77, random_text(i % 5, 20)) for i in range(100)]
    documents_df = make_documents_df(spark, rows)
    written_df = write_shards(documents_df, str(tmp_path / "shards"), 2_000)
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        documents_df
    )

    sizes_by_shard = defaultdict(list)
    for shard, text in collect_sorted_rows(written_df, "shard", "text"):
        sizes_by_shard[shard].append(size(text))
    assert all(
        sum(doc_sizes) <= 2_000 or len(doc_sizes) == 1
        for doc_sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)


def test_replaces_existing_shard_column(spark):
    documents_df = make_documents_df(spark, [(1, "text")]).withColumn("shard", lit(7))
    assert collect_sorted_rows(assign_shards(documents_df), "shard") == [("b",)]


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_shards(make_documents_df(spark, []), str(tmp_path / "shards"))
        )
        == []
    )


def test_size_limit_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_documents_df(spark, []), 0)


def test_sample_data_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(
        read_documents(spark, data_dir), "doc_id", crc32("text")
    )
    assert (
        collect_sorted_rows(document_shards(spark, data_dir), "doc_id", "text_crc32")
        == expected
    )
