"""Corpus readers and helpers for the ``doc_id`` and ``text`` columns used by every operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from trackmill.llm.bloom import BloomFilter
from trackmill.workspace import materialize_with_count


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of evaluation items (``item_id``, ``text``) in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Hash the id and text to distinguish rows with null or duplicate ids."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def identity(key: Column) -> Column:
    """Build a null-safe join key as a struct of ``doc_id`` and a :func:`row_key`."""
    return struct(col("doc_id").cast("long").alias("doc_id"), key.alias("row_key"))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the ``documents`` whose (``doc_id``, ``row_key``) pair is not in ``exclusions``.

    A Bloom filter lets most rows bypass the anti join, so their texts are never shuffled.
    """
    excluded_keys = exclusions.select(
        identity(col("row_key")).alias("identity")
    ).distinct()
    excluded_keys, nb_excluded = materialize_with_count(excluded_keys, "unwanted-rows")
    is_candidate = BloomFilter.of(
        excluded_keys, "identity.row_key", nb_excluded
    ).may_hold(row_key())
    candidates = documents.filter(is_candidate).select(
        struct("*").alias("it"), identity(row_key()).alias("identity")
    )
    false_positives = candidates.join(excluded_keys, "identity", "left_anti").select(
        "it.*"
    )
    return documents.filter(~is_candidate).union(false_positives)
