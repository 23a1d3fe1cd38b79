import pytest
from pyspark.sql.functions import col, count, count_if, xxhash64

from tests.llm.support import make_documents_df
from tests.support import collect_sorted_rows
from trackmill.llm import bloom
from trackmill.llm.corpus import row_key, exclude_documents


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).withColumn("hash", xxhash64("id"))
    matched_df = hashes_df.filter(
        bloom.BloomFilter.of(hashes_df.filter("id < 5000"), "hash", 5_000).may_hold(
            "hash"
        )
    )
    num_true_positives, num_matches = matched_df.agg(
        count_if(col("id") < 5_000), count("*")
    ).first()
    assert num_true_positives == 5_000
    assert num_matches < 5_010


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_saturated_filter_does_not_change_results(spark, monkeypatch, max_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    docs = make_documents_df(spark, [(i or None, "text") for i in range(600)])
    excluded_df = docs.filter("doc_id IS NULL OR doc_id > 300").withColumn(
        "row_key", row_key()
    )
    assert collect_sorted_rows(
        exclude_documents(docs, excluded_df)
    ) == collect_sorted_rows(docs.filter("doc_id <= 300"))
