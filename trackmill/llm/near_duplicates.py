"""Near-duplicate document detection by Jaccard similarity of word shingles.

Identical shingle sets are deduplicated to one representative. An LSH forest clusters the
representatives into candidate groups containing all likely matches, and edges are verified on the
full sets within each group. The duplicate groups are the connected components of those edges.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from trackmill.llm.bloom import BloomFilter
from trackmill.llm.corpus import select_id_and_text, row_key, exclude_documents
from trackmill.llm.forest import LSHForest, find_forest_candidates
from trackmill.llm.overlaps import find_spanning_edges
from trackmill.llm.shingles import shingle_set, sketch
from trackmill.operators.components import connected_components
from trackmill.operators.skew import salted_join
from trackmill.workspace import (
    materialize,
    materialize_with_count,
    short_lived_shuffles,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_ROW_KEY_COLUMNS = ["doc_id", "row_key"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return one row per input row, with its duplicate group's minimum id as ``component_id``.

    Two documents match if their shingle sets (of size ``n_shingles``) have a Jaccard similarity of
    at least ``threshold``. The document with the minimum id in each group is marked ``kept``. Text
    without words matches nothing. Rows with duplicate ids are each evaluated on their own text. A
    row with a null id matches nothing, has a null ``component_id`` and is kept. Long texts are not
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_components(
        documents, shingle_words, threshold, forest or LSHForest()
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated by id and text."""
    grouped = _assign_components(
        documents, shingle_words, threshold, forest or LSHForest()
    )
    duplicate_keys = (
        grouped.filter(col("doc_id").isNotNull())
        .groupBy(*_ROW_KEY_COLUMNS, "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "duplicates")
    unique_docs = exclude_documents(documents, duplicate_keys)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    keyed_docs = documents.select(
        struct("*").alias("it"), "doc_id", row_key().alias("row_key")
    )
    exact_duplicates = keyed_docs.join(
        duplicate_keys.filter("kept"), _ROW_KEY_COLUMNS, "left_semi"
    )
    return unique_docs.union(
        exact_duplicates.dropDuplicates(_ROW_KEY_COLUMNS).select("it.*")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: float, forest: LSHForest
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_id_and_text(documents).withColumn("row_key", row_key())
    sketched = texts.withColumn(
        "sketch", sketch(col("text"), shingle_words, forest.nb_digits)
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    with short_lived_shuffles(documents.sparkSession):
        sketches = materialize(
            sketched.select(*_ROW_KEY_COLUMNS, "sketch.*"), "sketches"
        )
        representatives = materialize(
            sketches.filter(is_eligible)
            .groupBy("fingerprint")
            .agg(F.min(struct(*_ROW_KEY_COLUMNS, "signature")).alias("first"))
            .select(
                "fingerprint", "first.*", monotonically_increasing_id().alias("node")
            ),
            "representatives",
        )
        candidates = materialize(
            find_forest_candidates(representatives, forest, threshold), "candidates"
        )
        candidate_groups = connected_components(candidates).toDF("node", "group")
        member_keys = candidate_groups.join(
            representatives.select("node", *_ROW_KEY_COLUMNS), "node"
        )
        member_keys, num_members = materialize_with_count(member_keys, "members")
        prefiltered = texts.filter(
            BloomFilter.of(member_keys, "row_key", num_members).may_hold("row_key")
        )
        # Materialize between the Bloom filter and shingling to avoid two Python workers per task.
        members = materialize(
            prefiltered.join(member_keys, _ROW_KEY_COLUMNS), "member-texts"
        ).select(
            "group", "node", shingle_set(col("text"), shingle_words).alias("elements")
        )
        edges = find_spanning_edges(
            members, Fraction(threshold).limit_denominator(10**6)
        )
        component_ids = materialize(
            _min_component_ids(representatives, materialize(edges, "links")), "groups"
        )

    component_id = when(is_eligible, col("smallest")).otherwise(col("doc_id"))
    return (
        salted_join(
            sketches, component_ids, ["fingerprint"], "left", spread_by="row_key"
        )
        .withColumn("component_id", component_id)
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _min_component_ids(representatives: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to the ``smallest`` document id in its connected component."""
    nodes = representatives.select("node", "doc_id", "fingerprint")
    connected = materialize(
        nodes.join(connected_components(edges), "node"), "components"
    )
    min_ids = connected.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    with_min_ids = salted_join(connected, min_ids, ["label"], spread_by="node")
    singletons = nodes.join(connected, "node", "left_anti")
    return with_min_ids.select("fingerprint", "smallest").union(
        singletons.select("fingerprint", "doc_id")
    )
