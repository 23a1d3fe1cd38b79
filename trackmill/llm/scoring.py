"""Score documents by their likelihood under language models trained on a corpus.

The main score is the subword likelihood from :mod:`trackmill.llm.lattice`. The baseline is a word
unigram model with add-one smoothing. Both split text on whitespace, lowercase ASCII letters and
append one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from trackmill.llm import arrays
from trackmill.llm.corpus import select_id_and_text
from trackmill.llm.lattice import SubwordModel
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize, materialize_with_metrics

# Memory limit for the frequent-word lookup table sent to every task.
FREQUENT_WORD_BYTES = 64 << 20
_ENTRY_BYTES = 16
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Word counts (``word``, ``count``) from ``nb_texts`` training texts, plus subword weights."""

    word_counts: DataFrame
    nb_texts: int
    nb_words: int
    nb_distinct_words: int
    subwords: SubwordModel

    @property
    def nb_tokens(self) -> int:
        """Number of training tokens: all words plus one end token per text."""
        return self.nb_words + self.nb_texts

    @property
    def smoothed_total(self) -> int:
        """Add-one smoothing denominator: token count + vocabulary size + 1 for unknown tokens."""
        return self.nb_tokens + self.nb_distinct_words + (self.nb_texts > 0) + 1


def fit_language_model(
    training_documents: DataFrame, subwords: SubwordModel, em_steps: int = 2
) -> LanguageModel:
    """Count the words in ``training_documents`` and fit the ``subwords`` weights to those counts.

    The subword vocabulary is fixed, and ``em_steps=0`` also keeps its original scores. Duplicate
    rows are all counted, and empty input contributes no counts.
    """
    partial_counts = (
        select_id_and_text(training_documents)
        .select("text")
        .mapInArrow(_count_words, "word binary, count long")
    )
    word_counts, totals = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
        nb_words=coalesce(F.sum("count"), lit(0)),
        nb_distinct_words=count("*"),
    )
    nb_texts = training_documents.count()
    for _ in range(em_steps):
        subwords = subwords.reweighted(word_counts, nb_texts)
    return LanguageModel(word_counts, nb_texts, subwords=subwords, **totals)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its text under both models.

    ``score`` comes from the subword model and ``base_score`` from the baseline. ``n_known`` counts
    how many of the text's ``n_tokens`` were seen among the ``train_tokens`` training tokens. Null
    or empty text is scored as a single end token. Rows are scored independently, regardless of id.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.

    Frequent words use a map-side lookup and only the remaining words are joined with the counts,
    so ``frequent_word_bytes`` affects performance but not the result.
    """
    # Include a word only if its token share covers its share of the budget, bounding the table size.
    min_count = (length("word") + _ENTRY_BYTES) * (model.nb_words / frequent_word_bytes)
    frequent = model.word_counts.filter(col("count") >= min_count).toArrow()
    look_up = partial(
        _look_up_frequent_words,
        arrays.as_bytes(frequent["word"].combine_chunks()),
        frequent["count"].to_numpy(),
    )
    lookup_schema = (
        "n_words long, n_known long, log_counts double, other_words array<binary>"
    )
    scored = select_id_and_text(documents).select(
        "doc_id",
        model.subwords.log10_probability(col("text")).alias("score"),
        arrays.make_text_udf(look_up, lookup_schema, _SLICE_BYTES)("text").alias(
            "found"
        ),
    )
    with_row_ids = scored.select(
        monotonically_increasing_id().alias("row"), "*", "found.*"
    )
    scored = materialize(with_row_ids.drop("found"), "scores")

    unmatched_words = scored.select("row", explode("other_words").alias("word"))
    rare_word_stats = (
        salted_join(unmatched_words, model.word_counts, ["word"], spread_by="row")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts") + col("rare_logs") + float(np.log10(model.nb_texts + 1))
    )
    return (
        scored.join(rare_word_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_logs"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_known") + col("n_rare") + int(model.nb_texts > 0)).alias("n_known"),
            lit(model.nb_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * float(np.log10(model.smoothed_total))).alias(
                "base_score"
            ),
            "score",
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        words = arrays.split_lowercase_words(batch["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _look_up_frequent_words(
    frequent: pa.Array, counts: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Aggregate frequent-word statistics per text and list the words missing from the lookup."""
    words = arrays.split_lowercase_words(texts)
    indices = pc.index_in(words.vocabulary, frequent).fill_null(-1).to_numpy()
    log_counts = np.log10(np.append(counts, 0)[indices] + 1)
    is_unmatched = (indices < 0)[words.codes]
    n_words = np.diff(words.bounds)
    n_unmatched = arrays.segment_sums(is_unmatched, words.bounds)
    unmatched_words = words.vocabulary.take(words.codes[is_unmatched])
    return arrays.struct_array(
        n_words=n_words,
        n_known=n_words - n_unmatched,
        log_counts=arrays.segment_sums(
            log_counts[words.codes], words.bounds, np.float64
        ),
        other_words=arrays.list_array(
            unmatched_words, arrays.lengths_to_offsets(n_unmatched)
        ),
    )
