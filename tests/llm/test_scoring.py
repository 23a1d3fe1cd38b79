import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows
from trackmill.llm.corpus import read_documents
from trackmill.llm.lattice import SubwordModel
from trackmill.llm.queries import SCORING_VOCABULARY, language_scores
from trackmill.llm.scoring import fit_language_model, score_documents
from trackmill.llm.tokenizer import resolve_tokenizer_path

TINY_MODEL = SubwordModel.from_weights(
    {b" a": 3, b"a": 2, b"b": 2, b"ab": 4, b"aba": 1, b" ": 1}
)
BASE = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture(scope="module")
def vocabulary():
    return SubwordModel.from_sentencepiece(resolve_tokenizer_path(SCORING_VOCABULARY))


def segmentations(content, weights):
    """Yield every subword segmentation of ``content`` with its probability."""
    if not content:
        yield [], 1.0
    for stop in range(1, len(content) + 1):
        if (piece := content[:stop]) in weights:
            for suffix_pieces, probability in segmentations(content[stop:], weights):
                yield [piece, *suffix_pieces], weights[piece] * probability


def get_piece_weights(model):
    return dict(zip(model.pieces, np.exp(model.log_weights), strict=True))


def to_normalized_bytes(text):
    return "".join(f" {word}" for word in split_words(lower_ascii(text))).encode()


def reference_forward_score(text, log_weights):
    content = to_normalized_bytes(text)
    forward_log_probs = [0.0]
    for stop in range(1, len(content) + 1):
        candidates = [
            (start, content[start:stop]) for start in range(max(stop - 20, 0), stop)
        ]
        path_log_probs = [
            forward_log_probs[start] + log_weights[piece]
            for start, piece in candidates
            if piece in log_weights
        ]
        forward_log_probs.append(np.logaddexp.reduce(path_log_probs))
    return float(forward_log_probs[-1] + log_weights[b""]) / math.log(10)


def baseline(rows, train_rows):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def test_score_sums_over_all_segmentations(spark):
    rows = list(enumerate(["ababa", "AB a\nbé", "", None, "c"]))
    weights = get_piece_weights(TINY_MODEL)
    totals = [
        sum(prob for _, prob in segmentations(to_normalized_bytes(text), weights))
        for _, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            make_documents_df(spark, rows),
            "doc_id",
            TINY_MODEL.log10_probability(col("text")),
        ),
        [
            (doc_id, math.log10(total * weights[b""]))
            for doc_id, total in enumerate(totals)
        ],
    )


def test_em_step_weights_piece_counts_by_posterior(spark):
    word_counts = [(b"ababa", 500), (b"ba", 200)]
    weights = get_piece_weights(TINY_MODEL)
    piece_counts = {piece: weight * len(weights) for piece, weight in weights.items()}
    piece_counts[b""] += 10
    for word, count in word_counts:
        candidates = list(segmentations(b" " + word, weights))
        for pieces, prob in candidates:
            for piece in pieces:
                piece_counts[piece] += count * prob / sum(p for _, p in candidates)
    updated_model = TINY_MODEL.reweighted(
        frame(spark, word_counts, "word binary, count long"), 10
    )
    total = sum(piece_counts.values())
    assert get_piece_weights(updated_model) == pytest.approx(
        {piece: piece_counts[piece] / total for piece in piece_counts}
    )


def test_vocabulary_weights_are_normalized_and_ordered_by_rank(vocabulary):
    weights = get_piece_weights(vocabulary)
    assert sum(weights.values()) == pytest.approx(1)
    assert weights[b" the"] > weights[b" house"] > weights[b"\xff"] > 0
    assert b" The" not in weights


@pytest.mark.parametrize("frequent_word_bytes", [1, 50_000, 1 << 26])
def test_edge_cases_match_baseline_for_any_frequent_word_budget(
    spark, like_a_cluster, frequent_word_bytes
):
    rows = make_edge_case_rows()
    train_rows = [row for row in rows if row[0] not in (4, 8, 11)]
    model = fit_language_model(
        make_documents_df(spark, train_rows), TINY_MODEL, em_steps=0
    )
    scores_df = score_documents(
        make_documents_df(spark, rows), model, frequent_word_bytes
    )
    assert_same_rows(collect_sorted_rows(scores_df, *BASE), baseline(rows, train_rows))


def test_scores_edge_cases_with_empty_training_set(spark, vocabulary):
    rows = make_edge_case_rows()
    model = fit_language_model(make_documents_df(spark, []), vocabulary, em_steps=1)
    scores_df = score_documents(make_documents_df(spark, rows), model)
    log_weights = dict(zip(vocabulary.pieces, vocabulary.log_weights, strict=True))
    expected = [
        (doc_id, reference_forward_score(text, log_weights)) for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(scores_df, "doc_id", "score"), expected)
    assert_same_rows(collect_sorted_rows(scores_df, *BASE), baseline(rows, []))
    assert (
        collect_sorted_rows(score_documents(make_documents_df(spark, []), model)) == []
    )


def test_training_improves_held_out_scores(spark, vocabulary, data_root):
    data_dir = str(data_root / "sf0.001")
    documents_df = read_documents(spark, data_dir)
    rows = collect_sorted_rows(documents_df, "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores_df = language_scores(spark, data_dir)
    assert_same_rows(collect_sorted_rows(scores_df, *BASE), baseline(rows, train_rows))
    assert collect_sorted_rows(scores_df.filter("NOT held_out"), "doc_id") == [
        row[:1] for row in train_rows
    ]

    initial_scores_df = documents_df.withColumn(
        "before", vocabulary.log10_probability(col("text"))
    )
    held_out_df = scores_df.filter("held_out").join(initial_scores_df, "doc_id")
    trained_score, initial_score = held_out_df.agg(
        F.sum("score"), F.sum("before")
    ).first()
    assert trained_score > 0.8 * initial_score


def test_scrambled_text_scores_lower(spark, vocabulary):
    text = (
        "the house stands on a hill above the river and looks towards the morning sun"
    )
    # The characters are intentionally shuffled.
    scrambled = "".join(random.Random(0).sample(text, len(text)))
    documents_df = make_documents_df(spark, [(0, text), (1, scrambled)])
    scores = collect_sorted_rows(
        documents_df, "doc_id", vocabulary.log10_probability(col("text"))
    )
    assert scores[0][1] > scores[1][1] + 30
