from collections import Counter

import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trackmill.llm.corpus import read_documents
from trackmill.llm.quality import QualityRules, drop_low_quality, measure_quality
from trackmill.llm.queries import quality_verdicts

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_chars = sum(map(len, words))
    num_repeated_words = len(repeated_ngram_positions(words, 3))
    return (
        doc_id,
        len(words),
        num_chars,
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
        *(
            sum(len(words[i]) for i in repeated_ngram_positions(words, n))
            / (num_chars or 1)
            for n in (5, 10)
        ),
    )


def collect_quality_metrics(df):
    coverage = df["ngram_coverage"]
    return collect_sorted_rows(df, *COLUMNS, coverage[0], coverage[5])


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b\na b\n a b\n\n\n \n \na b\r\na b"),
        (21, "x y"),
        (22, "z x y z x"),
        (23, "y z A b c a b c"),
    ]
    result = measure_quality(make_documents_df(spark, rows))
    assert_same_rows(
        collect_quality_metrics(result),
        [expected_quality_metrics(*row) for row in rows],
    )


def test_metrics_match_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    assert_same_rows(
        collect_quality_metrics(quality_verdicts(spark, data_dir)),
        [expected_quality_metrics(*row) for row in rows],
    )


@pytest.fixture
def mixed(spark):
    clean_text = random_text(1, 200)
    texts = [
        clean_text,
        random_text(2, 49),
        "buy this now " * 40,
        clean_text + "\nHome_about_contact_imprint_and_privacy" * 15,
        " ".join(clean_text.split() + clean_text.split()[:50]),
        " ### ".join(clean_text.split()),
        random_text(3, 50),
    ]
    return make_documents_df(spark, list(enumerate(texts)))


def test_reports_failed_rule_for_each_document(mixed):
    assert [
        rule
        for _, rule in collect_sorted_rows(
            measure_quality(mixed), "doc_id", "failed_rule"
        )
    ] == [
        None,
        "too few words",
        "repeated words",
        "repeated lines",
        "repeated 5-grams",
        "symbols",
        None,
    ]


def test_drop_low_quality_preserves_valid_rows_and_columns(mixed):
    assert collect_sorted_rows(drop_low_quality(mixed)) == collect_sorted_rows(
        mixed.filter("doc_id IN (0, 6)")
    )


def test_rules_can_be_disabled(mixed):
    rules = QualityRules(min_words=0, max_ngram_coverage={})
    assert collect_sorted_rows(drop_low_quality(mixed, rules), "doc_id") == [
        (0,),
        (1,),
        (4,),
        (6,),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_rows(spark, rows):
    assert collect_sorted_rows(drop_low_quality(make_documents_df(spark, rows))) == []
