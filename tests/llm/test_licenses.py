import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, lower_ascii, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    write_parquet,
)
from trackmill.llm.license_rules import RULES, Evidence, Rule
from trackmill.llm.licenses import scan_licenses
from trackmill.llm.queries import license_labels

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def expected_license_row(doc_id, text):
    """Compute the expected row by brute force: apply every rule and compare all match pairs."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrase_matches = [
        (position, label)
        for phrase, label in PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    padded_text = " ".join(["", *words, ""])
    matches = [
        (*match.span(), priority, rule)
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    ]

    def subsumes(outer, inner):
        takes_precedence = outer[:2] != inner[:2] or outer[2] < inner[2]
        return outer[0] <= inner[0] and inner[1] <= outer[1] and takes_precedence

    maximal_matches = [
        m for m in matches if not any(subsumes(other, m) for other in matches)
    ]
    selected_rules = [
        rule
        for start, end, priority, rule in maximal_matches
        if rule.label
        and not any(
            m[2] < priority and m[0] < end and start < m[1] for m in maximal_matches
        )
    ]
    phrase_labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(phrase_matches, default=[None])[0],
        max(phrase_matches, default=[None])[0],
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {rule.label for rule in selected_rules})),
        max((rule.evidence.confidence for rule in selected_rules), default=0.0),
    )


@pytest.fixture(scope="module")
def examples():
    """Generate a few texts matching each rule's pattern."""
    texts_by_rule = {rule: set() for rule in RULES}
    for rule, texts in texts_by_rule.items():

        @settings(
            max_examples=8, database=None, derandomize=True, phases=[Phase.generate]
        )
        @given(st.just(texts), st.from_regex(rule.pattern, fullmatch=True))
        def collect(samples, text):
            samples.add(text)

        collect()
    return texts_by_rule


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len(RULES) > 200
    for rule, texts in examples.items():
        assert all(rule.keyword in text.split() for text in texts), rule


def test_all_rules_and_edge_cases_match_brute_force(spark, examples, tmp_path):
    texts = [
        max(texts, key=lambda text: (len(text), text)) for texts in examples.values()
    ]
    pairs = zip(texts, texts[::-1], strict=True)
    rows = [
        *make_edge_case_rows(),
        *enumerate((f"{first.upper()}; ({second})." for first, second in pairs), 100),
        (20, "CC-BY, cc_by\ncc by cc é by, acc by, cc byé, MİT License, mit license"),
        (21, "apache license " * 300),
    ]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id long, text string")
    result_df = license_labels(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df), [expected_license_row(*row) for row in rows]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_assigns_most_specific_license_labels(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "Published as CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
        "This work is not in the public domain. Tous droits réservés.": [
            "all-rights-reserved"
        ],
        "It is not licensed under the BSD license.": [],
        "Er kam mit dem Zug, and the apache helicopter left.": [],
    }
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(expected))))
    assert [
        labels for _, labels in collect_sorted_rows(result_df, "doc_id", "labels")
    ] == list(expected.values())


def test_span_containment_overrides_rule_priority(spark):
    rules = [
        Rule(Evidence.HINT, "wide", "b", "a b c"),
        Rule(Evidence.WORDING, "inner", "b", "b"),
        Rule(Evidence.HINT, "weak", "x", "w x"),
        Rule(Evidence.NAME, "strong", "x", "x y"),
    ]
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "a b c, w x y, b")]), rules
    ).collect()
    spans = [
        (detection.label, detection.start, detection.end)
        for detection in row.detections
    ]
    assert spans == [("wide", 0, 3), ("strong", 4, 6), ("inner", 6, 7)]


def test_detects_all_consecutive_matches_in_long_text(spark):
    (row,) = scan_licenses(make_documents_df(spark, [(1, "cc by " * 30_000)])).collect()
    assert [detection.start for detection in row.detections] == list(
        range(0, 60_000, 2)
    )


def test_empty_input_returns_no_labels(spark):
    assert collect_sorted_rows(scan_licenses(make_documents_df(spark, []))) == []
