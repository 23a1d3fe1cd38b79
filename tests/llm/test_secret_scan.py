import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    write_parquet,
)
from trackmill.llm.queries import secret_spans
from trackmill.llm.secret_scan import (
    EntropyRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def random_string(characters, length, seed=0):
    return "".join(random.Random(seed).choices(characters, k=length))


# All keys and passwords in this file are fake test values.
HEX_SECRET = random_string("0123456789abcdef", 40)
ALPHANUMERIC_SECRET = random_string(string.ascii_letters + string.digits, 40)
ACCESS_KEY = "AKIA" + "A" * 12


def expected_scan_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(span[2] for span in spans)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *(counts[kind] for kind in PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def find_high_entropy_strings(spark, texts, rules=None):
    scanned_df = scan_secrets(make_documents_df(spark, list(enumerate(texts))), rules)
    return [
        [
            texts[doc_id][span.start : span.end]
            for span in secrets
            if span.kind == "entropy"
        ]
        for doc_id, secrets in collect_sorted_rows(scanned_df)
    ]


def test_pattern_detection_matches_reference(spark, tmp_path):
    fragments = [
        *(
            "token",
            "Secret",
            "API_KEY",
            "apikey",
            "paſſword",
            "toKen",
            "PassWd",
            "=",
            ":",
            " ",
        ),
        *(
            "'",
            '"',
            "\n",
            "😀",
            "é",
            "short",
            "long.enough",
            HEX_SECRET,
            HEX_SECRET[:31],
            ACCESS_KEY,
            ACCESS_KEY[:15],
        ),
        *("token=", "secret: "),
    ]
    rows = make_edge_case_rows() + [
        (100 + seed, random_string(fragments, 25, seed)) for seed in range(300)
    ]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id long, text string")
    result = secret_spans(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result.drop("spans")),
        [expected_scan_row(*row) for row in rows],
    )
    for digest, spans in collect_sorted_rows(result, "base_sha256", "spans"):
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("entropy")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == digest
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [(1, f"é token = {HEX_SECRET}"), (2, f"{HEX_SECRET}api_key:{ACCESS_KEY}")]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id long, text string")
    pattern_spans = [
        [span for span in spans.split(",") if not span.startswith("entropy")]
        for _, spans in collect_sorted_rows(
            secret_spans(spark, str(tmp_path)), "doc_id", "spans"
        )
    ]
    assert pattern_spans == [
        ["assign:2:50", "hex:10:50"],
        ["hex:0:41", "assign:40:64", "access:48:64"],
    ]


def test_max_window_entropy_matches_reference(spark):
    def compute_entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    texts = [
        HEX_SECRET,
        ALPHANUMERIC_SECRET,
        "a" * 20,
        "a" * 90 + ALPHANUMERIC_SECRET + "b" * 90,
        ALPHANUMERIC_SECRET[:20],
        random_string("ab+", 500),
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    expected = [
        max(
            compute_entropy(text[start : start + 20]) for start in range(len(text) - 19)
        )
        for text in texts
    ]
    assert_same_rows(
        collect_sorted_rows(
            documents_df, "doc_id", max_window_entropy(col("text"), 20)
        ),
        enumerate(expected),
    )


def test_detects_most_random_keys_across_alphabets(spark):
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        random_string(alphabet, 40, seed)
        for alphabet in alphabets
        for seed in range(100)
    ]
    detections = find_high_entropy_strings(spark, [f"clé 😀 {key}." for key in keys])
    assert sum(
        matches == [key] for matches, key in zip(detections, keys, strict=True)
    ) >= 0.98 * len(keys)


def test_ignores_benign_and_allowlisted_strings(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "the_quick_brown_fox_jumps_over_the_lazy_dog",
        "src/main/java/Utf8JsonWriter2Factory",
        "3141592653589793238462643383279502884197",
        "0f8fad5b-d9cb-469f-A165-70867728950e",
        f"EXAMPLE{ALPHANUMERIC_SECRET}",
        f"see commit {HEX_SECRET}",
        f"data:image/png;base64,{ALPHANUMERIC_SECRET}",
    ]
    assert find_high_entropy_strings(spark, texts) == [[]] * len(texts)
    rules_without_allowlist = EntropyRules(allowed_values=(), allowed_contexts=())
    assert all(find_high_entropy_strings(spark, texts[-3:], rules_without_allowlist))


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'\ufeff😀 token = "{HEX_SECRET}" é {ALPHANUMERIC_SECRET}\ufeff!': '\ufeff😀 token = "#" é #\ufeff!',
        HEX_SECRET: "#",
        f"{ACCESS_KEY} and password: hunter2hunter2": "# and password: #",
        f"secret=zz.{HEX_SECRET}.zz.{HEX_SECRET} end": "secret=# end",
        f"{HEX_SECRET} " * 3_000: "# " * 3_000,
    }
    input_rows, expected_rows = (
        make_edge_case_rows() + list(enumerate(texts, 100))
        for texts in (cases, cases.values())
    )
    redacted_df = redact_secrets(make_documents_df(spark, input_rows), redaction="#")
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_secrets(spark):
    assert collect_sorted_rows(scan_secrets(make_documents_df(spark, []))) == []
