"""Detect and redact credentials using only built-in column functions.

Three regexes match the common kinds of secret. In addition, any long run of hex or base64
characters is flagged if one of its windows reaches a Shannon entropy threshold and it does not
match the allowlist.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from trackmill.llm.corpus import select_id_and_text, text_or_empty
from trackmill.llm.expressions import find_all, let, cumulative_scan

ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNED_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")
REDACTION = "[REDACTED]"

_CONTEXT_LENGTH = 32
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class CharacterClass:
    """Matches runs of ASCII ``characters`` with a ``window`` of at least ``min_bits`` of entropy.

    A run must also match every pattern in ``mixes``, which filters out long words and numbers.
    """

    characters: str
    window: int
    min_bits: float
    mixes: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 1 < self.window < 128:
            raise ValueError("a window has from 2 to 127 characters")


@dataclass(frozen=True)
class EntropyRules:
    """Entropy thresholds, plus allowlist patterns for values and the text preceding them."""

    classes: Sequence[CharacterClass] = (
        CharacterClass("A-Za-z0-9+/_-", 20, 3.7, ("[a-z]", "[A-Z]", "[0-9][A-Za-z]")),
        CharacterClass("a-z0-9", 24, 3.6, ("[0-9][a-z]++[0-9]",)),
        CharacterClass("A-Z0-9", 24, 3.6, ("[0-9][A-Z]++[0-9]",)),
        CharacterClass("0-9A-Fa-f", 24, 3.0, ("[0-9]", "[A-Fa-f]")),
    )
    allowed_values: Sequence[str] = (
        "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]?(?:api|key|token)|x{6}",
        "(?i)abcdefgh|01234567|12345678|qwertyui",
        "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        "^(?:sha1|sha256|sha384|sha512|md5)-",
        # Paths and identifiers that begin with three words.
        "^[/_-]?[A-Z]?[a-z]{3,}+(?:[0-9]{0,4}+(?:[/_-][A-Z]?|[A-Z])[a-z]{3,}+){2}",
    )
    allowed_contexts: Sequence[str] = (
        r"(?i)\b(?:sha-?\d+|md5|checksum|digest|commit|revision|etag|integrity|uuid)\W{1,4}\z",
        r";base64,\z",
    )


def find_secrets(text: Column, rules: EntropyRules | None = None) -> Column:
    """Return the secrets in ``text`` as (``start``, ``end``, ``kind``, ``match_start``) structs.

    Positions are zero-based code point offsets and ``end`` is exclusive. For assignments, ``start``
    points to the value and ``match_start`` to the name; for other kinds the two are equal.
    Spans of different kinds may overlap. They are sorted by start, then in :data:`KINDS` order.
    The allowlist applies only to ``entropy`` matches.
    """

    def tag_spans(kind: str, spans: Column, start_field: str = "start") -> Column:
        rank = lit(KINDS.index(kind)).alias("rank")
        return transform(
            spans,
            lambda span: struct(
                span[start_field].alias("start"),
                rank,
                span["end"].alias("end"),
                span["start"].alias("match_start"),
            ),
        )

    def run_detectors(text_col: Column) -> Column:
        return concat(
            tag_spans("assign", _find_assigned_values(text_col), "value_start"),
            tag_spans("access", find_all(text_col, lit(ACCESS_KEY_PATTERN))),
            tag_spans("hex", find_all(text_col, lit(HEX_KEY_PATTERN))),
            tag_spans(
                "entropy", _find_high_entropy_strings(text_col, rules or EntropyRules())
            ),
        )

    return transform(
        sort_array(let(text, run_detectors)),
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            get(lit(list(KINDS)), span["rank"]).alias("kind"),
            span["match_start"].alias("match_start"),
        ),
    )


def scan_secrets(documents: DataFrame, rules: EntropyRules | None = None) -> DataFrame:
    """Return ``doc_id`` and the detected ``secrets`` for each row of ``documents``.

    Null or empty text has no secrets. Rows are scanned independently, regardless of id. Long texts
    are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    secrets = find_secrets(col("text"), rules)
    return select_id_and_text(documents).select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    documents: DataFrame, rules: EntropyRules | None = None, redaction: str = REDACTION
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``redaction``.

    Null text and text without secrets are unchanged. All rows and other columns are preserved.
    """

    def redact(secrets: Column) -> Column:
        redacted = array_join(_text_outside_spans(text_or_empty(), secrets), redaction)
        return when(size(secrets) > 0, redacted).otherwise(col("text"))

    return documents.withColumn(
        "text", let(find_secrets(text_or_empty(), rules), redact)
    )


def max_window_entropy(text: Column, window_size: int) -> Column:
    """Return the maximum sliding-window entropy of ASCII ``text``, in bits per character.

    A window of size ``n`` with character counts ``c`` has entropy ``log2(n) - sum(c * log2(c)) / n``.
    Each step updates two counts and adjusts the sum incrementally. Counts are stored in a string
    indexed by character code, because a string supports single-position updates and an array does not.
    """
    entropy_terms = lit(
        [count * math.log2(count or 1) for count in range(window_size + 1)]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, char_code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = overlay(state["counts"], char(count + delta), char_code, lit(1))
            total = (
                state["total"]
                + get(entropy_terms, count + delta)
                - get(entropy_terms, count)
            )
            return make_state(counts, total, state["lowest"])

        return let(F.ascii(substring(state["counts"], char_code, 1)), apply_delta)

    def slide_window(content: Column, state: Column, pos: Column) -> Column:
        def char_code_at(index: Column) -> Column:
            return F.ascii(substring(content, index, 1).cast("string"))

        def update_min_total(new_state: Column) -> Column:
            full_window_total = when(pos >= window_size, new_state["total"])
            return make_state(
                new_state["counts"],
                new_state["total"],
                least(new_state["lowest"], full_window_total),
            )

        after_eviction = when(
            pos > window_size, update_count(state, char_code_at(pos - window_size), -1)
        ).otherwise(state)
        return let(
            let(after_eviction, lambda acc: update_count(acc, char_code_at(pos), 1)),
            update_min_total,
        )

    def compute_max_entropy(content: Column) -> Column:
        return aggregate(
            sequence(lit(1), length(content)),
            make_state(lit("\0" * 127), lit(0.0), lit(math.inf)),
            lambda acc, pos: slide_window(content, acc, pos),
            lambda acc: math.log2(window_size) - acc["lowest"] / window_size,
        )

    return let(text.cast("binary"), compute_max_entropy)


def _find_assigned_values(text: Column) -> Column:
    def add_value_start(match: Column) -> Column:
        prefix = regexp_extract(
            match["value"], f"^({ASSIGNMENT_PREFIX_PATTERN}){ASSIGNED_VALUE_PATTERN}", 1
        )
        return match.withField("value_start", match["start"] + length(prefix))

    matches = transform(
        find_all(text, lit(ASSIGNMENT_PREFIX_PATTERN + ASSIGNED_VALUE_PATTERN)),
        add_value_start,
    )
    return F.filter(
        matches,
        lambda match: match["end"] - match["value_start"] >= MIN_ASSIGNED_LENGTH,
    )


def _find_high_entropy_strings(text: Column, rules: EntropyRules) -> Column:
    """Find non-allowlisted strings that contain a high-entropy run of any character class."""
    alphabet = "".join(f"[{char_class.characters}]" for char_class in rules.classes)
    min_length = min(char_class.window for char_class in rules.classes)
    candidates = find_all(
        text, lit(f"(?<![{alphabet}])[{alphabet}]{{{min_length},}}+={{0,2}}")
    )

    def has_high_entropy_run(value: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            value, lit(f"[{char_class.characters}]{{{char_class.window},}}"), 0
        )
        required_pattern = "^" + "".join(
            f"(?=.*?{pattern})" for pattern in char_class.mixes
        )
        return exists(
            runs,
            lambda run: run.rlike(required_pattern)
            & (max_window_entropy(run, char_class.window) >= char_class.min_bits),
        )

    def is_potential_secret(candidate: Column) -> Column:
        is_high_entropy = lit(False)
        for char_class in rules.classes:
            is_high_entropy |= has_high_entropy_run(candidate["value"], char_class)
        return is_high_entropy & ~_matches_any(candidate["value"], rules.allowed_values)

    def exclude_allowed_contexts(matches: Column) -> Column:
        def lacks_allowed_context(utf32: Column, match: Column) -> Column:
            start = greatest(match["start"] - _CONTEXT_LENGTH, lit(0))
            return ~_matches_any(
                _utf32_substring(utf32, start, match["start"]), rules.allowed_contexts
            )

        filtered = let(
            _encode_utf32(text),
            lambda utf32: F.filter(
                matches, lambda match: lacks_allowed_context(utf32, match)
            ),
        )
        return when(size(matches) > 0, filtered).otherwise(matches)

    return let(F.filter(candidates, is_potential_secret), exclude_allowed_contexts)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after ``spans``, which must be sorted by start."""

    def extract_gaps(utf32: Column) -> Column:
        starts = concat(array(lit(-1)), cumulative_scan(spans["end"], greatest))
        ends = concat(spans["start"], array(length(text)))
        # Adjacent or overlapping spans produce no gap, not even an empty string.
        gaps = F.filter(
            zip_with(
                starts,
                ends,
                lambda start, end: struct(start.alias("a"), end.alias("b")),
            ),
            lambda gap, index: (gap["a"] < gap["b"]) | (index == size(spans)),
        )
        return transform(
            gaps,
            lambda gap: _utf32_substring(utf32, greatest(gap["a"], lit(0)), gap["b"]),
        )

    return let(_encode_utf32(text), extract_gaps)


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32, so slicing cost scales with the slice rather than the text."""
    return encode(text, "UTF-32")


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    content = substring(utf32, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_MARK), content), "UTF-32")


def _matches_any(text: Column, patterns: Sequence[str]) -> Column:
    return text.rlike("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")
