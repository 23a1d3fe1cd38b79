"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from trackmill.llm import arrays
from trackmill.llm.corpus import select_id_and_text, text_or_empty

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Maximum fraction of characters in repeated n-grams, keyed by n. These are twice the thresholds of
# Rae et al. (2021), because the first occurrence of an n-gram is also counted here.
NGRAM_COVERAGE_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, failed_rule string,
    dup_line_coverage double, ngram_coverage array<double>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. The first two are the base rules."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_dup_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )
    max_symbols_per_word: float = 0.25


def measure_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return one row per input row, with its quality metrics and a ``kept`` flag.

    Words are split on whitespace and compared without normalization. ``word_chars`` counts their
    code points, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once. ``dup_line_coverage`` is
    the fraction of word characters in duplicate lines, and ``ngram_coverage`` is the fraction in
    repeated n-grams for each configured n, in ascending order of n. ``failed_rule`` names the
    first rule that fails.

    Null or empty text has no words and so fails. Rows are evaluated independently, regardless of
    id. Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    metrics = select_id_and_text(documents).select(
        "doc_id", _quality_metrics_column(rules).alias("measures")
    )
    return metrics.select("doc_id", "measures.*")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`measure_quality` marks as ``kept``."""
    return documents.filter(_quality_metrics_column(rules)["kept"])


def _quality_metrics_column(rules: QualityRules | None) -> Column:
    compute_metrics = partial(_compute_quality_metrics, rules or QualityRules())
    return arrays.make_text_udf(compute_metrics, _METRICS_SCHEMA, max_bytes=1 << 19)(
        text_or_empty()
    )


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    content, offsets = arrays.flatten_bytes(texts)
    in_word = ~arrays.is_space(content)
    is_word_start = arrays.word_start_mask(in_word, offsets)
    words = arrays.split_words(content, offsets, in_word, is_word_start)
    vocab_bytes, vocab_offsets = arrays.flatten_bytes(words.vocabulary)
    word_lengths = arrays.segment_sums(vocab_bytes & 0xC0 != 0x80, vocab_offsets)[
        words.codes
    ]

    n_words = np.diff(words.bounds)
    word_chars = arrays.segment_sums(word_lengths, words.bounds)
    n_symbols = arrays.segment_sums(
        np.isin(content, list(SYMBOLS), kind="sort"), offsets
    )
    n_dup_lines, in_dup_line = _find_duplicate_lines(content, offsets, is_word_start)
    repeat_masks = dict(
        _find_repeated_ngrams(words, max([REPEAT_WINDOW, *rules.max_ngram_coverage]))
    )
    n_repeat_words = arrays.segment_sums(repeat_masks[REPEAT_WINDOW], words.bounds)

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(word_lengths * mask, words.bounds) / np.maximum(
            word_chars, 1
        )

    line_coverage = compute_coverage(in_dup_line)
    ngram_coverage = {
        n: compute_coverage(repeat_masks[n]) for n in sorted(rules.max_ngram_coverage)
    }
    failures = {
        "too few words": n_words < rules.min_words,
        "repeated words": 100 * n_repeat_words
        > rules.max_repeat_words_percent * n_words,
        "repeated lines": line_coverage > rules.max_dup_line_coverage,
        **{
            f"repeated {n}-grams": ngram_coverage[n] > rules.max_ngram_coverage[n]
            for n in ngram_coverage
        },
        "symbols": n_symbols > rules.max_symbols_per_word * n_words,
    }
    failed = np.array(list(failures.values()))
    passed = ~failed.any(axis=0)
    return arrays.struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=failures["too few words"] | failures["repeated words"],
        kept=passed,
        failed_rule=pa.array(list(failures)).take(
            pa.array(failed.argmax(axis=0), mask=passed)
        ),
        dup_line_coverage=line_coverage,
        ngram_coverage=arrays.list_array(
            np.array(list(ngram_coverage.values())).T.ravel(),
            np.arange(len(offsets)) * len(ngram_coverage),
        ),
    )


def _find_repeated_ngrams(
    words: arrays.EncodedWords, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to ``max_n`` with a mask of words in n-grams repeated within their text.

    An n-gram can repeat only if both its (n-1)-grams do, so each pass extends the rolling hashes
    of the previous pass's repeats.
    """
    doc_indices = arrays.parent_indices(words.bounds)
    word_hashes = arrays.splitmix64(doc_indices << 32 | words.codes)
    starts = np.arange(len(doc_indices))
    hashes = word_hashes
    for n in range(1, max_n + 1):
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        is_covered = np.zeros(len(doc_indices), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        yield n, is_covered
        can_extend = (np.diff(starts) == 1) & (np.diff(doc_indices[starts]) == 0)
        starts = starts[:-1][can_extend]
        hashes = arrays.extend_hashes(hashes[:-1][can_extend], word_hashes[starts + n])


def _find_duplicate_lines(
    content: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The number of repeated lines in each text, and whether each word lies in one."""
    in_line = content != ord("\n")
    is_line_start = arrays.word_start_mask(in_line, offsets)
    lines = arrays.split_words(content, offsets, in_line, is_line_start)
    words_per_line = np.diff(
        np.searchsorted(
            np.flatnonzero(is_word_start), arrays.run_offsets(is_line_start)
        )
    )
    _, first_indices = np.unique(
        arrays.parent_indices(lines.bounds) << 32 | lines.codes, return_index=True
    )
    is_duplicate = words_per_line > 0
    is_duplicate[first_indices] = False
    return arrays.segment_sums(is_duplicate, lines.bounds), np.repeat(
        is_duplicate, words_per_line
    )
