import hashlib
import random
import re
from collections import defaultdict
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows
from trackmill.llm.corpus import read_documents
from trackmill.llm.queries import repeated_passages
from trackmill.llm.radix import find_duplicate_windows
from trackmill.llm.repeats import remove_repeated_passages
from trackmill.llm.windows import Router


def expected_repeat_rows(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def get_windows(doc_id, content):
        starts = range(0 if doc_id is None else len(content) - length + 1)
        return [content[start : start + length] for start in starts]

    min_doc_ids = {}
    for doc_id, content in encoded:
        for window in get_windows(doc_id, content):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, content in encoded:
        keep_mask = bytearray([1]) * len(content)
        for start, window in enumerate(get_windows(doc_id, content)):
            if min_doc_ids[window] < doc_id:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(content), spans, bytes(compress(content, keep_mask))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 20)
)
def test_duplicate_window_groups_match_reference(content, length):
    content += content[:60]
    starts_by_window = defaultdict(list)
    for start in range(len(content) - length + 1):
        starts_by_window[content[start : start + length]].append(start)
    starts = np.arange(max(len(content) - length + 1, 0))
    duplicate_starts, bounds = find_duplicate_windows(
        np.frombuffer(content, np.uint8), starts, length
    )
    groups = [sorted(duplicate_starts[start:stop]) for start, stop in pairwise(bounds)]
    assert groups == [
        starts_by_window[window]
        for window in sorted(starts_by_window)
        if len(starts_by_window[window]) > 1
    ]


def test_deduplication_matches_reference_on_edge_cases(spark, like_a_cluster):
    passage = random_text("passage", 30).replace("é", "e").replace("ß", "s")
    rows = [
        *make_edge_case_rows(),
        (20, passage),
        (21, f"<{passage[:49]}> <{passage[60:110]}>"),
        (22, passage[:30]),
        (23, passage[30:60]),
        (24, passage[100:150] + passage[:50]),
        (25, "z" * 50 + "b" + "z" * 49),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), bucket_bytes=30_000
    )
    assert_same_rows(collect_sorted_rows(result), expected_repeat_rows(rows, 50))


@pytest.mark.parametrize("length", [1, 12])
def test_custom_window_lengths_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(60))) for _ in range(50)]
    rows = list(zip(rng.sample(range(1000), 50), texts, strict=True))
    result = remove_repeated_passages(make_documents_df(spark, rows), length)
    assert_same_rows(collect_sorted_rows(result), expected_repeat_rows(rows, length))


def test_balancing_reduces_bucket_skew_from_common_phrase(spark):
    phrase = "all rights are reserved by the owners"
    rows = [
        (doc_id, f"{random_text(doc_id, 3)}{phrase}{random_text(doc_id % 700, 3)}")
        for doc_id in range(3_000)
    ]
    documents_df = make_documents_df(spark, rows)
    texts = pa.array([text for _, text in rows])

    def get_max_bucket_fraction(router):
        _, lengths, routes = router.segments(texts)
        bucket_sizes = np.bincount((routes % 64).astype(int), lengths - 49)
        return bucket_sizes.max() / bucket_sizes.sum()

    unbalanced_router = Router(50, 64)
    assert get_max_bucket_fraction(unbalanced_router) > 0.1
    assert (
        get_max_bucket_fraction(
            unbalanced_router.balanced_for(documents_df, texts.nbytes)
        )
        < 0.04
    )
    result = remove_repeated_passages(documents_df, bucket_bytes=texts.nbytes // 16)
    assert_same_rows(collect_sorted_rows(result), expected_repeat_rows(rows, 50))


def test_deduplication_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    assert collect_sorted_rows(repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected_repeat_rows(rows, 50)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_full_windows_is_unchanged(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == list(expected_repeat_rows(rows, 50))
