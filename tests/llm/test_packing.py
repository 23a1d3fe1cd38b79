import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows
from trackmill.llm.corpus import read_documents
from trackmill.llm.packing import (
    choose_chunk_size,
    pack_documents,
    build_padded_sequences,
    shortest_pack_first,
)
from trackmill.llm.queries import PACKING_TOKENIZER, packed_pieces
from trackmill.llm.tokenizer import Tokenizer, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER), 2)


def expected_pieces(rows, tokenizer, max_length):
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def checked_fill_ratio(packed_df, max_length):
    """Assert that sequences have no gaps or overflow, and return the fraction of capacity used."""
    sequence_lengths = []
    chunks = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    for sequence_id, sequence_chunks in groupby(chunks, lambda chunk: chunk[0]):
        assert sequence_id == len(sequence_lengths)
        sequence_lengths.append(0)
        for _, offset, length in sequence_chunks:
            assert offset == sequence_lengths[-1]
            sequence_lengths[-1] += length
    assert max(sequence_lengths) <= max_length
    return sum(sequence_lengths) / (len(sequence_lengths) * max_length)


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_patterns_match_sequential_greedy_packing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not sequence_lengths or sequence_lengths[0] + length > 24:
            sequence_lengths.insert(0, 0)
        sequence_lengths[0] += length
        sequence_lengths.sort()
    patterns = shortest_pack_first(histogram, 24)
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sequence_lengths
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.lengths}
        )
    assert packed_counts == histogram


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**9 + length for length in range(1, 513)} | {3: 10**12}
    assert len(shortest_pack_first(histogram, 512)) <= 2 * 512


def test_rejects_chunk_longer_than_max_length():
    with pytest.raises(ValueError, match="from 1 to 8"):
        shortest_pack_first({9: 1}, 8)


def test_edge_case_tokens_are_packed_exactly_once(spark, tokenizer, like_a_cluster):
    rows = make_edge_case_rows() + [(100 + i, "the same length") for i in range(300)]
    packed_df = pack_documents(make_documents_df(spark, rows), tokenizer, 64)
    chunks = collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids"
    )
    assert_same_rows(chunks, expected_pieces(rows, tokenizer, 64))
    assert checked_fill_ratio(packed_df, 64) > 0.99


@pytest.mark.parametrize(
    ("histogram", "grain"),
    [
        ({}, 4096),
        ({2100: 1}, 4096),
        ({4096: 7, 2100: 10**9, 1990: 10**9}, 4096),
        ({2100: 10**9}, 2048),
        ({1536: 10**9}, 1024),
    ],
)
def test_chooses_largest_chunk_size_within_padding_limit(histogram, grain):
    assert choose_chunk_size(histogram, 4096, 0.02) == grain


def test_documents_just_over_half_max_length_need_little_padding(spark, tokenizer):
    rows = [(i, "cat dog " * (17 if i % 10 else 49)) for i in range(300)]
    packed_df = pack_documents(make_documents_df(spark, rows), tokenizer, 64)
    assert checked_fill_ratio(packed_df, 64) > 0.98

    expected_ids = {
        doc_id: ids for doc_id, *_, ids in expected_pieces(rows, tokenizer, 4096)
    }
    reassembled_ids = dict.fromkeys(expected_ids, b"")
    for doc_id, start, length, ids in collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "ids"
    ):
        assert (4 * start, 4 * length) == (len(reassembled_ids[doc_id]), len(ids))
        reassembled_ids[doc_id] += ids
    assert reassembled_ids == expected_ids


def test_sequences_are_independent_of_input_order_and_partitioning(spark, tokenizer):
    rows = [(i, random_text(i, 1 + i % 9)) for i in range(60)]
    packed_df = pack_documents(make_documents_df(spark, rows), tokenizer, 32)
    reordered_df = pack_documents(
        make_documents_df(spark, rows[::-1], 1), tokenizer, 32
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 70_000, 32).collect()
    }
    for chunk in reordered_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert chunk.doc_id in sequence.doc_ids
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [70_000] * (
            32 - num_tokens
        )


def test_packs_sample_data_with_little_padding(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    packed_df = packed_pieces(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(
            packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        ),
        [
            (*chunk, zlib.crc32(ids))
            for *chunk, ids in expected_pieces(rows, tokenizer, 4096)
        ],
    )
    assert checked_fill_ratio(packed_df, 4096) > 0.99


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert (
        collect_sorted_rows(pack_documents(make_documents_df(spark, []), tokenizer))
        == []
    )
