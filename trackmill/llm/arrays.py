"""Utilities for processing batches of text as flat NumPy arrays.

A ragged array is a pair of ``values`` and ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Tasks process their input in slices of a few megabytes, so
memory use depends on the longest text rather than the partition size. Unused memory is released
afterwards, because worker processes are reused across tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words per text: a ragged array of ``codes`` indexing ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``start:start + length``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of a ragged array."""
    totals = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(
    hashes: np.ndarray, suffix_hashes: np.ndarray, suffix_length: int = 1
) -> np.ndarray:
    """Extend rolling hashes by ``suffix_length`` values that hash to ``suffix_hashes``."""
    modulus = 1 << (8 * hashes.itemsize)
    return (
        hashes * hashes.dtype.type(pow(0xD1342543DE82EF95, suffix_length, modulus))
        + suffix_hashes
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling hash of every window of ``width`` values by recursive doubling."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    if width % 2:
        return extend_hashes(window_hashes(hashes, width - 1)[:-1], hashes[width - 1 :])
    half = width // 2
    half_hashes = window_hashes(hashes, half)
    return extend_hashes(half_hashes[:-half], half_hashes[half:], half)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` values that fits within one segment."""
    return spread(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``texts`` as a zero-copy ragged array."""
    texts = as_bytes(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying its values."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    content, offsets = flatten_bytes(strings)
    byte_positions = spread(np.zeros(len(strings), np.int64), np.diff(offsets))
    return splitmix64(
        segment_sums(splitmix64(byte_positions << 8 | content), offsets, np.uint64)
    )


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (0x20 and 0x09 to 0x0D)."""
    return (content == 0x20) | (content - np.uint8(0x09) < 5)


def lower_ascii(content: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return content | (content - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def word_start_mask(in_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of ``in_word`` bytes within their text."""
    is_run_start = run_start_mask(in_word)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    return is_run_start & in_word


def split_words(
    content: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    is_word_start: np.ndarray,
) -> EncodedWords:
    """Split the ``in_word`` bytes at each ``is_word_start`` and dictionary-encode the words."""
    encoded = binary_array(
        content[in_word], run_offsets(is_word_start[in_word])
    ).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace and lowercase ASCII letters."""
    content, offsets = flatten_bytes(texts)
    in_word = ~is_space(content)
    return split_words(
        lower_ascii(content), offsets, in_word, word_start_mask(in_word, offsets)
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text, or one oversized row."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using :func:`slices`."""
    for batch in batches:
        for row_slice in slices(batch[column], max_bytes):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def make_text_udf(
    process_slice: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``process_slice`` to slices of whole texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [texts[row_slice] for row_slice in slices(texts, max_bytes)] or [texts]
        result = pa.concat_arrays([process_slice(chunk) for chunk in chunks])
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, result_type)
