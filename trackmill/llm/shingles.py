"""Compute word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from trackmill.llm import arrays

DIGIT_DTYPE = np.dtype("<u2")


def shingle_set(text: Column, width: int) -> Column:
    """Return the 64-bit hashes of the distinct ``width``-word shingles in ``text``.

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than ``width``
    words yields a single shingle of all its words, and a text with no words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, width)
        return arrays.list_array(shingles.view(np.int64), offsets)

    return arrays.make_text_udf(shingle_batch, "array<long>")(text)


def sketch(text: Column, width: int, nb_permutations: int) -> Column:
    """Return the size, 128-bit fingerprint and MinHash signature of :func:`shingle_set`.

    Each signature value is the low 16 bits of the set's minimum hash under one permutation.
    """
    multipliers = arrays.splitmix64(np.arange(nb_permutations)).astype(np.uint32) | 1

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, width)
        fingerprint_halves = [
            arrays.segment_sums(hashes, offsets, np.uint64)
            for hashes in (shingles, arrays.splitmix64(shingles))
        ]
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        shingles_u32 = shingles.astype(np.uint32)
        signatures = np.zeros((len(texts), nb_permutations), DIGIT_DTYPE)
        min_hashes = [
            np.minimum.reduceat(shingles_u32 * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[has_shingles] = np.transpose(min_hashes)
        rows = np.arange(len(offsets))
        return arrays.struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=arrays.binary_array(
                np.column_stack(fingerprint_halves).ravel(), 2 * rows
            ),
            signature=arrays.binary_array(signatures.ravel(), nb_permutations * rows),
        )

    schema = "n_shingles long, fingerprint binary, signature binary"
    return arrays.make_text_udf(sketch_batch, schema, max_bytes=1 << 19)(text)


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_lowercase_words(texts)
    nb_words = np.diff(words.bounds)
    padding = np.where(nb_words > 0, np.maximum(width - nb_words, 0), 0)
    hashes = arrays.string_hashes(words.vocabulary)[words.codes]
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    starts = arrays.window_starts(arrays.lengths_to_offsets(nb_words + padding), width)
    shingles = arrays.splitmix64(arrays.window_hashes(hashes, width)[starts])
    offsets = arrays.lengths_to_offsets(np.maximum(nb_words + padding - width + 1, 0))
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    distinct_mask = arrays.run_start_mask(shingles, arrays.parent_indices(offsets))
    return shingles[distinct_mask], arrays.lengths_to_offsets(
        arrays.segment_sums(distinct_mask, offsets)
    )
