"""Exact substring deduplication across documents (Lee et al., 2022).

Corpus suffixes are sorted only up to the minimum passage length, so the groups that remain tied
are exactly the duplicate windows. :mod:`trackmill.llm.windows` partitions the suffixes and
:mod:`trackmill.llm.radix` sorts each partition. Comparisons use raw bytes, never hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from trackmill.llm import arrays
from trackmill.llm.corpus import select_id_and_text
from trackmill.llm.radix import find_duplicate_windows
from trackmill.llm.windows import Router
from trackmill.operators.metrics import get_parallelism
from trackmill.workspace import materialize, short_lived_shuffles

MIN_PASSAGE_BYTES = 50
# Approximate input text size per task. Its windows take about four times as much memory.
BUCKET_BYTES = 16 << 20

_PACK_BATCH_BYTES = 8 << 20
_SEGMENTS_PER_BATCH = 1 << 14
# Each bucket is sorted in lanes that fit the CPU cache. Known duplicates use an extra, unsorted lane.
_LANES = 64
_KNOWN_DUPLICATE_LANE = _LANES
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("lane", "u1"),
    ]
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_REPEATED_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_PASSAGE_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per input row, with the original UTF-8 size in ``n_bytes`` and the remaining
    content in ``kept``. A byte is removed if it falls in a duplicate window of ``min_bytes`` bytes.
    ``removed`` lists the maximal spans of such bytes by ``start`` and exclusive ``end``. A span may
    end inside a multi-byte character, so ``kept`` is binary.

    Null or empty text counts as zero bytes. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    nb_bytes, nb_ids, nb_distinct_ids = texts.agg(
        coalesce(F.sum(octet_length("text")), lit(0)),
        count("doc_id"),
        count_distinct("doc_id"),
    ).first()
    has_duplicate_ids = nb_distinct_ids < nb_ids
    texts = texts.withColumn(
        "variant", xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    )
    sources = texts.filter(col("doc_id").isNotNull())
    sources = sources.distinct() if has_duplicate_ids else sources

    nb_buckets = max(get_parallelism(texts), -(-nb_bytes // bucket_bytes))
    router = Router(min_bytes, nb_buckets).balanced_for(sources, nb_bytes)
    spans = (
        sources.mapInArrow(
            partial(_pack_segments, router), "bucket int, fields binary, content binary"
        )
        .repartitionById(nb_buckets, col("bucket"))
        .mapInArrow(partial(_find_repeated_spans, min_bytes), _REPEATED_SPAN_SCHEMA)
    )
    with short_lived_shuffles(documents.sparkSession):
        spans_by_doc = materialize(spans, "repeated-spans").groupBy("doc_id", "variant")
        doc_spans = spans_by_doc.agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        merged_spans = arrow_udf(_merge_spans, _SPANS_SCHEMA)("spans")
        removed_spans = materialize(
            doc_spans.withColumn("spans", merged_spans), "removed-spans"
        )

    content = col("text").cast("binary")
    spans = coalesce("spans", array())
    return texts.join(removed_spans, ["doc_id", "variant"], "left").select(
        "doc_id",
        length(content).cast("long").alias("n_bytes"),
        spans.alias("removed"),
        arrow_udf(_remove_spans, "binary")(content, spans).alias("kept"),
    )


def _pack_segments(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments and compress them by destination bucket."""
    for batch in arrays.slice_batches(batches, _PACK_BATCH_BYTES):
        content, offsets = arrays.flatten_bytes(batch["text"])
        starts, lengths, routes = router.segments(batch["text"])
        buckets = routes // _LANES % router.nb_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(router.nb_buckets)), kind="stable"
        )
        for batch_start in range(0, len(order), _SEGMENTS_PER_BATCH):
            indices = order[batch_start : batch_start + _SEGMENTS_PER_BATCH]
            rows = np.searchsorted(offsets, starts[indices], "right") - 1
            doc_keys = (batch[name].to_numpy()[rows] for name in ("doc_id", "variant"))
            location = (
                starts[indices] - offsets[rows],
                lengths[indices],
                routes[indices] % _LANES,
            )
            segments = np.rec.fromarrays([*doc_keys, *location], dtype=_SEGMENT_DTYPE)
            segment_content = content[arrays.spread(starts[indices], lengths[indices])]
            yield from _deduplicate_locally(buckets[indices], segments, segment_content)


def _deduplicate_locally(
    buckets: np.ndarray, segments: np.ndarray, content: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments map-side and yield compressed batches.

    A segment that also occurs in this batch with a smaller id is marked as a known duplicate and
    shuffled to an arbitrary bucket without its content. This avoids the skew of sending every copy
    of a common passage to one bucket.
    """
    contents = arrays.binary_array(
        content, arrays.lengths_to_offsets(segments["length"])
    )
    codes = contents.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, segments["doc_id"].copy())
    is_earliest = segments["doc_id"] == min_doc_ids[codes]
    yield _compress_segments(
        buckets[is_earliest], segments[is_earliest], contents.filter(is_earliest)
    )
    if len(duplicates := segments[~is_earliest]):
        duplicates["lane"] = _KNOWN_DUPLICATE_LANE
        target_bucket = arrays.splitmix64(duplicates["doc_id"][:1]) >> 33
        yield _compress_segments(
            target_bucket.repeat(len(duplicates)), duplicates, pa.nulls(len(duplicates))
        )


def _compress_segments(
    buckets: np.ndarray, segments: np.ndarray, contents: pa.Array
) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor().compress
    # Transpose the records into byte planes, which compress much better.
    byte_planes = np.asarray(segments).view(np.uint8).reshape(len(segments), -1).T
    content, offsets = arrays.flatten_bytes(contents)
    bucket_offsets = arrays.run_offsets(arrays.run_start_mask(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "fields": [
                compress(byte_planes[:, start:stop].tobytes())
                for start, stop in pairwise(bucket_offsets)
            ],
            "content": [
                compress(content[start:stop])
                for start, stop in pairwise(offsets[bucket_offsets])
            ],
        }
    )


def _find_repeated_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each document's duplicate spans among the windows in one bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    record_buffer = bytearray()
    content_buffer = bytearray()
    for batch in batches:
        for fields, content in zip(batch["fields"], batch["content"], strict=True):
            byte_planes = np.frombuffer(decompress(fields.as_buffer()), np.uint8)
            record_buffer += byte_planes.reshape(
                _SEGMENT_DTYPE.itemsize, -1
            ).T.tobytes()
            content_buffer += decompress(content.as_buffer())
    segments = np.frombuffer(record_buffer, _SEGMENT_DTYPE)
    doc_ids, variants, starts, lengths, lanes = (
        segments[name] for name in _SEGMENT_DTYPE.names
    )
    lanes = lanes.copy()
    offsets = arrays.lengths_to_offsets(lengths * (lanes != _KNOWN_DUPLICATE_LANE))

    known_duplicates = np.flatnonzero(lanes == _KNOWN_DUPLICATE_LANE)
    duplicate_runs = [
        (known_duplicates, np.zeros_like(known_duplicates), lengths[known_duplicates])
    ]
    for lane in range(_LANES):
        rows = np.flatnonzero(lanes == lane)
        content = np.frombuffer(content_buffer, np.uint8)[
            arrays.spread(offsets[rows], lengths[rows])
        ]
        segment_indices, start, end = _find_duplicate_runs(
            content, lengths[rows], doc_ids[rows], min_bytes
        )
        duplicate_runs.append((rows[segment_indices], start, end))
    rows, run_starts, run_ends = map(np.concatenate, zip(*duplicate_runs, strict=True))

    order = np.argsort(rows)
    rows = rows[order]
    spans = {
        "start": starts[rows] + run_starts[order],
        "end": starts[rows] + run_ends[order],
    }
    yield pa.record_batch({"doc_id": doc_ids[rows], "variant": variants[rows], **spans})


def _find_duplicate_runs(
    content: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that also occur in a document with a smaller id.

    Returns each run's segment index and its start and end offsets within that segment.
    """
    offsets = arrays.lengths_to_offsets(lengths)
    byte_to_segment = arrays.parent_indices(offsets)
    positions, group_offsets = find_duplicate_windows(
        content, arrays.window_starts(offsets, min_bytes), min_bytes
    )
    ids = doc_ids[byte_to_segment[positions]]
    duplicates = np.sort(
        positions[
            ids
            > np.repeat(
                np.minimum.reduceat(ids, group_offsets[:-1]), np.diff(group_offsets)
            )
        ]
    )
    runs = arrays.run_offsets(
        arrays.run_start_mask(
            duplicates - np.arange(len(duplicates)), byte_to_segment[duplicates]
        )
    )
    first = duplicates[runs[:-1]]
    last = duplicates[runs[1:] - 1]
    segment_indices = byte_to_segment[first]
    return (
        segment_indices,
        first - offsets[segment_indices],
        last + min_bytes - offsets[segment_indices],
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    rows = pc.list_parent_indices(spans).to_numpy()
    # Texts are under 2**32 bytes, so packing the row index into the high bits keeps rows separate.
    starts, ends = (
        np.sort(rows << 32 | endpoints.to_numpy())
        for endpoints in spans.flatten().flatten()
    )
    runs = arrays.run_offsets(starts > np.append(-1, ends)[:-1])
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    merged_spans = arrays.struct_array(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF)
    return arrays.list_array(
        merged_spans, np.searchsorted(starts >> 32, np.arange(len(spans) + 1))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given byte spans from each text. Spans must be sorted and disjoint."""
    content, offsets = arrays.flatten_bytes(texts)
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        offsets[rows] + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    endpoints = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(endpoints) - 1) % 2 == 0, np.diff(endpoints))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    return arrays.binary_array(content[keep_mask], offsets - cumulative_removed)
