"""Pack documents into fixed-length sequences with shortest-pack-first histogram packing.

The packing plan is computed from the histogram of chunk lengths (Krell, Kosec, Perez and
Fitzgibbon, 2021), so its size depends only on the sequence length. Each chunk is then assigned a
slot by its rank among chunks of the same length.

Some length distributions cannot be packed efficiently: 2100-token documents leave half of every
sequence empty. The histogram reveals this before any chunk is assigned, and determines how much
smaller the chunks need to be.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from trackmill.llm import arrays
from trackmill.llm.corpus import select_id_and_text
from trackmill.llm.tokenizer import Encoder, Tokenizer
from trackmill.operators.running import RunningAggregate, with_running_aggregates
from trackmill.workspace import release_materialized, materialize

SEQUENCE_LENGTH = 4096
MAX_PADDING = 0.02
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) pairs shared by ``count`` sequences of ``used`` tokens each."""

    used: int
    lengths: tuple[tuple[int, int], ...]
    count: int

    def with_piece(self, length: int, count: int, repeats: int = 1) -> "Pattern":
        """Return a pattern for ``count`` sequences, with ``repeats`` more chunks of ``length``."""
        lengths = dict(self.lengths)
        lengths[length] = lengths.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(lengths.items()), count)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    payload: Column | str = "ids",
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from :func:`split_into_chunks`.

    Sequences are numbered from 0 and filled contiguously from offset 0. The padding fraction is at
    most ``max_padding``, up to rounding to a whole sequence. Documents that fit in a sequence are
    split only if that limit requires smaller chunks, in which case they are tokenized again.
    Chunks of equal length are assigned in order of id and start, so the result does not depend on
    the partitioning.

    ``payload`` is the value stored for each chunk's ``ids``. Pass a digest to avoid storing and
    shuffling the token ids themselves.

    Null or empty text yields one chunk containing only the end token. Rows with null or duplicate
    ids are packed normally. Long texts are not truncated, extra columns are ignored, and empty
    input returns no rows.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")

    def materialize_chunks(chunk_size: int) -> tuple[DataFrame, dict[int, int]]:
        chunk = struct("doc_id", "start", "length", payload, "doc_tokens")
        numbered = split_into_chunks(
            documents, tokenizer, max_length, chunk_size
        ).select(monotonically_increasing_id().alias("row"), chunk.alias("it"))
        materialized = materialize(numbered, "pieces")
        return materialized, dict(materialized.groupBy("it.length").count().collect())

    chunks, histogram = materialize_chunks(max_length)
    chunk_size = choose_chunk_size(histogram, max_length, max_padding)
    if chunk_size < max_length:
        release_materialized(chunks)
        chunks, histogram = materialize_chunks(chunk_size)
    return _assign_to_sequences(chunks, shortest_pack_first(histogram, max_length))


def split_into_chunks(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int, chunk_size: int
) -> DataFrame:
    """Tokenize each row into chunks of ``max_length``, splitting the remainder by ``chunk_size``.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its token ``ids`` as little-endian 32-bit integers.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in arrays.slice_batches(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            num_full, remainder = np.divmod(doc_tokens, max_length)
            num_chunks = num_full + (remainder + chunk_size - 1) // chunk_size
            doc_indices = np.repeat(np.arange(len(batch)), num_chunks)
            chunk_indices = arrays.spread(np.zeros_like(num_chunks), num_chunks)
            num_full_before = np.minimum(chunk_indices, num_full[doc_indices])
            start = (
                num_full_before * max_length
                + (chunk_indices - num_full_before) * chunk_size
            )
            chunk_offsets = np.append(doc_offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": arrays.binary_array(ids, chunk_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_and_split, schema)


def build_padded_sequences(
    packed_chunks: DataFrame, pad_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and chunk ``doc_ids`` and ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    empty_ids = lit(b"")
    token_ids = aggregate("pieces.ids", empty_ids, lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * max_length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Compute packing patterns for ``histogram[length]`` chunks of each length.

    Chunks are processed longest first, each going to the shortest pack that has room for it. Each
    step updates a pattern's sequences in bulk, so counts can be arbitrarily large.
    """
    if any(length is None or not 0 < length <= max_length for length in histogram):
        raise ValueError(f"a piece must have from 1 to {max_length} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.with_piece(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        # No existing sequence has room, so fill each new one with as many chunks as fit.
        capacity = max_length // length
        for count, repeats in (
            (remaining // capacity, capacity),
            (1, remaining % capacity),
        ):
            if count and repeats:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).with_piece(length, count, repeats)
                )
    return sorted(patterns, reverse=True)


def choose_chunk_size(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> int:
    """Halve the chunk size, starting at ``max_length``, until padding is within ``max_padding``."""
    num_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = math.ceil(num_tokens / (max_length * (1 - max_padding)))

    def count_sequences(chunk_size: int) -> int:
        split_histogram: Counter[int] = Counter()
        for length, count in histogram.items():
            num_full, remainder = divmod(length, max_length)
            split_histogram[max_length] += count * num_full
            split_histogram[chunk_size] += count * (remainder // chunk_size)
            split_histogram[remainder % chunk_size] += count
        del split_histogram[0]
        return sum(
            pattern.count
            for pattern in shortest_pack_first(split_histogram, max_length)
        )

    chunk_size = max_length
    while chunk_size > 1 and count_sequences(chunk_size) > max_sequences:
        chunk_size //= 2
    return chunk_size


def _assign_to_sequences(chunks: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Join each numbered chunk to its slot in ``patterns`` by rank among equal-length chunks."""
    metadata = chunks.select("row", "it.doc_id", "it.start", "it.length")
    slots = chunks.sparkSession.createDataFrame(_build_slot_table(patterns))
    preceding_count = RunningAggregate(F.sum, lit(1))
    ranked = with_running_aggregates(
        metadata, ["length"], ["doc_id", "start", "row"], before=preceding_count
    )
    rank = coalesce("before", lit(0))
    slot_rank = rank - col("first_rank")
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter((slot_rank >= 0) & (rank < col("end_rank")))
        .select(
            "row",
            (
                col("first_sequence") + call_function("div", slot_rank, col("repeats"))
            ).alias("id"),
            (col("first_offset") + slot_rank % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )
    packed = (
        col("it").withField("sequence_id", col("id")).withField("offset", col("offset"))
    )
    return chunks.join(assignments, "row").select(packed.alias("it")).select("it.*")


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table of the rank range assigned to each chunk length in each pattern.

    The table size is bounded: each length adds at most two patterns, and a pattern contains fewer
    than ``sqrt(2 * max_length)`` distinct lengths.
    """
    rows = []
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.lengths:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + pattern.count * repeats
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
