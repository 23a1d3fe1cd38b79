"""Partition all byte windows of a corpus so that identical windows go to the same task.

Each window is routed by its anchor, or minimizer: the smallest hash among its shorter substrings
(Roberts et al., 2004). Adjacent windows usually share an anchor and are shuffled as one text
segment, so the shuffle holds a few copies of the corpus instead of one per byte of window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackmill.llm import arrays

_CACHED_BYTES = 1 << 17
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Router:
    """Routes windows of ``length`` bytes to ``nb_buckets`` buckets based only on their content.

    Windows whose anchor is in the sorted ``hot_anchors`` array are routed by their full hash.
    """

    length: int
    nb_buckets: int
    hot_anchors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def balanced_for(self, texts: DataFrame, nb_bytes: int) -> "Router":
        """Return a copy of this router with hot anchors estimated from a sample, to reduce skew.

        An anchor is hot if it would fill over half a bucket, so there are at most two per bucket.
        Hot anchors only change bucket assignment; identical windows are always co-located.
        """

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                _, lengths, anchors = self.segments(batch["text"])
                nb_windows = lengths - self.length + 1
                yield pa.record_batch(
                    {"anchor": anchors.view(np.int64), "windows": nb_windows}
                )

        hot_anchor_counts = (
            texts.select("text")
            .sample(_SAMPLE_FRACTION, seed=0)
            .mapInArrow(count_windows, "anchor long, windows long")
            .groupBy("anchor")
            .agg(F.sum("windows").alias("windows"))
            .filter(
                col("windows") > _SAMPLE_FRACTION * nb_bytes / (2 * self.nb_buckets)
            )
        )
        anchors = hot_anchor_counts.toArrow()["anchor"].to_numpy().view(np.uint64)
        return replace(self, hot_anchors=np.sort(anchors))

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's byte offset in the flattened ``texts``, length and routing key."""
        content, offsets = arrays.flatten_bytes(texts)
        chunk_segments = []
        # Process in chunks to limit memory use on large texts. Chunks overlap by length - 1 bytes.
        for chunk_start in range(0, len(content) + 1, _CACHED_BYTES):
            chunk = content[chunk_start : chunk_start + _CACHED_BYTES + self.length - 1]
            chunk_offsets = np.unique(np.clip(offsets - chunk_start, 0, len(chunk)))
            starts, nb_windows, keys = self._runs(chunk, chunk_offsets)
            chunk_segments.append(
                (chunk_start + starts, nb_windows + self.length - 1, keys)
            )
        starts, lengths, keys = map(np.concatenate, zip(*chunk_segments, strict=True))
        return starts, lengths, arrays.splitmix64(keys)

    def _runs(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, window count and key of each run of windows that share a key."""
        keys = self._keys(content.astype(np.uint64))
        last_starts = np.maximum(offsets[1:] - self.length, offsets[:-1] - 1)
        is_run_start = arrays.run_start_mask(keys)
        for boundaries in (offsets, last_starts + 1):
            is_run_start[boundaries[boundaries < len(keys)]] = True
        run_offsets = arrays.run_offsets(is_run_start)
        starts = run_offsets[:-1]
        within_text = (
            starts <= last_starts[np.searchsorted(offsets, starts, "right") - 1]
        )
        return (
            starts[within_text],
            np.diff(run_offsets)[within_text],
            keys[starts[within_text]],
        )

    def _keys(self, content: np.ndarray) -> np.ndarray:
        if len(content) < self.length:
            return content[:0]
        # Shorter anchors produce longer segments but more hot anchors.
        anchor_length = -(-self.length // 4)
        keys = arrays.splitmix64(arrays.window_hashes(content, anchor_length))
        span = 1
        target_span = self.length - anchor_length + 1
        while span < target_span:
            step = min(span, target_span - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span += step
        if len(self.hot_anchors):
            run_offsets = arrays.run_offsets(arrays.run_start_mask(keys))
            anchors = arrays.splitmix64(keys[run_offsets[:-1]])
            candidates = self.hot_anchors.take(
                np.searchsorted(self.hot_anchors, anchors), mode="clip"
            )
            is_hot = np.repeat(candidates == anchors, np.diff(run_offsets))
            keys[is_hot] = arrays.window_hashes(content, self.length)[is_hot]
        return keys
