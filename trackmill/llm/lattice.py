"""Compute text likelihood under a unigram subword model, marginalised over all segmentations.

A text is modelled as its lower-cased words, each prefixed with a space, followed by an end-of-text
piece. The model draws pieces independently from an existing vocabulary (Kudo, 2018). Every byte is
also a piece (byte fallback), so no text has zero probability. Pieces never cross word boundaries,
so a text's lattice is the concatenation of its word lattices, and repeated words are scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm import arrays

END_PIECE = b""
_SPACE_MARKER = "▁"
_LATTICE_BYTES = 1 << 17
# Shift parameter of the Zipf-Mandelbrot law used to convert ranks to probabilities.
_RANK_SHIFT = 2.7


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model of UTF-8 pieces and their natural-log weights. Piece 0 is :data:`END_PIECE`."""

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray

    @classmethod
    def from_weights(
        cls, weights: dict[bytes, float], end_weight: float = 1e-3
    ) -> "SubwordModel":
        """Normalise ``weights`` to sum to ``1 - end_weight``; missing bytes get the minimum."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        probs = np.fromiter(weights.values(), float)
        probs *= (1 - end_weight) / probs.sum()
        return cls((END_PIECE, *weights), np.log(np.append(end_weight, probs)))

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "SubwordModel":
        """Load a SentencePiece model, keeping the pieces that can occur in lower-cased words.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces by
        frequency, so their probabilities are estimated with Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=str(path))
        scores = {}
        for piece_id in range(sp.get_piece_size()):
            piece = sp.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
            is_special = (
                sp.is_control(piece_id)
                or sp.is_unknown(piece_id)
                or sp.is_byte(piece_id)
            )
            stripped = piece.removeprefix(b" ")
            if not is_special and stripped == b"".join(stripped.lower().split()):
                scores[piece] = sp.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank + _RANK_SHIFT)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls.from_weights(
            {piece: np.exp(score) for piece, score in scores.items()}
        )

    def log10_probability(self, text: Column) -> Column:
        """Return the marginal log10 probability of ``text``.

        Null and empty texts are scored as :data:`END_PIECE` alone.
        """
        trie = _Trie(self.pieces)

        def score_texts(texts: pa.Array) -> pa.Array:
            words = arrays.split_lowercase_words(texts)
            word_log_probs = np.zeros(len(words.vocabulary))
            for rows in arrays.slices(words.vocabulary, _LATTICE_BYTES):
                lattice = _Lattice(words.vocabulary[rows], trie, self.log_weights)
                word_log_probs[rows] = lattice.log_probabilities()
            log_probs = arrays.segment_sums(
                word_log_probs[words.codes], words.bounds, np.float64
            )
            return pa.array((log_probs + self.log_weights[0]) / np.log(10))

        return arrays.make_text_udf(score_texts, "double", max_bytes=8 << 20)(text)

    def reweighted(self, word_counts: DataFrame, n_texts: int) -> "SubwordModel":
        """Return a copy with weights updated by one expectation-maximisation (EM) step.

        ``word_counts`` holds the ``count`` of each ``word`` across ``n_texts`` texts. The current
        weights act as a prior totalling one pseudo-count per piece, so pieces absent from the
        corpus keep a non-zero probability.
        """
        trie = _Trie(self.pieces)

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(self.pieces))
            for batch in arrays.slice_batches(batches, _LATTICE_BYTES, "word"):
                lattice = _Lattice(batch["word"], trie, self.log_weights)
                piece_counts += lattice.expected_uses(
                    batch["count"].to_numpy(), len(piece_counts)
                )
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

        expected_counts = word_counts.mapInArrow(run_e_step, "piece long, uses double")
        piece_counts = np.exp(self.log_weights) * len(self.pieces)
        piece_counts[0] += n_texts
        for piece_id, total in (
            expected_counts.groupBy("piece").agg(F.sum("uses")).collect()
        ):
            piece_counts[piece_id] += total
        return replace(self, log_weights=np.log(piece_counts / piece_counts.sum()))


class _Trie:
    """Byte-level prefix tree of pieces. Node 0 is the root; edge ``i`` leads to node ``i + 1``."""

    def __init__(self, pieces: tuple[bytes, ...]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def find_all(
        self, content: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match in ``content``."""
        matches = []
        starts = np.arange(len(content))
        nodes = np.zeros(len(content), np.int64)
        while len(starts):
            ends = starts + len(matches) + 1
            nodes = self._edges.get_indexer(nodes << 8 | content[ends - 1]) + 1
            piece_ids = self._piece_at[nodes]
            is_piece = piece_ids > 0
            matches.append((starts[is_piece], ends[is_piece], piece_ids[is_piece]))
            is_active = (nodes > 0) & (ends < len(content))
            starts = starts[is_active]
            nodes = nodes[is_active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class _Lattice:
    """Segmentation lattice for a batch of words, stored as arcs between nodes.

    The lattice splits into independent blocks at every position that no arc crosses. The forward
    and backward passes are vectorised across all blocks and advance one byte per step.
    """

    def __init__(self, words: pa.Array, trie: _Trie, log_weights: np.ndarray) -> None:
        word_bytes, bounds = arrays.flatten_bytes(words)
        content = np.insert(word_bytes, bounds[:-1], ord(" "))
        starts, ends, piece_ids = trie.find_all(content)

        max_ends = np.zeros(len(content), np.int64)
        np.maximum.at(max_ends, starts, ends)
        is_block_end = np.maximum.accumulate(max_ends) == np.arange(1, len(content) + 1)
        block_bounds = np.append(0, np.flatnonzero(is_block_end) + 1)
        block_ids = arrays.parent_indices(block_bounds)[starts]
        depths = ends - block_bounds[block_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )

        # Adjacent blocks each get a node at their shared boundary, so block k's node ids shift by k.
        self._stretches = block_ids[order]
        self._sources = starts[order] + self._stretches
        self._targets = ends[order] + self._stretches
        self._pieces = piece_ids[order]
        self._weights = log_weights[self._pieces]
        self._steps = arrays.lengths_to_offsets(np.bincount(depths))
        self._firsts = block_bounds[:-1] + np.arange(len(block_bounds) - 1)
        self._lasts = self._firsts + np.diff(block_bounds)
        self._word_bounds = np.searchsorted(
            block_bounds, bounds + np.arange(len(bounds))
        )

    def log_probabilities(self) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over its segmentations."""
        return arrays.segment_sums(
            self._forward()[self._lasts], self._word_bounds, np.float64
        )

    def expected_uses(self, word_counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        forward = self._forward()
        steps = (slice(start, stop) for stop, start in pairwise(self._steps[::-1]))
        backward = self._propagate(self._lasts, self._targets, self._sources, steps)
        arc_log_probs = forward[self._sources] + self._weights + backward[self._targets]
        posteriors = np.exp(arc_log_probs - forward[self._lasts][self._stretches])
        occurrences = word_counts[arrays.parent_indices(self._word_bounds)][
            self._stretches
        ]
        return np.bincount(self._pieces, posteriors * occurrences, n_pieces)

    def _forward(self) -> np.ndarray:
        steps = (slice(start, stop) for start, stop in pairwise(self._steps))
        return self._propagate(self._firsts, self._sources, self._targets, steps)

    def _propagate(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterator[slice],
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from its block's origin."""
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[origins] = 0.0
        for arcs in steps:
            np.logaddexp.at(
                log_sums, targets[arcs], log_sums[sources[arcs]] + self._weights[arcs]
            )
        return log_sums
