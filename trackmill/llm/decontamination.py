"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are split into sliding windows by :mod:`trackmill.llm.templates` and joined on
the window hash. Windows that match at the same offset align a span of the document with the item.
An alignment is valid if its placeholders map consistently: each value in the item maps to a single
value in the document, and distinct names remain distinct.

A window whose template is mostly placeholders, or repeats an earlier template in the same item, is
not sufficient for a match. It can extend an alignment that contains an *anchor*, meaning any other
window. Without an anchor, the item's entire template must match and must contain a literal word.

Documents with identical matching windows at the same relative offsets share a fingerprint (the
``evidence`` column) and are aligned only once. A passage shared by N documents and M items, such
as an instruction, therefore costs O(N + M) rather than O(N * M).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    exists,
    flatten,
    sequence,
    size,
    when,
    xxhash64,
)

from trackmill.llm import arrays, templates
from trackmill.llm.bloom import BloomFilter
from trackmill.llm.corpus import (
    identity,
    select_id_and_text,
    row_key,
    text_or_empty,
    exclude_documents,
)
from trackmill.operators.skew import salted_join
from trackmill.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_WINDOW_SCHEMA = "start long, hash long, values array<long>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item matches if at least ``min_tokens`` of its tokens match or its coverage reaches
    ``min_coverage``. Tokens are compared in windows of size ``window``. Shorter items must match in
    full, and items with fewer than ``min_item_tokens`` tokens are ignored as too generic. At most
    ``max_conflict_share`` of an alignment's placeholders may conflict with the others.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.7
    max_conflict_share: float = 0.2


@dataclass(frozen=True)
class Matches:
    """Documents (``holders``) and matched ``items``, linked by the ``evidence`` fingerprint."""

    holders: DataFrame
    items: DataFrame

    def per_document(self, results: DataFrame) -> DataFrame:
        """Join results keyed by ``evidence`` to every matching ``doc_id`` and ``row_key``."""
        lookup = materialize(results, "findings")
        return salted_join(
            self.holders, lookup, ["evidence"], spread_by="row_key"
        ).drop("evidence")


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    ``n_matched`` is the number of matched item tokens, ``coverage`` is the fraction matched, and
    ``n_changed`` counts matched tokens whose value differs. ``row_key`` distinguishes documents
    with a null or duplicate id; rows with the same id and text are reported once. Null and empty
    texts never match. Long texts are not truncated and extra columns are ignored. The result is
    empty if either input is empty.
    """
    matches = match_windows(documents, benchmark, rules)
    return matches.per_document(matches.items)


def match_windows(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> Matches:
    """Compute the matches for :func:`find_benchmark_items` without joining documents to items."""
    rules = rules or MatchRules()
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    item_windows, metrics = materialize_with_metrics(
        items.withColumn("item_key", xxhash64("text")).mapInArrow(
            partial(_item_windows, rules),
            f"item_id {id_type}, item_key long, {_WINDOW_SCHEMA}, "
            "kinds array<byte>, size long, is_anchor boolean",
        ),
        "benchmark-windows",
        nb_windows=count("*"),
        widths=collect_set(size("values")),
    )
    bloom_filter = BloomFilter.of(item_windows, "hash", metrics["nb_windows"])
    probe = partial(_candidate_windows, bloom_filter, metrics["widths"])
    keyed_docs = select_id_and_text(documents).withColumn("row_key", row_key())
    candidates = materialize(
        keyed_docs.mapInArrow(probe, f"doc_id long, row_key long, {_WINDOW_SCHEMA}"),
        "windows",
    )
    hits = materialize(_with_match_fingerprint(candidates, item_windows), "hits")
    release_materialized(candidates)
    fingerprints = (
        hits.filter(col("start") == 0)
        .select("doc_id", "row_key", "evidence")
        .distinct()
    )
    distinct_hits = materialize(hits.drop("doc_id", "row_key").distinct(), "evidence")
    return Matches(fingerprints, _verify_matches(distinct_hits, item_windows, rules))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Return one row per row of ``documents``, flagged ``contaminated`` if any item matches.

    ``n_items`` counts the matched items, ``n_reparameterised`` counts those with changed values,
    and ``coverage`` is the maximum across all matched items.
    """
    matches = match_windows(documents, benchmark, rules)
    fingerprint_stats = matches.items.groupBy("evidence").agg(
        count("*").alias("n_items"),
        count_if(col("n_changed") > 0).alias("n_reparameterised"),
        F.max("coverage").alias("coverage"),
    )
    metric_cols = fingerprint_stats.columns[1:]
    document_stats = matches.per_document(fingerprint_stats).select(
        identity(col("row_key")).alias("identity"), *metric_cols
    )
    return (
        documents.select(identity(row_key()).alias("identity"))
        .join(materialize(document_stats, "contaminated"), "identity", "left")
        .fillna(0, metric_cols)
        .select(
            "identity.doc_id", (col("n_items") > 0).alias("contaminated"), *metric_cols
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Return the rows of ``documents`` that contain no ``benchmark`` item."""
    matches = match_windows(documents, benchmark, rules)
    contaminated_fingerprints = matches.items.select("evidence").distinct()
    return exclude_documents(documents, matches.per_document(contaminated_fingerprints))


def _with_match_fingerprint(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Keep the windows that occur in an item and add their per-document hash as ``evidence``.

    ``start`` becomes relative to the first matching window, so the fingerprint does not depend on
    the passage's position in the document.
    """
    item_hashes = item_windows.select("hash").distinct()
    by_document = Window.partitionBy("doc_id", "row_key")
    return (
        salted_join(windows, item_hashes, ["hash"], spread_by="row_key")
        .distinct()
        .withColumn("start", col("start") - F.min("start").over(by_document))
        .withColumn(
            "evidence", bit_xor(xxhash64("start", "hash", "values")).over(by_document)
        )
    )


def _verify_matches(
    hits: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Align each fingerprint's windows with the items and keep matches that satisfy ``rules``."""
    originals = item_windows.withColumnsRenamed(
        {"start": "item_start", "values": "originals"}
    )
    group_keys = ["evidence", "item_id", "item_key", "size"]
    positions = sequence("item_start", col("item_start") + size("values") - 1).alias(
        "places"
    )
    n_matched = size("matched")
    n_changed = size("changed")
    tokens = arrays_zip(positions, "kinds", "originals", "values")
    anchored = col("anchored")
    extended = col("extended")
    has_word = exists("extended", lambda token: token["kinds"] == templates.WORD)
    is_anchored_or_full = (size(anchored) > 0) | (
        (size(extended) >= col("size")) & has_word
    )
    can_extend = is_anchored_or_full & _is_consistent(
        extended, rules.max_conflict_share
    )
    return (
        salted_join(hits, originals, ["hash"], spread_by="evidence")
        .groupBy(*group_keys, col("start") - col("item_start"))
        .agg(
            _collect_distinct_elements(when(col("is_anchor"), tokens)).alias(
                "anchored"
            ),
            _collect_distinct_elements(tokens).alias("extended"),
        )
        .withColumn("tokens", when(can_extend, extended).otherwise(anchored))
        .filter(size("tokens") > 0)
        .filter(_is_consistent(col("tokens"), rules.max_conflict_share))
        .groupBy(*group_keys)
        .agg(
            _collect_distinct_elements(col("tokens.places")).alias("matched"),
            _collect_distinct_elements(
                F.filter("tokens", _has_changed)["places"]
            ).alias("changed"),
        )
        .withColumn("coverage", n_matched / col("size"))
        .filter(
            (n_matched >= rules.min_tokens) | (col("coverage") >= rules.min_coverage)
        )
        .select(
            *group_keys[:2],
            n_matched.alias("n_matched"),
            n_changed.alias("n_changed"),
            "coverage",
        )
    )


def _item_windows(
    rules: MatchRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's distinct windows; ``size`` counts the tokens covered by its anchors."""
    for batch in arrays.slice_batches(batches):
        tokens = templates.tokenize(batch["text"])
        item_indices = arrays.parent_indices(tokens.bounds)
        item_widths = np.minimum(np.diff(tokens.bounds), rules.window)
        widths = np.unique(
            item_widths[item_widths >= min(rules.min_item_tokens, rules.window)]
        )
        is_covered = np.zeros(len(item_indices), bool)
        for width, starts, hashes, is_informative in templates.windows(
            tokens, widths.tolist()
        ):
            template_keys = hashes ^ arrays.splitmix64(item_indices[starts])
            _, first_indices = np.unique(template_keys, return_index=True)
            value_hashes = arrays.window_hashes(tokens.values, width)[starts]
            _, indices = np.unique(template_keys + value_hashes, return_index=True)
            indices = indices[item_widths[item_indices[starts[indices]]] == width]
            starts, hashes = starts[indices], hashes[indices]
            is_anchor = is_informative[indices] & np.isin(indices, first_indices)
            is_covered[starts[is_anchor, None] + np.arange(width)] = True
            columns = _window_columns(batch, tokens, width, starts, hashes)
            columns["kinds"] = _extract_windows(tokens.kinds, starts, width)
            columns["size"] = arrays.segment_sums(is_covered, tokens.bounds)[
                item_indices[starts]
            ]
            columns["is_anchor"] = is_anchor
            yield pa.record_batch(columns)


def _candidate_windows(
    bloom_filter: BloomFilter, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield only the document windows that pass the Bloom filter, to reduce shuffle volume."""
    for batch in arrays.slice_batches(batches):
        tokens = templates.tokenize(batch["text"])
        for width, starts, hashes, _ in templates.windows(tokens, widths):
            is_candidate = bloom_filter.passes(hashes)
            yield pa.record_batch(
                _window_columns(
                    batch, tokens, width, starts[is_candidate], hashes[is_candidate]
                )
            )


def _window_columns(
    batch: pa.RecordBatch,
    tokens: templates.Tokens,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    row_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    return {
        **{
            name: batch[name].take(row_indices)
            for name in batch.column_names
            if name != "text"
        },
        "start": starts - tokens.bounds[row_indices],
        "hash": hashes.view(np.int64),
        "values": _extract_windows(tokens.values.view(np.int64), starts, width),
    }


def _extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    windows = values[starts[:, None] + np.arange(width)]
    return arrays.list_array(windows.ravel(), np.arange(len(starts) + 1) * width)


def _is_consistent(tokens: Column, max_conflict_share: float) -> Column:
    def count_conflicts(placeholders: Column, field: str) -> Column:
        pairs = array_distinct(
            arrays_zip(placeholders["originals"], placeholders["values"])
        )
        return size(pairs) - size(array_distinct(placeholders[field]))

    checked_kinds = (templates.NUMBER, templates.NAME, templates.UNIT)
    placeholders = F.filter(tokens, lambda token: token["kinds"].isin(*checked_kinds))
    names = F.filter(tokens, lambda token: token["kinds"] == templates.NAME)
    n_conflicts = count_conflicts(placeholders, "originals") + count_conflicts(
        names, "values"
    )
    return n_conflicts <= max_conflict_share * size(placeholders)


def _has_changed(token: Column) -> Column:
    return token["values"] != token["originals"]


def _collect_distinct_elements(elements: Column) -> Column:
    """Aggregate arrays into their distinct elements; each group covers just one benchmark item."""
    return array_distinct(flatten(collect_set(elements)))
