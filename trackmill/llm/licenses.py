"""License detection with prioritized signature rules, using only built-in column functions.

Text is normalized to space-separated words, with ASCII letters lowercased. A rule is evaluated only
if its keyword occurs in the text. Overlapping matches are resolved by containment, then priority.
"""

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from trackmill.llm.corpus import select_id_and_text
from trackmill.llm.expressions import find_all, let, cumulative_scan
from trackmill.llm.license_rules import RULES, Evidence, Rule

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_INDEX = """map<string, array<struct<
    pattern: string, priority: int, label: string, confidence: double, is_base: boolean>>>"""


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per input row, with the licenses detected in its text.

    ``detections`` holds the matches left after overlap resolution, each with 0-based word offsets
    ``start`` and ``end`` (exclusive). ``base_matches`` holds every base phrase match, regardless of
    overlaps. ``labels`` lists the licenses from both, and ``score`` is the highest detection
    confidence, or 0 if there are no detections. Rule order breaks ties on evidence.

    Null or empty text has no words and no labels. Rows are scanned independently, regardless of id.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    normalized = regexp_replace(concat(lit(" "), lowered, lit(" ")), _SEPARATORS, " ")
    all_labels = concat("base_matches.label", "detections.label")
    return (
        select_id_and_text(documents)
        .select("doc_id", normalized.alias("spaced"))
        .select(
            "doc_id",
            (_count_spaces(col("spaced")) - 1).cast("long").alias("n_words"),
            _find_matches(col("spaced"), rules).alias("matches"),
        )
        .select(
            "doc_id",
            "n_words",
            F.filter("matches", lambda match: match["is_base"]).alias("base_matches"),
            _resolve_overlaps(col("matches")).alias("detections"),
        )
        .withColumn("labels", sort_array(array_distinct(all_labels)))
        .withColumn("score", coalesce(array_max("detections.confidence"), lit(0.0)))
    )


def _find_matches(normalized: Column, rules: Sequence[Rule]) -> Column:
    """Match the rules whose keyword occurs, sorting by start, descending length, then priority."""
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(sorted(rules, key=lambda rule: rule.evidence)):
        entry = {
            "pattern": f" (?:{rule.pattern})(?= )",
            "priority": priority,
            "label": rule.label,
            "confidence": rule.evidence.confidence,
            "is_base": rule.evidence is Evidence.BASE,
        }
        rules_by_keyword[rule.keyword].append(entry)
    rule_index = from_json(lit(json.dumps(rules_by_keyword)), _RULE_INDEX)
    keywords = array_intersect(split(normalized, " "), map_keys(rule_index))

    def apply_rule(rule: Column) -> Column:
        return transform(
            find_all(normalized, rule["pattern"], _count_spaces),
            lambda span: struct(
                array(span["start"], -span["end"], rule["priority"]).alias("order"),
                struct(
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                    *(
                        rule[key].alias(key)
                        for key in ("label", "confidence", "priority", "is_base")
                    ),
                ).alias("match"),
            ),
        )

    candidate_rules = flatten(transform(keywords, lambda keyword: rule_index[keyword]))
    return sort_array(flatten(transform(candidate_rules, apply_rule)))["match"]


def _resolve_overlaps(matches: Column) -> Column:
    """Drop nested matches, then keep the labelled ones that overlap no higher-priority match."""

    def drop_nested(running_max_end: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: (i == 0) | (match["end"] > get(running_max_end, i - 1)),
        )

    def filter_by_priority(outermost: Column) -> Column:
        def is_outranked(match: Column, i: Column) -> Column:
            # Starts and ends are strictly increasing here, so a match of n words overlaps fewer
            # than n matches on each side.
            width = match["end"] - match["start"]
            return exists(
                F.slice(outermost, greatest(i + 1 - width, lit(1)), 2 * width),
                lambda other: (other["priority"] < match["priority"])
                & (other["start"] < match["end"])
                & (match["start"] < other["end"]),
            )

        return F.filter(
            outermost,
            lambda match, i: match["label"].isNotNull() & ~is_outranked(match, i),
        )

    return let(
        let(cumulative_scan(matches["end"], greatest), drop_nested), filter_by_priority
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))
