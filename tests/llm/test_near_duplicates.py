import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    lower_ascii,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows, session_settings
from trackmill.llm import bloom
from trackmill.llm.corpus import read_documents
from trackmill.llm.forest import LSHForest, find_forest_candidates
from trackmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from trackmill.llm.overlaps import find_spanning_edges
from trackmill.llm.queries import near_duplicate_groups
from trackmill.llm.shingles import sketch


def build_shingles(text, shingle_size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def similar_pairs(sets, threshold_pct):
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b


def expected_dedup_rows(rows, shingle_size, threshold_pct):
    sets = [build_shingles(text, shingle_size) for _, text in rows]
    sets_with_id = {i: sets[i] for i, row in enumerate(rows) if row[0] is not None}
    components = find_components(
        range(len(rows)), similar_pairs(sets_with_id, threshold_pct)
    )
    for i, (doc_id, _) in enumerate(rows):
        component_id = min(rows[member][0] for member in components[i])
        yield doc_id, len(sets[i]), component_id, doc_id == component_id


def test_edge_case_groups_match_brute_force(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [
        *make_edge_case_rows(),
        (20, "ONE\n"),
        (21, "one one"),
        (22, "one one one"),
        (23, "one one one one"),
        (24, replace_random_words(random_text("long", 30_000), 300, 1)),
        (25, random_text("second", 70).replace("a", "A")),
        # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
        (30, " ".join(words)),
        (31, " ".join(words[:19])),
        (32, " ".join(words[:0:-1])),
        (33, " ".join(words[:3:-1])),
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), 3, 0.85)
    assert_same_rows(collect_sorted_rows(result_df), expected_dedup_rows(rows, 3, 85))


def test_large_group_and_transitive_chain_match_brute_force(spark, like_a_cluster):
    base = random_text("base", 200)
    chain_words = random_text("chain", 1_200).split()
    texts = [
        *[base] * 200,
        *(replace_random_words(base, 1 + seed % 9, seed) for seed in range(400)),
        *(
            replace_random_words(replace_random_words(base, 12, seed // 2), 2, -seed)
            for seed in range(40)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 1_000, 15)),
        *(random_text(seed, 100) for seed in range(100)),
    ]
    rows = list(
        zip(random.Random(0).sample(range(10_000), len(texts)), texts, strict=True)
    )
    result_df = find_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(collect_sorted_rows(result_df), expected_dedup_rows(rows, 5, 80))


def test_identical_signatures_stay_connected_despite_dissimilar_neighbors(spark):
    signatures = np.zeros((26, 24, 8), "<u2")
    for node in range(1, 25):
        signatures[node, np.arange(24) != node - 1] = node
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    pairs_df = find_forest_candidates(
        frame(spark, rows, "node long, signature binary"), LSHForest(), 0.8
    )
    assert 25 in find_components(range(26), collect_sorted_rows(pairs_df))[0]


def test_finds_near_duplicates_among_documents_with_shared_boilerplate(spark):
    passage = random_text("passage", 50)
    near_duplicate_rows = [(i, f"{passage} {random_text(i, 4)}") for i in range(4)]
    dissimilar_rows = [(i, f"{passage} {random_text(i, 50)}") for i in range(4, 20_004)]
    result_df = find_near_duplicates(
        make_documents_df(spark, near_duplicate_rows + dissimilar_rows)
    )
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(1, 0), (2, 0), (3, 0)]


def test_splitting_large_group_keeps_pairs_at_threshold(spark):
    # Each pair shares 16 of 20 elements. The remaining four are the rarest in the larger set.
    members = [
        (
            0,
            2 * pair + side,
            [*range(-10, 0), *range(10 * pair, 10 * pair + num_pair_elements)],
        )
        for pair in range(100)
        for side, num_pair_elements in enumerate((6, 10))
    ]
    members = frame(spark, members, "group long, node long, elements array<long>")
    edges = collect_sorted_rows(find_spanning_edges(members, Fraction(4, 5)))
    assert sorted(map(sorted, edges)) == [[node, node + 1] for node in range(0, 200, 2)]


def test_large_group_elements_are_exploded_once(spark, stored_steps):
    sets = {
        node: [*range(-20, 0), *range(9 * node, 9 * node + node % 9)]
        for node in range(200)
    }
    members = [(0, node, elements) for node, elements in sets.items()]
    members = frame(spark, members, "group long, node long, elements array<long>")
    edges = collect_sorted_rows(find_spanning_edges(members, Fraction(4, 5)))
    expected_pairs = similar_pairs(
        {node: set(elements) for node, elements in sets.items()}, 80
    )
    assert find_components(sets, edges) == find_components(sets, expected_pairs)
    intermediate_dfs = (df for dfs in stored_steps.values() for df in dfs)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in intermediate_dfs
    ]
    assert sum(plan.count("Generate explode(own") for plan in plans) == 1


def test_elements_that_cannot_form_edges_are_pruned(spark, stored_tables):
    # All sets share 20 elements, and every third set shares one more. Only 0 and 300 overlap further.
    sets = {
        node: [*range(-20, 0), -100 - node % 3, *range(50 * node, 50 * node + 50)]
        for node in range(300)
    }
    sets[300] = sets[0][:-5]
    members = [(0, node, elements) for node, elements in sets.items()]
    members = frame(spark, members, "group long, node long, elements array<long>")
    edges = collect_sorted_rows(find_spanning_edges(members, Fraction(4, 5)))
    assert list(map(sorted, edges)) == [[0, 300]]
    assert max(df.count() for df in stored_tables if "element" in df.columns) < 100


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_many_ranges_and_saturated_bloom_filter_preserve_components(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rng = random.Random(0)
    sets = {
        node: {
            *range(-15, 0),
            *rng.sample(range(node // 3 * 20, node // 3 * 20 + 20), 14),
        }
        for node in range(300)
    }
    members = [(node // 150, node, list(elements)) for node, elements in sets.items()]
    members = frame(spark, members, "group long, node long, elements array<long>")
    edges = collect_sorted_rows(
        find_spanning_edges(members, Fraction(4, 5), block_weight=4_000)
    )
    assert find_components(sets, edges) == find_components(
        sets, similar_pairs(sets, 80)
    )


def test_blockwise_components_match_all_pairs_comparison(spark):
    base = random_text("base", 120)
    texts = [
        replace_random_words(base, seed % 8, seed // 3) + f" end{seed % 3}"
        for seed in range(300)
    ]
    sets = {
        node: set(map(hash, build_shingles(text, 3))) for node, text in enumerate(texts)
    }
    members = [(0, node, list(elements)) for node, elements in sets.items()]
    members = frame(spark, members, "group long, node long, elements array<long>")
    edges = collect_sorted_rows(
        find_spanning_edges(members, Fraction(85, 100), block_weight=50_000)
    )
    expected_pairs = set(similar_pairs(sets, 85))
    assert all(a == b or (min(a, b), max(a, b)) in expected_pairs for a, b in edges)
    assert find_components(sets, edges) == find_components(sets, expected_pairs)
    assert len(edges) < len(expected_pairs) / 5


def test_identical_signatures_form_chain_across_batches_and_tasks(
    spark, like_a_cluster
):
    forest = LSHForest()
    signatures_df = spark.range(200).toDF("node")
    signatures_df = signatures_df.withColumn(
        "signature", lit(bytes(2 * forest.nb_digits))
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        pairs = collect_sorted_rows(find_forest_candidates(signatures_df, forest, 0.8))
    assert pairs == [(node, node + 1) for node in range(199)]


@pytest.mark.parametrize("nb_documents", [4, 5, 200])
def test_shared_prefix_forms_single_chain_for_any_bucket_size(spark, nb_documents):
    signatures = [[1] * 7 + [node] for node in range(nb_documents)] + [[2] * 8]
    rows = [
        (node, np.array(signature, "<u2").tobytes())
        for node, signature in enumerate(signatures)
    ]
    signatures_df = frame(spark, rows, "node long, signature binary")
    pairs = collect_sorted_rows(
        find_forest_candidates(signatures_df, LSHForest(nb_trees=1), 0.8)
    )
    assert pairs == [(node, node + 1) for node in range(nb_documents - 1)]


def test_near_duplicates_at_threshold_are_assigned_to_large_group(spark):
    base = random_text("base", 100)
    group_rows = [(0, base), *((i, f"{base} end{i}") for i in range(1, 500))]
    # Each shares 96 of its 120 shingles with the base text, which is exactly the threshold.
    threshold_rows = [(i, f"{base} {random_text(i, 24)}") for i in range(500, 2_500)]
    result_df = find_near_duplicates(
        make_documents_df(spark, group_rows + threshold_rows)
    )
    assert result_df.filter("doc_id >= 500 AND component_id = 0").count() == len(
        threshold_rows
    )


def test_signature_agreement_estimates_jaccard_similarity(spark):
    texts = [
        replace_random_words(random_text("base", 400), num_edits, 1)
        for num_edits in (0, 5, 20, 60, 400)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    signature_rows = collect_sorted_rows(
        docs, "doc_id", sketch(col("text"), 3, 2_000)["signature"]
    )
    signatures = [np.frombuffer(signature, "<u2") for _, signature in signature_rows]
    sets = [build_shingles(text, 3) for text in texts]
    for signature, shingles in zip(signatures, sets, strict=True):
        similarity = len(shingles & sets[0]) / len(shingles | sets[0])
        assert (signature == signatures[0]).mean() == pytest.approx(
            similarity, abs=0.04
        )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    expected = [row for row in dict.fromkeys(rows) if row[0] != 10]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents_df(spark, expected)
    )


def test_sample_data_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    assert collect_sorted_rows(near_duplicate_groups(spark, data_dir)) == list(
        expected_dedup_rows(rows, 3, 85)
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents_df(spark, []))) == []
