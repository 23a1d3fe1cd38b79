import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    session_settings,
)
from trackmill.functions.ordering import descending
from trackmill.operators import quantiles
from trackmill.operators.asof import as_of_join
from trackmill.operators.dedupe import first_per_key, latest_per_key
from trackmill.operators.least_squares import fit_per_group
from trackmill.operators.means import AdditiveTotals, group_means
from trackmill.operators.metrics import write_with_metrics
from trackmill.operators.ranking import (
    join_top_entries,
    with_row_index,
    top_per_large_group,
)
from trackmill.operators.running import (
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)
from trackmill.operators.sets import pairs_within_groups, set_fingerprint
from trackmill.operators.skew import HotKeys, many_to_many_join, salted_join

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows share one key and some keys are null."""
    keys = ["hot", "hot", "hot", "warm", None]
    rows = [
        (keys[n % 6] if n % 6 < 5 else f"k{n}", n, n % 7 or None) for n in range(600)
    ]
    return frame(spark, rows, "key string, n int, value int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    rows = [("hot", 1), ("hot", 2), ("k5", 3), (None, 4), ("unused", 5)]
    dimension = frame(spark, rows, "key string, label int")
    salted = salted_join(facts, dimension, ["key"], how, spread_by="n")
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(dimension, "key", how)
    )


def assert_balanced_partitions(joined, key):
    key_partitions = joined.select("key", spark_partition_id()).collect()
    row_counts = np.bincount(
        [partition for row_key, partition in key_partitions if row_key == key]
    )
    assert np.count_nonzero(row_counts) == 3
    assert row_counts.max() < 0.6 * row_counts.sum()


def test_salted_join_distributes_hot_key_across_all_partitions(facts):
    joined = salted_join(facts, facts.groupBy("key").count(), ["key"], spread_by="n")
    assert_balanced_partitions(joined, "hot")


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates = spark.range(3000, numPartitions=30).selectExpr(
        "string(id DIV 2000) AS key", "7 AS n"
    )
    joined = salted_join(
        duplicates, duplicates.groupBy("key").count(), ["key"], spread_by="n"
    )
    assert_balanced_partitions(joined, "0")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_distributes_hot_dimension_keys(spark, facts, how):
    key_expr = "CASE WHEN id = 0 THEN 'k11' ELSE array('k5', 'unused', 'warm', NULL)[id % 4] END"
    dimension = spark.range(120, numPartitions=30).selectExpr(
        f"{key_expr} AS key", "id AS label"
    )
    joined = many_to_many_join(facts, dimension, ["key"], how, spread_by="n")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(dimension, "key", how)
    )
    assert_balanced_partitions(joined, "k5")


def test_hot_keys_from_another_table_do_not_change_join_result(spark, facts):
    hot_keys = HotKeys(frame(spark, [("k5",)] * 50, "other string"), "other")
    dimension = facts.groupBy("key").count()
    joined = salted_join(facts, dimension, ["key"], "left", spread_by="n", hot=hot_keys)
    assert len(hot_keys.hashes) == 1
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(dimension, "key", "left")
    )


def test_broadcastable_dimension_is_not_salted(spark, facts):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        joined = salted_join(
            facts, facts.groupBy("key").count(), ["key"], spread_by="n"
        )
        assert "_slice" not in get_executed_plan(joined)


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(facts):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, facts, ["key"], "full", spread_by="n")


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"spark.sql.shuffle.partitions": "17"},
        {"spark.sql.autoBroadcastJoinThreshold": "10MB"},
    ],
    ids=["few ranges", "many ranges", "small table"],
)
def test_running_aggregates_match_window_functions(spark, facts, settings):
    with session_settings(spark, settings):
        actual = with_running_aggregates(
            facts,
            ["key"],
            ["n"],
            before=RunningAggregate(F.sum, "value"),
            highest=RunningAggregate(F.max, "value"),
            following=RunningAggregate(F.min, "n", WindowFrame.AFTER),
            total=RunningAggregate(F.sum, "value", WindowFrame.GROUP),
        )
    ordered_window = Window.partitionBy("key").orderBy("n")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = facts.select(
        "*",
        F.sum("value").over(preceding_window).alias("before"),
        F.max("value").over(preceding_window).alias("highest"),
        lead("n").over(ordered_window).alias("following"),
        F.sum("value").over(Window.partitionBy("key")).alias("total"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_first_per_key_keeps_whole_rows_and_sorts_nulls_last(spark):
    rows = [
        ("k", None, "a", 1),
        ("k", 5, None, 2),
        ("k", 5, "z", 3),
        ("k", -(2**31), "a", 4),
    ]
    rows = frame(
        spark,
        [*rows, (None, None, None, 5)],
        "key string, score int, tie string, n int",
    )
    result = first_per_key(
        rows, ["key"], [descending("score"), "tie"], copies=F.count("*")
    )
    assert collect_sorted_rows(result) == [
        ("k", 5, "z", 3, 4),
        (None, None, None, 5, 1),
    ]


def test_latest_per_key_treats_null_version_as_oldest(spark):
    rows = [
        ("k", "z", None, None),
        ("k", None, 1, 2),
        ("k", "y", 1, 1),
        ("j", "x", None, None),
    ]
    rows = frame(spark, rows, "key string, value string, major int, minor int")
    latest = latest_per_key(rows, ["key"], ["major", "minor"])
    assert collect_sorted_rows(latest) == [("j", "x", None, None), ("k", None, 1, 2)]


def test_top_per_large_group(facts):
    top_rows = top_per_large_group(facts, ["key"], [descending("value"), "n"], 3)
    assert collect_sorted_rows(top_rows.filter("key = 'hot'"), "position", "n") == [
        (1, 6),
        (2, 13),
        (3, 20),
    ]


def test_row_index_is_consecutive_across_partitions(facts):
    indexed = with_row_index(facts, [descending("value"), "n"])
    order = sorted(range(600), key=lambda n: (-(n % 7), n))
    assert collect_sorted_rows(indexed, "row_index", "n", "total") == [
        (*row, 600) for row in enumerate(order)
    ]


def test_join_top_entries_limits_matches_to_requested_depth(spark, facts):
    rows = [("a", "hot", 2), ("b", "k5", 3), ("c", "unused", 1)]
    requests = frame(spark, rows, "reader string, key string, depth int")
    order = [descending("n")]
    by_key = join_top_entries(requests, facts, ["key"], order, spread_by="reader")
    assert collect_sorted_rows(by_key, "reader", "n") == [
        ("a", 595),
        ("a", 596),
        ("b", 5),
    ]
    overall = join_top_entries(
        requests, facts.select("n"), [], order, spread_by="reader"
    )
    assert collect_sorted_rows(overall.filter("reader != 'b'"), "n") == [
        (598,),
        (599,),
        (599,),
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    population = [0.0, -0.0, -3.5, 1e12, *(rng.gauss(0, 50) for _ in range(60))]
    groups = {
        size: sorted(rng.choices(population, k=size)) for size in (1, 2, 3, 4, 5, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts = quantiles.histogram(frame(spark, rows, "size int, value double"), ["size"])
    actual = (
        quantiles.with_cumulative_stats(counts, ["size"])
        .groupBy("size")
        .agg(
            quantiles.nearest_rank_quantile(0.75), quantiles.interpolated_quantile(0.25)
        )
    )
    expected = [
        (size, values[math.ceil(0.75 * size) - 1], float(np.quantile(values, 0.25)))
        for size, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_totals_keep_precision_after_retracting_large_values(spark):
    schema = "key string, x double"
    retained = [
        ("a", 0.1),
        ("a", 0.25),
        ("a", None),
        ("b", None),
        ("d", -4e15),
        ("d", 3.0),
        ("e", 0.0),
    ]
    retained = frame(spark, retained, schema)
    retracted = frame(
        spark, [("a", 1.7e308), ("a", 1e20), ("a", 999_999.999), ("c", 1.0)], schema
    )
    totals = AdditiveTotals(["x"])
    combined = totals.summed(
        ["key"], totals.of(retained.union(retracted), ["key"], lit(1))
    )
    net_totals = totals.summed(
        ["key"], combined, totals.negated(totals.of(retracted, ["key"], lit(1)))
    )
    expected = group_means(retained, ["key"], ["x"])
    assert_same_rows(
        collect_sorted_rows(totals.means(net_totals, ["key"])),
        collect_sorted_rows(expected),
    )


def test_means_from_totals_round_like_recomputed_means(spark):
    rows = [("one", 0.1234496), *[("many", 0.12345)] * 49, ("many", 0.1234496)]
    rows += [("half", 1.0), *[("half", 0.0)] * 31]
    totals = AdditiveTotals(["x"])
    summed = totals.summed(
        ["key"], totals.of(frame(spark, rows, "key string, x double"), ["key"], lit(1))
    )
    rounded = collect_sorted_rows(
        totals.means(summed, ["key"]), "key", F.round("avg_x", 4)
    )
    assert rounded == [("half", 0.0313), ("many", 0.1234), ("one", 0.1234)]


def test_as_of_join_ignores_future_versions(spark):
    version_rows = [
        ("a", None, "first"),
        ("a", timestamp_at(2), None),
        ("a", timestamp_at(5), "third"),
        ("b", timestamp_at(3), "only"),
    ]
    versions = frame(
        spark, version_rows, "key string, since timestamp_ntz, label string"
    )
    event_times = [
        ("a", 1),
        ("a", 2),
        ("a", 4.999),
        ("a", 5),
        ("a", 5),
        ("b", 2),
        ("b", 90),
        ("c", 1),
    ]
    event_rows = [
        (n, key, timestamp_at(hour)) for n, (key, hour) in enumerate(event_times)
    ]
    events = frame(spark, event_rows, "n int, key string, time timestamp_ntz")
    joined = as_of_join(events, versions, "key", "time", "since", spread_by="n")
    labels = [label for _, label in collect_sorted_rows(joined, "n", "label")]
    assert labels == ["first", None, None, "third", "third", None, "only", None]


def test_pairs_within_groups_and_set_fingerprints(spark):
    groups = {"x": "abc", "y": "cba", "z": "ab", "w": "a"}
    rows = [(g, m) for g, names in groups.items() for m in names]
    members = frame(spark, rows, "g string, m string")
    pairs = [
        (g, a, b) for g, names in groups.items() for a in names for b in names if a != b
    ]
    assert collect_sorted_rows(pairs_within_groups(members, "g", "m")) == sorted(pairs)
    fingerprints = dict(members.groupBy("g").agg(set_fingerprint("m")).collect())
    assert (
        fingerprints["x"] == fingerprints["y"] != fingerprints["z"] != fingerprints["w"]
    )


@pytest.mark.parametrize("broadcast_below", ["-1", "10MB"])
def test_large_group_pairs_are_distributed_across_partitions(spark, broadcast_below):
    members = spark.range(2_002, numPartitions=1).selectExpr(
        "id DIV 2000 AS g", "id AS m"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_below,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
    }
    with session_settings(spark, settings):
        partition_ids = pairs_within_groups(members, "g", "m").select(
            spark_partition_id().alias("task")
        )
        row_counts = [
            count for _, count in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(row_counts) == 2_000 * 1_999 + 2
    assert max(row_counts) < sum(row_counts) / 4


def test_hot_keys_scale_with_partitions_and_salt_buckets_with_row_count(spark):
    keys = spark.range(70_000).selectExpr("least(id DIV 20, 3000) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert sorted(HotKeys(keys, "key").hashes.values()) == [32] * 3_000 + [200]


def test_least_squares_matches_numpy_and_flags_rank_deficient_fits(spark):
    points = np.random.default_rng(1).normal([1e6, 0, 5], [1, 1e-3, 2], size=(50, 3))
    groups = {
        "full": points.tolist(),
        "too few": points[:2].tolist() * 5,
        "collinear": [(x, 3 * x + 0.1, y) for _, x, y in points.tolist()],
        "constant input": [(0.1, x, y) for _, x, y in points.tolist()],
        "constant target": [(w, x, 0.3) for w, x, _ in points.tolist()],
    }
    rows = [(name, *point) for name, members in groups.items() for point in members]
    rows = frame(spark, rows, "name string, w double, x double, y double")
    fits = {
        row[0]: row[2:]
        for row in fit_per_group(rows, ["name"], ["w", "x"], "y").collect()
    }

    centred = points - points.mean(axis=0)
    slopes, residuals, *_ = np.linalg.lstsq(centred[:, :2], centred[:, 2])
    intercept = points[:, 2].mean() - slopes @ points[:, :2].mean(axis=0)
    r2 = 1 - residuals[0] / (centred[:, 2] ** 2).sum()
    assert fits.pop("full") == pytest.approx((intercept, *slopes, r2))
    assert fits.pop("constant target") == (pytest.approx(0.3), 0.0, 0.0, None)
    assert set(fits.values()) == {(None,) * 4}


def test_metrics_are_reported_when_optimizer_prunes_branch(spark):
    def write(df):
        counts = spark.range(100).groupBy("id").count()
        df.join(counts, "id").limit(0).write.format("noop").mode("append").save()

    assert write_with_metrics(spark.range(5), write, rows_seen=F.count("*")) == (
        None,
        {"rows_seen": 5},
    )
