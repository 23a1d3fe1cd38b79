import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import col, count, rank

from tests.awkward import make_edge_case_tables
from tests.support import (
    artist,
    make_artists_df,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    track,
    make_tracks_df,
    make_valid_tracks_df,
)
from trackmill.catalogue import links, queries, silver, tracks
from trackmill.catalogue.artists import artist_dimension, deduplicate_artists


def test_validation_splits_rows_and_reports_all_rejection_reasons(spark):
    raw_df = make_tracks_df(
        spark,
        [
            track(
                "",
                name="",
                popularity=0,
                release_date="n/a 0",
                tempo="fast",
                id_artists=None,
            ),
            track("edge", popularity="100.9", duration_ms=3_000_000_000),
            track("high", popularity=101),
            track("short", duration_ms="0.9", release_date="199"),
            track(
                None, name=None, popularity=None, duration_ms=None, release_date=None
            ),
        ],
    )
    assert collect_sorted_rows(
        tracks.valid_tracks(raw_df), "id", "popularity", "tempo", "decade"
    ) == [
        ("", 0, None, None),
        ("edge", 100, 120.0, 1990),
    ]
    assert collect_sorted_rows(tracks.rejected_tracks(raw_df), "id", "reasons") == [
        ("high", "bad_popularity"),
        ("short", "bad_duration,bad_release_date"),
        (None, "null_id,null_name,bad_popularity,bad_duration,bad_release_date"),
    ]
    counts = dict(tracks.validation_counts(raw_df).collect())
    assert [counts[f"rows_{status}"] for status in ("read", "kept", "dropped")] == [
        5,
        2,
        3,
    ]


def test_deduplication_takes_all_values_from_one_row(spark):
    rows = [
        track("t", popularity=9, name="A"),
        track("t", popularity=10, name="B", duration_ms=1000, tempo=1),
        track("t", popularity=10, name="B", duration_ms=999, tempo=None),
    ]
    deduplicated_df = tracks.deduplicate_tracks(
        make_valid_tracks_df(spark, rows), nb_rows=count("*")
    )
    assert collect_sorted_rows(
        deduplicated_df, "name", "duration_ms", "tempo", "nb_rows"
    ) == [("B", 999, None, 3)]


@pytest.mark.parametrize("columns", [["popularity"], ["decade"], ["name", "energy"]])
def test_deduplication_selects_same_rows_with_column_subset(spark, columns):
    valid_df = make_valid_tracks_df(spark, make_edge_case_tables()["tracks"])
    expected = collect_sorted_rows(tracks.deduplicate_tracks(valid_df), "id", *columns)
    assert collect_sorted_rows(tracks.deduplicate_tracks(valid_df, columns)) == expected


def test_credits_combine_all_rows_with_same_track_id(spark):
    rows = [track("t", ["", "b", "a", "b"]), track("t", "a")]
    rows += [track("u", []), track("v", id_artists=None)]
    assert collect_sorted_rows(
        links.track_credits(make_valid_tracks_df(spark, rows))
    ) == [("t", "a", 1), ("t", "b", 2)]


def test_artist_join_keeps_unmatched_ids_and_fans_out_duplicates(spark):
    rows = [track("two", "ab"), track("again", "aa")]
    rows += [track("none", []), track("lost", id_artists=None)]
    artists_df = make_artists_df(
        spark, [artist("a"), artist("a", name="Old"), artist(None)]
    )
    result = silver.attach_artists(make_valid_tracks_df(spark, rows), artists_df)
    assert collect_sorted_rows(result, "id", "artist_id", "artist_name") == [
        *[("again", "a", "Act a")] * 2,
        *[("again", "a", "Old")] * 2,
        ("none", "", None),
        ("two", "a", "Act a"),
        ("two", "a", "Old"),
        ("two", "b", None),
    ]


def test_artist_dimension_parses_numeric_strings_leniently(spark):
    schema = (
        "id string, name string, followers string, popularity string, genres string"
    )
    artists_df = frame(
        spark, [("a", "A", " 12 ", "85.7", "[]"), ("b", "B", "many", "", "[]")], schema
    )
    dimension_df = artist_dimension(artists_df)
    assert collect_sorted_rows(
        dimension_df, "artist_followers", "artist_popularity"
    ) == [(12.0, 85), (None, None)]


def test_artist_deduplication_compares_string_metrics_numerically(spark):
    schema = (
        "id string, name string, followers string, popularity string, genres string"
    )
    artists_df = frame(
        spark, [("a", "Old", "9", "1", "[]"), ("a", "New", "10", "2", "[]")], schema
    )
    assert collect_sorted_rows(deduplicate_artists(artists_df)) == [
        ("a", "New", 10.0, 2, "[]")
    ]


def test_histogram_rank_matches_window_rank(spark):
    valid_df = make_valid_tracks_df(spark, make_edge_case_tables()["tracks"])
    window_rank = rank().over(
        Window.partitionBy("decade").orderBy(col("popularity").desc())
    )
    assert collect_sorted_rows(
        silver.with_decade_rank(valid_df)
    ) == collect_sorted_rows(valid_df.withColumn("rank", window_rank))


def test_weighted_credit_ranks_match_joined_row_ranks(spark, like_a_cluster):
    tables = make_edge_case_tables()
    raw_df = make_tracks_df(spark, tables["tracks"])
    artists_df = make_artists_df(spark, tables["artists"])
    expected_df = silver.with_decade_rank(silver.silver_rows(raw_df, artists_df))
    assert collect_sorted_rows(
        silver.ranked_silver(raw_df, artists_df)
    ) == collect_sorted_rows(expected_df)


def test_rank_overflow_raises_instead_of_wrapping(spark):
    df = frame(spark, [(1990, 50)] * 200 + [(1990, 1)], "decade int, popularity int")
    with pytest.raises(PySparkException, match="use the rank type bigint"):
        silver.with_decade_rank(df, rank_type="tinyint").collect()


def test_ranking_does_not_shuffle_or_sort_track_rows(spark, like_a_cluster, data_root):
    plan = get_executed_plan(
        silver.with_decade_rank(queries.valid_tracks(spark, f"{data_root}/sf0.001"))
    )
    probe_side_plan = plan.split("BroadcastQueryStage")[0]
    assert "FileScan" in probe_side_plan
    assert "Exchange" not in probe_side_plan
    assert "Sort" not in probe_side_plan
