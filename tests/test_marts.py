import re

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    artist,
    make_artists_df,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    track,
    make_tracks_df,
    make_valid_tracks_df,
)
from trackmill.catalogue.silver import attach_artists
from trackmill.marts import definitions, direct, distinct, queries


def make_silver_df(spark, tracks, artists):
    return attach_artists(
        make_valid_tracks_df(spark, tracks), make_artists_df(spark, artists)
    )


def test_audio_by_decade_starts_in_1920_and_counts_tracks_once_per_artist(spark):
    tracks = [
        track("early", release_date=1919),
        track("undated", release_date="n/a 0"),
        track(
            "duet",
            "ab",
            release_date=1920,
            popularity=10,
            duration_ms=1005,
            energy=None,
        ),
        track("solo", release_date=1929, popularity=11, duration_ms=1005, energy=None),
    ]
    mart_df = definitions.audio_by_decade(make_silver_df(spark, tracks, [artist("a")]))
    assert collect_sorted_rows(mart_df) == [(1920, 10.33, 0.5, None, 1.01, 120.0, 3)]


def test_top_tracks_cutoff_is_independent_of_input_order(spark):
    tracks = [track(f"t{n:04}", popularity=71) for n in range(1010)] + [
        track("a", popularity=70)
    ]
    for rows in (tracks, tracks[::-1]):
        mart_df = definitions.top_tracks(make_silver_df(spark, rows, []))
        assert collect_sorted_rows(mart_df, "id") == [
            (f"t{n:04}",) for n in range(1000)
        ]


def test_genre_popularity_requires_fifty_rows_and_rounds_half_up(spark):
    artists = [
        artist("a", ["twice", "twice", ""]),
        artist("b", ["short"]),
        artist("c", ["half"]),
    ]
    tracks = [track("x", "a")] * 25 + [track("y", "b")] * 49
    tracks += [track("z", "c", popularity=1)] * 199 + [track("z", "c", popularity=2)]
    mart_df = definitions.genre_popularity(make_silver_df(spark, tracks, artists))
    expected = [("half", 1.01, 200), ("twice", 50.0, 50)]
    assert (
        collect_sorted_rows(mart_df, "genre", "avg_popularity", "nb_tracks") == expected
    )


def test_top_artists_requires_five_rows_and_merges_artists_with_identical_attributes(
    spark,
):
    shared_attrs = {"name": "Twin", "followers": None}
    artists = [
        artist("a", **shared_attrs),
        artist("b", **shared_attrs),
        artist("c"),
        artist("d", name=None),
    ]
    tracks = [track("x", "ab")] * 3 + [track("y", "c")] * 4 + [track("z", "d")] * 5
    mart_df = definitions.top_artists(make_silver_df(spark, tracks, artists))
    assert collect_sorted_rows(mart_df, "artist_name", "nb_tracks") == [("Twin", 6)]


def test_marts_push_down_filters_and_prune_silver_columns(spark, tmp_path):
    make_silver_df(spark, [track("t", popularity=90)], [artist("a")]).write.parquet(
        f"{tmp_path}/silver"
    )
    silver_df = spark.read.parquet(f"{tmp_path}/silver")

    top_tracks_plan = get_executed_plan(definitions.top_tracks(silver_df))
    assert "TakeOrderedAndProject" in top_tracks_plan
    assert "GreaterThan(popularity,70)" in top_tracks_plan
    assert "Exchange" not in top_tracks_plan

    decades_plan = get_executed_plan(definitions.audio_by_decade(silver_df))
    assert "GreaterThanOrEqual(decade,1920)" in decades_plan
    assert "name" not in re.search(r"FileScan parquet \[(.*?)\]", decades_plan).group(1)
    assert decades_plan.count("Exchange") == 1


@pytest.mark.parametrize("mart", definitions.MARTS.values(), ids=definitions.MARTS)
def test_direct_mart_matches_mart_built_from_silver(spark, mart):
    tracks, artists = (
        make_edge_case_tables()[table] for table in ("tracks", "artists")
    )
    build_direct = getattr(direct, mart.build.__name__)
    actual = build_direct(
        make_tracks_df(spark, tracks), make_artists_df(spark, artists)
    )
    expected = mart.build(make_silver_df(spark, tracks, artists))
    assert actual.dtypes == expected.dtypes
    assert_same_rows(
        collect_sorted_rows(actual), collect_sorted_rows(expected), actual.columns
    )


@pytest.mark.parametrize("nb_ahead", [0, 999, 1000])
def test_direct_top_tracks_ranks_all_rows_of_duplicate_id_at_cutoff(spark, nb_ahead):
    tracks = [track(f"t{n:04}", "z", popularity=90) for n in range(nb_ahead)]
    tracks += [track("many", "z", popularity=80)] * 2500 + [
        track("many", "a", popularity=80)
    ]
    artists = [artist("a"), artist("z")]
    mart_df = direct.top_tracks(
        make_tracks_df(spark, tracks).coalesce(1), make_artists_df(spark, artists)
    )
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        definitions.top_tracks(make_silver_df(spark, tracks, artists))
    )


@pytest.mark.parametrize(
    "mart", [queries.mart_audio_by_decade, queries.mart_top_tracks]
)
def test_avoids_sort_merge_join_when_artists_exceed_broadcast_threshold(
    spark, data_root, mart
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500KB"}):
        assert "SortMergeJoin" not in get_executed_plan(
            mart(spark, f"{data_root}/sf0.1")
        )


def test_distinct_marts_deduplicate_tracks_and_group_artists_by_id(spark):
    valid_df = make_valid_tracks_df(
        spark, [track(f"t{n}", "ab", popularity=67 + n) for n in range(5)] * 2
    )
    artists_df = make_artists_df(
        spark, [artist("a", name="Twin"), artist("b", name="Twin")] * 2
    )
    assert collect_sorted_rows(
        distinct.audio_by_decade(valid_df), "avg_popularity", "nb_tracks"
    ) == [(69.0, 5)]
    assert collect_sorted_rows(
        distinct.top_tracks(valid_df, artists_df), "id", "artist_names"
    ) == [("t4", "Twin")]
    top_artists_df = distinct.top_artists(valid_df, artists_df)
    assert collect_sorted_rows(top_artists_df, "artist_id", "nb_tracks") == [
        ("a", 5),
        ("b", 5),
    ]
