from pathlib import Path

import pytest

from tests.support import (
    artist,
    make_artists_df,
    timestamp_at,
    make_deliveries_df,
    delivery,
    count_shuffled_rows,
    collect_sorted_rows,
    track,
    make_tracks_df,
    update,
    make_updates_df,
)
from trackmill.incremental.changes import decade_popularity_by_day
from trackmill.incremental.genre_mart import CurrentGenreMart
from trackmill.incremental.history import artist_history
from trackmill.incremental.upserts import CurrentArtists, CurrentTracks
from trackmill.incremental.versions import split_into_batches, initial_tracks
from trackmill.sources import files


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Run an action and interrupt it between writing its data files and its commit marker."""

    def raise_interrupted(*_):
        raise InterruptedError

    def run_until_commit(action):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_marker", raise_interrupted)
            action()

    return run_until_commit


def test_merge_ignores_stale_invalid_and_duplicate_deliveries(
    spark, tmp_path, stop_before_commit
):
    table = CurrentTracks(spark, str(tmp_path))
    table.start(make_tracks_df(spark, [track("kept"), track("changed", popularity=99)]))
    first_batch = [
        delivery(5, track("changed", popularity=1, tempo=None), 9),
        delivery(6, track("new"), 1),
    ]
    stop_before_commit(lambda: table.merge(make_deliveries_df(spark, first_batch)))
    assert collect_sorted_rows(table.read(), "popularity") == [(50,), (99,)]

    stale = [delivery(7, track("changed"), 8, 99), delivery(4, track("changed"), 9, 99)]
    for batch in (
        first_batch,
        [*first_batch, *stale, delivery(8, track("kept", popularity=-1), 20)],
    ):
        table.merge(make_deliveries_df(spark, batch))
        table.start(make_tracks_df(spark, []))
        assert collect_sorted_rows(
            table.read(), "id", "popularity", "tempo", "delivery_id"
        ) == [
            ("changed", 1, None, 5),
            ("kept", 50, 120.0, None),
            ("new", 50, 120.0, 6),
        ]


def test_late_update_does_not_overwrite_newer_record(spark, tmp_path):
    table = CurrentArtists(spark, str(tmp_path))
    initial_artists = [
        artist("a"),
        artist("b", followers=None),
        artist("b"),
        artist(None),
    ]
    table.start(make_artists_df(spark, initial_artists))
    table.merge(make_updates_df(spark, [update(1, artist("a", followers=None), 5)]))
    table.tables.compact()
    table.merge(
        make_updates_df(spark, [update(2, artist("a"), 4), update(3, artist(None), 9)])
    )
    actual = collect_sorted_rows(table.read(), "id", "followers", "update_id")
    assert actual == [("a", None, 1), ("b", 100.0, None)]


def test_genre_mart_retracts_previous_contributions_of_updated_rows(spark, tmp_path):
    mart = CurrentGenreMart(spark, str(tmp_path))
    tracks = [
        track(f"{artist_id}{n}", artist_id) for artist_id in "abc" for n in range(50)
    ]
    artists = [artist("a", ["old"]), artist("b", ["thin"])]
    mart.start(make_tracks_df(spark, tracks), make_artists_df(spark, artists))
    assert collect_sorted_rows(mart.read(), "genre", "nb_tracks") == [
        ("old", 50),
        ("thin", 50),
    ]

    deliveries_df = make_deliveries_df(
        spark, [delivery(1, track("b0", "a", popularity=100), 1)]
    )
    updates = [update(1, artist("a", ["new"]), 1), update(2, artist("c", ["late"]), 1)]
    for _ in range(2):
        mart.apply(deliveries_df, make_updates_df(spark, updates))
        expected = [("late", 50.0, 50), ("new", 50.98, 51)]
        assert (
            collect_sorted_rows(mart.read(), "genre", "avg_popularity", "nb_tracks")
            == expected
        )


def test_history_drops_no_op_updates_but_keeps_reverts(spark):
    states = [(None, 1), (7.0, 9), (8.0, 5), (None, 9), (8.0, 6)]
    updates = [
        update(n, artist("a", followers=followers), hour)
        for n, (followers, hour) in enumerate(states)
    ]
    artists_df = make_artists_df(spark, [artist("a", followers=None)])
    history_df = artist_history(artists_df, make_updates_df(spark, updates))
    assert collect_sorted_rows(
        history_df, "version_no", "followers", "valid_from", "valid_to", "is_current"
    ) == [
        (1, None, None, timestamp_at(5), False),
        (2, 8.0, timestamp_at(5), timestamp_at(9), False),
        (3, None, timestamp_at(9), None, True),
    ]


def test_daily_metrics_use_only_deliveries_received_by_that_day(spark):
    deliveries = [
        delivery(1, track("t", name=None), 1),
        delivery(2, track("t", release_date=1960, popularity=80), 30),
        delivery(3, track("t", popularity=5), 2, 100),
    ]
    export_df = make_tracks_df(spark, [track("t")])
    daily_df = decade_popularity_by_day(
        export_df, make_deliveries_df(spark, deliveries)
    )
    assert [(day.day, *metrics) for day, *metrics in collect_sorted_rows(daily_df)] == [
        (2, 1990, 1, 0, 50.0),
        (3, 1960, 1, 1, 80.0),
        (6, 1960, 1, 1, 80.0),
    ]


def test_batches_cover_backlog_exactly_once_in_order(spark):
    backlog_df = make_deliveries_df(
        spark, [delivery(n, track("t"), 190 + n / 2) for n in range(12)]
    )
    batches = [
        collect_sorted_rows(batch, "delivery_id")
        for batch in split_into_batches(backlog_df, "received_at", 3)
    ]
    assert batches == [
        [(n,) for n in range(first_id, first_id + 4)] for first_id in (0, 4, 8)
    ]


def test_initial_load_shuffles_only_rows_with_duplicate_ids(spark, like_a_cluster):
    export_rows = [
        *(track(f"t{n}") for n in range(1_000)),
        track("t7", popularity=90),
        track(None),
    ]
    initial_df = initial_tracks(make_tracks_df(spark, export_rows))
    assert 0 < count_shuffled_rows(initial_df, "tempo") < 20
    expected = sorted((f"t{n}", 90 if n == 7 else 50) for n in range(1_000))
    assert collect_sorted_rows(initial_df, "id", "popularity") == expected
