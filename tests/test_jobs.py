import logging
from datetime import date

import pytest

from tests.support import (
    artist,
    make_deliveries_df,
    delivery,
    frame,
    collect_sorted_rows,
    track,
    make_tracks_df,
    update,
    write_parquet,
)
from trackmill.marts.definitions import MARTS
from trackmill.plans.backfill import load_days, read_days
from trackmill.plans.compact import compact_days
from trackmill.plans.curate import curate_breweries
from trackmill.plans.quarantine import quarantine
from trackmill.schemas import TRACK_COLUMNS, TRACK_DELIVERIES_SCHEMA
from trackmill.sources import files

DAY = date(2024, 3, 1)
TRACKS = [
    *(track(f"t{n}", popularity=40 + n) for n in range(50)),
    track(
        "duet",
        "ax",
        name='Ça, "va" 😀' * 900,
        popularity=99,
        release_date=1921,
        tempo=None,
    ),
    track("bad", popularity="abc"),
]
ARTISTS = [artist("a"), artist(None), artist("idle", None)]


def test_curation_preserves_unusual_city_names_and_drops_stale_partitions(
    spark, tmp_path
):
    def run_curation(rows):
        raw_df = frame(spark, rows, "id string, city string").selectExpr(
            "*", "'Inn' AS name", "'007' AS state", "'micro' AS brewery_type"
        )
        raw_df.write.parquet(f"{tmp_path}/raw", mode="overwrite", partitionBy="state")
        return curate_breweries(spark, f"{tmp_path}/raw")

    run_curation([("1", "Stale")])
    rows = [("12.9", "a/b=c%20:d"), (" 12 ", "Lyon "), ("b-12", "lyon"), ("12e1", "")]
    curated_df = run_curation([*rows, ("9" * 10, None), ("5", "01"), ("5", "01")])
    assert set(collect_sorted_rows(curated_df, "name", "state")) == {("Inn", "007")}
    assert collect_sorted_rows(curated_df.drop("name", "state")) == [
        *[(5, "01")] * 2,
        (12, "Lyon "),
        (12, "a/b=c%20:d"),
        (None, "lyon"),
        *[(None, None)] * 2,
    ]
    columns = spark.catalog.listColumns("default.breweries_curated")
    assert [column.name for column in columns if column.isPartition] == ["city"]


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def run_backfill(arrival_hours, start_day, end_day):
        rows = [
            delivery(delivery_id, track("t"), 0, hour)
            for delivery_id, hour in arrival_hours.items()
        ]
        date_range = date(2024, 3, start_day), date(2024, 3, end_day)
        return load_days(make_deliveries_df(spark, rows), str(tmp_path), *date_range)

    assert run_backfill({1: 23.999, 2: 24, 3: 50, 4: 80, 5: 96}, 2, 5) == 4
    assert run_backfill({6: 1, 7: 25}, 3, 4) == run_backfill({6: 1, 7: 25}, 3, 4) == 1
    all_days_df = read_days(spark, str(tmp_path), date.min, date.max)
    assert collect_sorted_rows(all_days_df, "delivery_id", "day") == [
        (1, 2),
        (4, 5),
        (7, 3),
    ]

    # Verify partition pruning: a corrupt file in another day's partition must never be opened.
    (tmp_path / "year=2024/month=3/day=5/broken.parquet").write_text("not Parquet")
    single_day_df = read_days(spark, str(tmp_path), date(2024, 3, 3), date(2024, 3, 3))
    assert collect_sorted_rows(single_day_df, "delivery_id") == [(7,)]
    with pytest.raises(ValueError, match="after the last day"):
        run_backfill({}, 5, 2)


def test_quarantine_overwrites_previous_output(spark, tmp_path):
    quarantine(make_tracks_df(spark, [track("old", name=None)]), str(tmp_path))
    quarantined_df = quarantine(make_tracks_df(spark, TRACKS), str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "id", "popularity", "reasons") == [
        ("bad", "abc", "bad_popularity")
    ]


def test_interrupted_compaction_recovers_without_lost_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    for day, nb_files in {1: 9, 2: 4, 3: 9}.items():
        for n in range(nb_files):
            path = tmp_path / f"year=2024/month=3/day={day}/{n}.parquet"
            write_parquet(path, [(n,), (n,), (None,)], "n long")
    rows_before = collect_sorted_rows(spark.read.parquet(str(tmp_path)))
    original_move = files.move

    def fail_on_staged_move(session, source, target):
        if "_incoming" in source:
            raise InterruptedError
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_staged_move)
        compact_days(spark, str(tmp_path), DAY, date(2024, 3, 2))
    reports = compact_days(spark, str(tmp_path), DAY, date(2024, 3, 2))
    assert [(report.nb_rows_after, report.nb_files_after) for report in reports] == [
        (27, 4),
        (12, 4),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == rows_before
    assert len(list(tmp_path.glob("year=*/*/day=[23]/?.parquet"))) == 13
