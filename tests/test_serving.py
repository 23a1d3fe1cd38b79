import json

import pytest

from tests.support import collect_sorted_rows, track, make_valid_tracks_df
from trackmill.catalogue.silver import attach_artists
from trackmill.serving import charts


def test_sample_by_decade_is_uniform_weighted_and_deterministic(spark):
    rows = [track(f"t{n}", popularity=n // 10) for n in range(1000)]
    rows += [track("few", release_date=1950, energy=None)] * 2 + [
        track("old", release_date=1900)
    ]
    sample = collect_sorted_rows(
        charts.sample_by_decade(make_valid_tracks_df(spark, rows), 200)
    )
    assert sample[0] == ("few", 1950, "Song few", 50, 0.5, None, 1.0)
    assert [(row[1], row[-1]) for row in sample[1:]] == [(1990, 5.0)] * 200
    assert sum(row[3] for row in sample[1:]) / 200 == pytest.approx(49.5, abs=6)
    assert (
        collect_sorted_rows(
            charts.sample_by_decade(
                make_valid_tracks_df(spark, rows[::-1]).repartition(3), 200
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            charts.sample_by_decade(make_valid_tracks_df(spark, rows), 200, seed=1)
        )
        != sample
    )
