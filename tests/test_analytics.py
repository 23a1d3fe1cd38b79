"""Tests for the accuracy of approximate analytics and the edge cases of exact analytics."""

import numpy as np
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    artist,
    make_artists_df,
    collect_sorted_rows,
    track,
    make_valid_tracks_df,
)
from trackmill.analytics import artists, audio, genres
from trackmill.quality import distortions


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(4)
    rows = [
        track("t", tempo=tempo, energy=None) for tempo in rng.exponential(100, 20_000)
    ]
    rows += [
        *make_edge_case_tables()["tracks"],
        track("t", release_date=1935, tempo=""),
    ]
    valid_df = make_valid_tracks_df(spark, rows)
    tracks_pdf = valid_df.where("decade >= 1920").toPandas()
    result = audio.feature_percentiles(valid_df).collect()
    assert len(result) == 7 * (5 * tracks_pdf.decade.nunique() - 1)
    for decade, feature, pct, num_values, value in result:
        values = tracks_pdf[feature][tracks_pdf.decade == decade].dropna().to_numpy()
        assert num_values == len(values)
        assert value in values
        assert (values < value).sum() <= (pct / 100 + 0.001) * num_values + 1
        assert (values <= value).sum() >= (pct / 100 - 0.001) * num_values - 1


def test_genre_reach_is_approximate_for_large_genres_and_exact_for_small_ones(spark):
    silver_df = spark.range(200_001).selectExpr(
        "IF(id = 0, '', string(id % 100000)) AS id",
        "IF(id = 0, '', string(id % 7)) AS artist_id",
        """IF(id = 0, "['rare', 'rare', '']", "['pop']") AS artist_genres""",
    )
    expected = [
        ("pop", 200_000, pytest.approx(100_000, rel=0.03), 7),
        ("rare", 2, 1, 1),
    ]
    assert collect_sorted_rows(genres.reach(silver_df)) == expected


def test_finds_frequent_artists_in_long_tailed_data(spark):
    tracks_df = spark.range(0, 50_000, numPartitions=5).selectExpr(
        "id",
        """CASE WHEN id % 500 = 0 THEN 'spread' WHEN id > 49750 THEN 'clumped'
           WHEN id < 100 THEN 'just short' ELSE string(id) END AS id_artists""",
    )
    expected = [("clumped", 249, 50_000), ("spread", 100, 50_000)]
    assert collect_sorted_rows(artists.find_frequent_artists(tracks_df)) == expected


def test_pearson_and_spearman_correlations(spark):
    pairs = [(1, 10), (2, 20), (2, 20), (1000, 30)]
    rows = [
        track("t", tempo=x, popularity=y, energy=None, danceability=0.1)
        for x, y in pairs
    ]
    result = audio.popularity_correlation(make_valid_tracks_df(spark, rows)).drop(
        "decade"
    )
    assert collect_sorted_rows(result) == [
        ("danceability", 4, None, None),
        ("duration_ms", 4, None, None),
        ("energy", 0, None, None),
        (
            "tempo",
            4,
            pytest.approx(np.corrcoef(np.transpose(pairs))[0, 1]),
            pytest.approx(1.0),
        ),
    ]


def test_subtotals_count_distinct_tracks_and_artists(spark):
    rows = [
        track("duet", "ab", popularity=10),
        track("undated", "a", release_date="n/a 0"),
    ]
    artists_df = make_artists_df(
        spark, [artist("a", ["pop", "rock"]), artist("b", ["pop"])]
    )
    totals_df = genres.decade_totals(make_valid_tracks_df(spark, rows), artists_df)
    assert collect_sorted_rows(totals_df.where("genre IS DISTINCT FROM 'rock'")) == [
        ("decade", None, 1990, 1, 2, 10.0),
        ("decade", None, None, 1, 1, 50.0),
        ("genre", "pop", None, 2, 2, 30.0),
        ("genre_decade", "pop", 1990, 1, 2, 10.0),
        ("genre_decade", "pop", None, 1, 1, 50.0),
        ("total", None, None, 2, 2, 30.0),
    ]


def test_rereleases_require_matching_title_and_artists(spark):
    rows = [
        track("undated", "ab", name="Café (Live)", release_date="n/a 0"),
        track("first", "bab", name="CAFÉ  - Mono", release_date=1961),
        track("cover", "a", name="Café"),
        track("nobody1", [], name="Café"),
        track("nobody2", [], name="Café"),
    ]
    assert collect_sorted_rows(
        distortions.find_rerelease_groups(make_valid_tracks_df(spark, rows))
    ) == [
        ("first", "café", 1961, "first", 1961, 2),
        ("undated", "café", None, "first", 1961, 2),
    ]


def test_value_at_iqr_threshold_is_not_an_outlier(spark):
    tempos = [69.9, 100, 100, 105, 105, 110, 110, 140, None]
    rows = [
        track(f"t{n}", tempo=tempo, release_date="n/a 0")
        for n, tempo in enumerate(tempos)
    ]
    outliers_df = distortions.find_audio_outliers(make_valid_tracks_df(spark, rows))
    assert collect_sorted_rows(outliers_df) == [
        ("t0", "tempo", None, 69.9, 100.0, 110.0, "low")
    ]


@pytest.mark.parametrize("extreme", [1e200, 1.7e308])
def test_statistics_include_extreme_values_without_overflow(spark, extreme):
    scale_factors = np.array([0, 0, 0, 1, 1])
    popularities = [10, 20, 30, 60, 70]
    tempos = (scale_factors * extreme + 100).tolist()
    rows = [
        track("t", tempo=t, popularity=p)
        for t, p in zip(tempos, popularities, strict=True)
    ]
    valid_df = make_valid_tracks_df(spark, rows)
    (correlation,) = (
        audio.popularity_correlation(valid_df).where("feature = 'tempo'").collect()
    )
    assert correlation.pearson == pytest.approx(
        np.corrcoef(scale_factors, popularities)[0, 1]
    )
    (profile,) = audio.hit_profile(valid_df).where("feature = 'tempo'").collect()
    assert profile.mean_value == pytest.approx(scale_factors.mean() * extreme)
    assert profile.stddev_value == pytest.approx(scale_factors.std(ddof=1) * extreme)
