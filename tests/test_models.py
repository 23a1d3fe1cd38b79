from itertools import product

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
from trackmill.catalogue.queries import unique_tracks, valid_tracks
from trackmill.models import decades, popularity
from trackmill.models.clusters import cluster_by_sound
from trackmill.models.release_year import estimate_release_year
from trackmill.sources.tables import read_artists


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def make_edge_case_tracks(**held_out_overrides):
    """Build edge-case tracks with unique IDs; every fifth is a held-out track with the overrides."""
    rows = make_edge_case_tables()["tracks"][:300]
    return [
        row | {"id": f"{n}x"} if n % 5 else track(f"t{n}", ["a0"], **held_out_overrides)
        for n, row in enumerate(rows)
    ]


def test_regression_per_decade_matches_numpy(spark):
    valid_df = make_valid_tracks_df(
        spark, [*make_edge_case_tables()["tracks"], track("lone", release_date=1935)]
    )
    fits = {
        row[0]: row[1:] for row in decades.fit_popularity_regression(valid_df).collect()
    }
    assert fits.pop(1930) == (1, *[None] * 6)

    features = ["danceability", "energy", "tempo", "duration_ms"]
    tracks = (
        valid_df.where("decade >= 1920 AND decade != 1930")
        .toPandas()
        .dropna(subset=features)
    )
    assert fits.keys() == set(tracks.decade)
    for decade, rows in tracks.groupby("decade"):
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows[features] / [1, 1, 1, 60_000]]
        )
        scales = np.abs(design_matrix).max(axis=0)
        weights, residuals, *_ = np.linalg.lstsq(
            design_matrix / scales, rows.popularity
        )
        r2 = 1 - residuals[0] / len(rows) / rows.popularity.var(ddof=0)
        assert fits[decade] == pytest.approx((len(rows), *(weights / scales), r2))


def test_optimum_is_at_peak_or_boundary_and_ties_use_lower_value(spark):
    def make_grid(year, score_fn):
        grid_points = [
            (d, e, m) for d in range(5) for e in range(5) for m in (0.5, 2, 4, 30)
        ]
        return [
            track(
                "t",
                release_date=year,
                popularity=score_fn(d, e, min(max(m, 1), 10)),
                danceability=d / 4,
                energy=e / 4,
                duration_ms=m * 60_000,
            )
            for d, e, m in grid_points
        ]

    rows = make_grid(1960, lambda d, e, m: 50 - (d - 3) ** 2 + (e - 1) ** 2 - m)
    rows += make_grid(1970, lambda *_: 7)
    rows += [
        track("lone", release_date=1980),
        track("loud", release_date=1960, energy=1.2),
    ]
    assert collect_sorted_rows(
        decades.find_optimal_audio(make_valid_tracks_df(spark, rows))
    ) == [
        pytest.approx((1960, 100, 0.75, 1.0, 1.0, 58.0)),
        pytest.approx((1970, 100, 0.0, 0.0, 1.0, 7.0)),
        (1980, 1, None, None, None, None),
    ]


def test_popularity_model_beats_baseline_rmse_on_held_out_tracks(spark, sample):
    scored = popularity.predict_popularity(
        valid_tracks(spark, sample), read_artists(spark, sample)
    )
    rows = scored.rows.toPandas()
    held_out = rows[rows.is_held_out]
    train_mean = rows[~rows.is_held_out].popularity.mean()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((held_out.popularity - prediction) ** 2))
        for prediction in (held_out.predicted, train_mean)
    )
    assert rmse < 0.7 * baseline_rmse
    assert list(scored.report.values()) == pytest.approx(
        [len(held_out), rmse, baseline_rmse]
    )


def test_hit_classifier_has_high_auc_and_is_calibrated_on_held_out_tracks(
    spark, sample
):
    scored = popularity.classify_hits(valid_tracks(spark, sample))
    rows = scored.rows.where("is_held_out").toPandas()
    positive_scores, negative_scores = (
        rows.hit_probability[rows.is_hit == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.85
    assert scored.report["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert rows.hit_probability.mean() == pytest.approx(rows.is_hit.mean(), abs=0.02)


def test_release_year_model_beats_baseline_mae_on_held_out_tracks(spark, sample):
    scored = estimate_release_year(valid_tracks(spark, sample))
    rows = scored.rows.toPandas()
    train_years = rows[rows.usage == "train"].release_year
    held_out = rows[rows.usage == "held_out"]
    mae, baseline_mae = (
        np.mean(abs(held_out.release_year - prediction))
        for prediction in (held_out.estimated_year, train_years.median())
    )
    assert mae < 0.35 * baseline_mae
    assert list(scored.report.values()) == pytest.approx(
        [len(held_out), mae, baseline_mae]
    )
    assert rows.estimated_year.between(train_years.min(), train_years.max()).all()


def test_held_out_popularity_does_not_leak_into_predictions(spark):
    followers = {
        "a0": float("inf"),
        "a1": float("nan"),
        "a2": -5.0,
        "a3": None,
        "a4": 1e4,
    }
    artists_df = make_artists_df(
        spark,
        [artist(artist_id, followers=value) for artist_id, value in followers.items()],
    )
    results = []
    for held_out_popularity in (0, 100):
        valid_df = make_valid_tracks_df(
            spark, make_edge_case_tracks(popularity=held_out_popularity)
        )
        predictions = collect_sorted_rows(
            popularity.predict_popularity(valid_df, artists_df).rows, "id", "predicted"
        )
        probabilities = collect_sorted_rows(
            popularity.classify_hits(valid_df).rows, "id", "hit_probability"
        )
        results.append((predictions, probabilities))
    assert results[0] == results[1]
    assert len(predictions) == len(probabilities) == valid_df.count()
    assert all(0 <= value <= 100 for _, value in predictions)
    assert all(0 <= value <= 1 for _, value in probabilities)


def test_held_out_and_invalid_dates_do_not_affect_estimates(spark):
    first, second = (
        collect_sorted_rows(
            estimate_release_year(valid_df).rows, "id", "estimated_year"
        )
        for valid_df in (
            make_valid_tracks_df(spark, make_edge_case_tracks(release_date=raw_date))
            for raw_date in ("2999", "n/a 0")
        )
    )
    assert first == second
    assert all(1910 <= year <= 2020 for _, year in first)


def test_models_handle_single_class_and_empty_training_set(spark):
    non_hits_df = make_valid_tracks_df(
        spark, [track("a"), track("b", energy=0.9), track("c1")]
    )
    assert (
        collect_sorted_rows(
            popularity.classify_hits(non_hits_df).rows, "hit_probability"
        )
        == [(0.0,)] * 3
    )
    non_training_df = make_valid_tracks_df(
        spark, [track("t1"), track("old", release_date=1899)]
    )
    expected = [("old", "unknown", 1899, None), ("t1", "held_out", 1994, None)]
    assert collect_sorted_rows(estimate_release_year(non_training_df).rows) == expected


def test_effects_sum_to_prediction_and_identify_dominant_factor(spark):
    rng = np.random.default_rng(2)
    artists_df = make_artists_df(
        spark, [artist(str(n), followers=10.0**n) for n in range(7)]
    )
    samples = rng.integers([0, 0, 1960], [7, 10, 1980], (400, 3))
    rows = [
        track(
            f"{n}x",
            [str(log_followers)],
            popularity=10 * log_followers + energy_level,
            energy=energy_level / 10,
            release_date=year,
        )
        for n, (log_followers, energy_level, year) in enumerate(samples)
    ]
    explanations = popularity.explain_popularity(
        make_valid_tracks_df(spark, rows), artists_df
    ).toPandas()
    contributions = explanations[
        ["baseline", "sound_effect", "era_effect", "artists_effect", "clipping"]
    ]
    assert contributions.sum(axis=1).tolist() == pytest.approx(
        explanations.predicted.tolist(), abs=1e-9
    )
    assert (explanations[["artists_rank", "sound_rank", "era_rank"]] == [1, 2, 3]).all(
        axis=None
    )

    top_factors_df = popularity.rank_popularity_factors(
        make_valid_tracks_df(spark, rows), artists_df
    ).where("position = 1")
    mean_abs_effects = (
        explanations.artists_effect.abs().groupby(explanations.decade).mean()
    )
    assert collect_sorted_rows(
        top_factors_df, "decade", "factor", "mean_absolute_effect"
    ) == [
        (decade, "artists", pytest.approx(effect))
        for decade, effect in mean_abs_effects.items()
    ]


def test_clusters_are_compact_converged_and_deterministic(spark, sample):
    clustering = cluster_by_sound(valid_tracks(spark, sample))
    rows = clustering.rows.select("id", "cluster_id").join(
        unique_tracks(spark, sample), "id"
    )
    rows = rows.toPandas()
    points = np.column_stack(
        [rows.danceability, rows.energy, rows.tempo, np.log(rows.duration_ms)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[rows.cluster_id == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert ((points - centroids[rows.cluster_id]) ** 2).sum() < 0.5 * (points**2).sum()
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_cluster == rows.cluster_id) > 0.98
    sizes = collect_sorted_rows(clustering.profiles, "cluster_id", "nb_tracks")
    assert sizes == list(enumerate(np.bincount(rows.cluster_id)))

    repartitioned_clustering = cluster_by_sound(
        valid_tracks(spark, sample).repartition(5)
    )
    assert collect_sorted_rows(repartitioned_clustering.rows) == collect_sorted_rows(
        clustering.rows
    )


def test_identical_points_share_cluster_with_fewer_distinct_points_than_clusters(spark):
    rows = [track(f"t{n}", energy=n % 2, danceability=0.1) for n in range(30)]
    clustering = cluster_by_sound(
        make_valid_tracks_df(spark, [*rows, track("mute", tempo=None)])
    )
    assert collect_sorted_rows(clustering.profiles, "energy", "nb_tracks") == [
        (0.0, 15),
        (1.0, 15),
    ]


def make_audio_feature_grid():
    """Build tracks on a balanced feature grid where popularity increases only with danceability."""
    return [
        track(
            "t",
            danceability=d / 4,
            energy=e / 4,
            duration_ms=m * 60_000,
            popularity=10 + 20 * d,
        )
        for d, e, m in product(range(5), range(5), (2, 3, 5, 9))
    ]


def test_optimum_uses_lower_bound_for_feature_with_no_effect(spark):
    (optimum,) = collect_sorted_rows(
        decades.find_optimal_audio(
            make_valid_tracks_df(spark, make_audio_feature_grid())
        )
    )
    assert optimum == (1990, 100, 1.0, 0.0, 1.0, pytest.approx(90))


def test_regression_is_numerically_stable_with_extreme_tempo(spark):
    rows = [*make_audio_feature_grid(), track("fast", tempo=1e200, popularity=57)]
    (fit,) = decades.fit_popularity_regression(
        make_valid_tracks_df(spark, rows)
    ).collect()
    assert (fit.coef_danceability, fit.coef_tempo * 1e200, fit.r2) == pytest.approx(
        (80, 7, 1)
    )


def test_clustering_iterates_until_all_tracks_are_assigned_to_nearest_centroid(spark):
    features = np.random.default_rng(2).random((1_500, 2))
    rows = [
        track(f"t{n:04}", danceability=d, energy=e)
        for n, (d, e) in enumerate(features.tolist())
    ]
    clustering = cluster_by_sound(make_valid_tracks_df(spark, rows), max_misplaced=0)
    assignments = np.array(
        [
            cluster
            for _, cluster in collect_sorted_rows(clustering.rows, "id", "cluster_id")
        ]
    )
    points = features / features.std(axis=0)
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == assignments
    ).all()
