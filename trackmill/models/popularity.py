"""Predict and explain popularity from audio, era and artist features.

Each audio feature has quadratic terms and a release-year interaction, since taste changes over time.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log10,
    nanvl,
    row_number,
    sqrt,
    var_pop,
    when,
)

from trackmill.catalogue.links import track_credits
from trackmill.catalogue.silver import find_hot_artists
from trackmill.catalogue.tracks import MAX_POPULARITY, is_hit, deduplicate_tracks
from trackmill.models.linear import (
    SOUND_COLUMNS,
    LinearModel,
    PredictionResult,
    quadratic_terms,
    fit_least_squares,
    fit_logistic_regression,
    is_held_out,
    clip_and_rescale,
    with_rescaled_sound,
)
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize

log = logging.getLogger(__name__)

# Earlier years are treated as missing; later years are clipped to the upper bound.
YEAR_RANGE = (1900, 2040)
# Zero to a billion followers, on a log10 scale.
LOG_FOLLOWERS_RANGE = (0, 9)

FACTOR_TERMS = {
    "sound": quadratic_terms(*SOUND_COLUMNS),
    "era": quadratic_terms("era"),
    "artists": quadratic_terms("top_following", "mean_following"),
}
DRIFT_TERMS = {name: f"{name} * era" for name in SOUND_COLUMNS}
_TRACK_TERMS = [*FACTOR_TERMS["sound"], *FACTOR_TERMS["era"], *DRIFT_TERMS.values()]


def predict_popularity(valid_tracks: DataFrame, artists: DataFrame) -> PredictionResult:
    """Predict each track's popularity and report holdout RMSE against a training-mean baseline."""
    tracks, model = _fit_popularity_model(valid_tracks, artists)
    predictions = tracks.select(
        "id", "is_held_out", "popularity", _clipped_prediction(model).alias("predicted")
    )

    held_out = col("is_held_out")
    popularity = col("popularity")
    holdout_label = when(held_out, popularity)
    # The MSE of a constant prediction is the label variance plus the squared bias.
    bias = avg(holdout_label) - avg(when(~held_out, popularity))
    metrics = predictions.agg(
        count(holdout_label).alias("nb_held_out"),
        sqrt(avg((holdout_label - col("predicted")) ** 2)).alias("rmse"),
        sqrt(var_pop(holdout_label) + bias**2).alias("baseline_rmse"),
    )
    report = metrics.first().asDict()
    log.info("popularity model: %s", report)
    return PredictionResult(predictions, report)


def train_popularity(valid_tracks: DataFrame, artists: DataFrame) -> LinearModel:
    """Train the model used by :func:`predict_popularity`, so it can be saved and reused."""
    return _fit_popularity_model(valid_tracks, artists)[1]


def predict_deliveries(
    deliveries: DataFrame, artists: DataFrame, model: LinearModel
) -> DataFrame:
    """Predict popularity for distinct, typed deliveries, using each delivery's own artist list."""
    artist_features = _build_artist_features(
        deliveries.withColumn("id", col("delivery_id")), artists
    )
    artist_features = artist_features.withColumnRenamed("id", "delivery_id")
    features = _with_features(deliveries).join(artist_features, "delivery_id", "left")
    return features.select(
        "delivery_id", "id", "popularity", _clipped_prediction(model).alias("predicted")
    )


def classify_hits(valid_tracks: DataFrame) -> PredictionResult:
    """Predict hit probabilities from audio features and year only, and report holdout ROC AUC."""
    tracks = materialize(
        _build_track_features(valid_tracks).withColumn("is_hit", is_hit()),
        "model-inputs",
    )
    model = fit_logistic_regression(
        tracks.filter(~col("is_held_out")), _TRACK_TERMS, col("is_hit")
    )
    probability = 1 / (1 + exp(-model.score()))
    predictions = tracks.select(
        "id", "is_held_out", "is_hit", probability.alias("hit_probability")
    )

    holdout_df = predictions.filter("is_held_out").withColumn(
        "label", col("is_hit").cast("double")
    )
    metrics = holdout_df.agg(
        count("*").alias("nb_held_out"),
        avg("label").alias("hit_share"),
        avg("hit_probability").alias("mean_probability"),
    )
    report = {**metrics.first().asDict(), "area_under_roc": None}
    if report["hit_share"] not in (None, 0.0, 1.0):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="hit_probability")
        # Rounding bounds the number of distinct scores the evaluator sorts, regardless of row count.
        rounded_df = holdout_df.withColumn(
            "hit_probability", F.round("hit_probability", 5)
        )
        report["area_under_roc"] = evaluator.evaluate(rounded_df)
    log.info("hit model: %s", report)
    return PredictionResult(predictions, report)


def explain_popularity(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Decompose each prediction into a baseline and the effects of sound, era and artists.

    The effects are exact Shapley values, using the training set as background data and treating the
    three factors as independent. The baseline, the effects and ``clipping`` (the adjustment that
    keeps a prediction within 0 to 100) sum to the prediction. Each factor's ``_rank`` is its rank by
    mean absolute effect within the track's decade.
    """
    effects = _compute_shapley_values(valid_tracks, artists)
    # At most 1,100 decades, so this is safe to broadcast.
    ranks = (
        _rank_factors(effects)
        .groupBy(col("decade").alias("ranked_decade"))
        .agg(
            *(
                F.max(when(col("factor") == factor, col("position"))).alias(
                    f"{factor}_rank"
                )
                for factor in FACTOR_TERMS
            )
        )
    )
    same_decade = col("decade").eqNullSafe(col("ranked_decade"))
    return effects.join(broadcast(ranks), same_decade).drop("ranked_decade")


def rank_popularity_factors(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Rank sound, era and artists within each decade by mean absolute effect on predictions."""
    return _rank_factors(_compute_shapley_values(valid_tracks, artists))


def _compute_shapley_values(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    tracks, model = _fit_popularity_model(valid_tracks, artists)
    main_effects = {
        f"{factor}_effect": model.effect(terms)
        for factor, terms in FACTOR_TERMS.items()
    }
    features = {name: coalesce(name, lit(0.0)) for name in (*SOUND_COLUMNS, "era")}
    mean_exprs = [
        avg(value).alias(name) for name, value in {**main_effects, **features}.items()
    ]
    train_means = (
        tracks.filter(~col("is_held_out")).agg(*mean_exprs).fillna(0.0).first()
    )

    baseline = model.intercept + sum(train_means[name] for name in main_effects)
    effects = {
        name: effect - train_means[name] for name, effect in main_effects.items()
    }
    era = features["era"]
    era_mean = train_means["era"]
    for name, term in DRIFT_TERMS.items():
        # Split the interaction: each factor gets its deviation from the mean, multiplied by the
        # midpoint of the other factor's value and mean.
        weight = model.weights[term]
        feature = features[name]
        feature_mean = train_means[name]
        baseline += weight * feature_mean * era_mean
        effects["sound_effect"] += (
            (feature - feature_mean) * (era + era_mean) * (weight / 2)
        )
        effects["era_effect"] += (
            (era - era_mean) * (feature + feature_mean) * (weight / 2)
        )
    return tracks.select(
        "id",
        "decade",
        "popularity",
        _clipped_prediction(model).alias("predicted"),
        lit(baseline).alias("baseline"),
        *(effect.alias(name) for name, effect in effects.items()),
        (_clipped_prediction(model) - model.score()).alias("clipping"),
    )


def _rank_factors(effects: DataFrame) -> DataFrame:
    effect_columns = [col(f"{factor}_effect").alias(factor) for factor in FACTOR_TERMS]
    mean_abs_effect = avg(F.abs("effect"))
    rank_window = Window.partitionBy("decade").orderBy(mean_abs_effect.desc(), "factor")
    return (
        effects.unpivot("decade", effect_columns, "factor", "effect")
        .groupBy("decade", "factor")
        .agg(
            row_number().over(rank_window).alias("position"),
            count("*").alias("nb_tracks"),
            avg("effect").alias("mean_effect"),
            mean_abs_effect.alias("mean_absolute_effect"),
        )
    )


def _clipped_prediction(model: LinearModel) -> Column:
    return least(greatest(model.score(), lit(0.0)), lit(MAX_POPULARITY))


def _with_features(tracks: DataFrame) -> DataFrame:
    year = when(col("release_year") >= YEAR_RANGE[0], col("release_year"))
    return with_rescaled_sound(tracks).withColumn(
        "era", clip_and_rescale(year, *YEAR_RANGE)
    )


def _build_track_features(valid_tracks: DataFrame) -> DataFrame:
    tracks = deduplicate_tracks(
        valid_tracks, ["popularity", "release_year", "decade", *SOUND_COLUMNS]
    )
    return _with_features(tracks).withColumn("is_held_out", is_held_out())


def _build_artist_features(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the max and mean rescaled log follower count of the known artists for each ``id``.

    Only followers are used: artist popularity is derived from track popularity and would leak the
    label.
    """
    log_followers = log10(nanvl("followers", lit(None)) + 1)
    artist_followers = artists.groupBy(col("id").alias("artist_id")).agg(
        clip_and_rescale(F.max(log_followers), *LOG_FOLLOWERS_RANGE).alias("following")
    )
    credits = salted_join(
        track_credits(valid_tracks),
        artist_followers,
        ["artist_id"],
        spread_by="id",
        hot=find_hot_artists(valid_tracks),
    )
    return credits.groupBy("id").agg(
        F.max("following").alias("top_following"),
        F.round(avg("following"), 9).alias("mean_following"),
    )


def _fit_popularity_model(
    valid_tracks: DataFrame, artists: DataFrame
) -> tuple[DataFrame, LinearModel]:
    """Return the materialised features of all tracks and the model fitted on the training set."""
    tracks = _build_track_features(valid_tracks).join(
        _build_artist_features(valid_tracks, artists), "id", "left"
    )
    tracks = materialize(tracks, "model-inputs")
    terms = [*_TRACK_TERMS, *FACTOR_TERMS["artists"]]
    train_df = tracks.filter(~col("is_held_out"))
    return tracks, fit_least_squares(train_df, terms, col("popularity"))
