"""Estimate a track's release year from its artists' other tracks and its audio features."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    median,
    rint,
    when,
)

from trackmill.catalogue.links import join_track_credits
from trackmill.catalogue.tracks import deduplicate_tracks
from trackmill.models.linear import (
    SOUND_COLUMNS,
    PredictionResult,
    fit_least_squares,
    is_held_out,
    with_rescaled_sound,
)
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize

log = logging.getLogger(__name__)

FIRST_USABLE_YEAR = 1900
# Prior on an artist's release years: a standard deviation of about seven years, weighted as two
# pseudo-observations.
_PRIOR_VARIANCE = 50.0
_PRIOR_TRACKS = 2
# Release-year variance among similar-sounding tracks; the artist estimate is weighted against it.
_SOUND_VARIANCE = 200.0

# Audio features get more weight as confidence in the artist estimate (``trust``) decreases.
_TERMS = [
    "trust",
    "trust * (artist_year - 1980)",
    *(f"(1 - coalesce(trust, 0)) * {name}" for name in SOUND_COLUMNS),
]


def estimate_release_year(valid_tracks: DataFrame) -> PredictionResult:
    """Estimate each track's release year and report holdout MAE against a median-year baseline."""
    year = col("release_year")
    split = (
        when(year.isNull() | (year < FIRST_USABLE_YEAR), "unknown")
        .when(is_held_out(), "held_out")
        .otherwise("train")
    )
    tracks = with_rescaled_sound(
        deduplicate_tracks(valid_tracks, ["release_year", *SOUND_COLUMNS])
    )
    tracks = tracks.withColumns(
        {"usage": split, "known_year": when(split == "train", year)}
    )
    tracks = materialize(tracks, "dated-tracks")
    credits = materialize(
        join_track_credits(valid_tracks, tracks.select("id", "known_year")),
        "dated-credits",
    )
    features = materialize(
        tracks.join(_build_artist_year_features(credits), "id", "left"), "model-inputs"
    )

    train_df = features.filter(col("usage") == "train")
    model = fit_least_squares(train_df, _TERMS, year)
    # The exact median is cheap here, as there are at most 8,100 distinct years.
    min_year, median_year, max_year = train_df.agg(
        F.min(year), median(year), F.max(year)
    ).first()
    estimate = least(greatest(rint(model.score()), lit(min_year)), lit(max_year))
    estimate = when(lit(min_year is not None), estimate).cast("int")
    predictions = features.select(
        "id", "usage", "release_year", estimate.alias("estimated_year")
    )

    def mean_absolute_error(prediction: Column) -> Column:
        return avg(F.abs(year - prediction))

    metrics = predictions.filter(col("usage") == "held_out").agg(
        F.count("*").alias("nb_held_out"),
        mean_absolute_error(col("estimated_year")).alias("mean_absolute_error"),
        mean_absolute_error(lit(median_year)).alias("baseline_error"),
    )
    report = metrics.first().asDict()
    log.info("release year model: %s", report)
    return PredictionResult(predictions, report)


def _build_artist_year_features(credits: DataFrame) -> DataFrame:
    """Compute each track's ``artist_year`` and its confidence, ``trust``, from 0 to 1.

    ``artist_year`` is the precision-weighted mean year of the artists' other training tracks, so
    artists with many tracks over a short period get the most weight. A training track's own year is
    excluded (leave-one-out) to avoid label leakage.
    """
    year = col("known_year").cast("double")
    moments = {"nb": year.isNotNull().cast("int"), "sum": year, "squares": year * year}
    artist_stats = credits.groupBy("artist_id").agg(
        *(F.sum(value).alias(name) for name, value in moments.items())
    )
    leave_one_out = {
        name: col(name) - coalesce(value, lit(0)) for name, value in moments.items()
    }
    count = col("nb")
    mean = col("sum") / col("nb")
    sum_sq_deviations = col("squares") - mean * col("sum")
    variance = (sum_sq_deviations + _PRIOR_TRACKS * _PRIOR_VARIANCE) / (
        count - 1 + _PRIOR_TRACKS
    )
    precision = count / (count + 1) / variance
    return (
        salted_join(credits, artist_stats, ["artist_id"], spread_by="id")
        .withColumns(leave_one_out)
        .filter(count > 0)
        .groupBy("id")
        .agg(
            (F.sum(mean * precision) / F.sum(precision)).alias("artist_year"),
            (F.sum(precision) / (F.sum(precision) + 1 / _SOUND_VARIANCE)).alias(
                "trust"
            ),
        )
    )
