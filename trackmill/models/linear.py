"""Shared model utilities: the holdout split, audio features, and linear fitting and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, log2

from trackmill.catalogue.features import MS_PER_MINUTE
from trackmill.functions.numbers import clamp, read_decimal
from trackmill.sources.folders import read_complete_folder

# The plausible range of each audio feature; duration is in log2(minutes).
SOUND_RANGES = {
    "danceability": (0, 1),
    "energy": (0, 1),
    "loudness": (-30, 0),
    "acousticness": (0, 1),
    "valence": (0, 1),
    "tempo": (40, 200),
    "duration_ms": (-1, 4),
    "explicit": (0, 1),
}
SOUND_COLUMNS = tuple(SOUND_RANGES)

# Terms have known scales. Standardisation would amplify the rounding noise of a constant term.
_REGULARIZATION_PARAMS = {"regParam": 1e-5, "standardization": False}
# Distributed floating-point sums vary slightly between runs; rounding keeps weights reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for every track, with evaluation metrics on the holdout set."""

    rows: DataFrame
    report: dict


def is_held_out() -> Column:
    """Flag tracks in the holdout set: those whose id ends in a digit (about one in six)."""
    return col("id").rlike(r"[0-9]\z")


def clip_and_rescale(value: Column, low: float, high: float) -> Column:
    """Rescale ``[low, high]`` to ``[-1, 1]``, clipping outliers so they cannot dominate a fit."""
    return clamp((value - (low + high) / 2) / ((high - low) / 2), -1.0, 1.0)


def with_rescaled_sound(tracks: DataFrame) -> DataFrame:
    """Rescale the :data:`SOUND_COLUMNS` to ``[-1, 1]``, leaving missing values as null."""
    numeric_features = {
        **{
            name: read_decimal(col(name))
            for name in ("loudness", "acousticness", "valence")
        },
        "duration_ms": log2(col("duration_ms") / MS_PER_MINUTE),
        "explicit": col("explicit").try_cast("boolean").cast("double"),
    }
    return tracks.withColumns(numeric_features).withColumns(
        {
            name: clip_and_rescale(col(name), *bounds)
            for name, bounds in SOUND_RANGES.items()
        }
    )


def quadratic_terms(*columns: str) -> list[str]:
    """Return linear, quadratic and missing-value indicator SQL terms for each column."""
    templates = ("{0}", "{0} * {0}", "double({0} IS NULL)")
    return [template.format(column) for column in columns for template in templates]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each term. A term is a SQL expression; null counts as 0."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        return self.effect(list(self.weights)) + self.intercept

    def effect(self, terms: Sequence[str]) -> Column:
        """Return the contribution of ``terms`` to the linear predictor."""
        weighted_terms = [
            f"{self.weights[term]!r}D * coalesce({term}, 0D)" for term in terms
        ]
        return expr(" + ".join(weighted_terms))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single row to a new Parquet directory."""
        values = (self.intercept, list(self.weights), list(self.weights.values()))
        model_df = spark.range(1, numPartitions=1).select(*map(lit, values))
        model_df.toDF("intercept", "terms", "weights").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        intercept, terms, weights = read_complete_folder(spark, path).first()
        return cls(intercept, dict(zip(terms, weights, strict=True)))


def fit_least_squares(
    train_df: DataFrame, terms: Sequence[str], label: Column
) -> LinearModel:
    """Fit a lightly regularised linear regression in one pass using the normal equations."""
    return _fit(
        LinearRegression(solver="normal", **_REGULARIZATION_PARAMS),
        train_df,
        terms,
        label,
    )


def fit_logistic_regression(
    train_df: DataFrame, terms: Sequence[str], label: Column
) -> LinearModel:
    """Fit a lightly regularised logistic regression whose score is the log-odds."""
    return _fit(
        LogisticRegression(tol=1e-5, **_REGULARIZATION_PARAMS), train_df, terms, label
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    terms: Sequence[str],
    label: Column,
) -> LinearModel:
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(terms, 0.0))
    features = expr(f"array({', '.join(f'coalesce({term}, 0D)' for term in terms)})")
    examples = train_df.select(array_to_vector(features), label.cast("double"))
    model = estimator.fit(examples.toDF("features", "label"))
    weights = [round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients]
    return LinearModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(terms, weights, strict=True))
    )
