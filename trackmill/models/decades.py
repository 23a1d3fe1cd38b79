"""Per-decade least-squares models of popularity, for comparing preferences over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from trackmill.catalogue.features import MS_PER_MINUTE, filter_valid_audio_features
from trackmill.catalogue.tracks import DECIMAL_COLUMNS, in_covered_decade
from trackmill.functions.numbers import binary_magnitude
from trackmill.models.linear import clip_and_rescale
from trackmill.operators.least_squares import fit_per_group
from trackmill.workspace import materialize

# Search bounds for the optimal feature values; durations are clipped to 1 to 10 minutes.
SEARCH_RANGES = {"danceability": (0, 1), "energy": (0, 1), "minutes": (1, 10)}
# Effects below this many popularity points over a feature's full range are floating-point noise.
_COEFFICIENT_TOLERANCE = 1e-8


def fit_popularity_regression(valid_tracks: DataFrame) -> DataFrame:
    """Fit a per-decade linear model of popularity on danceability, energy, tempo and minutes."""
    tracks = _with_minutes(valid_tracks).dropna(subset=list(DECIMAL_COLUMNS))
    # Scale each feature by roughly its maximum absolute value so that squaring cannot overflow.
    scale_exprs = (
        binary_magnitude(F.max(F.abs(name))).alias(name) for name in DECIMAL_COLUMNS
    )
    scales = materialize(
        tracks.groupBy("decade").agg(struct(*scale_exprs).alias("unit")), "units"
    )

    def divide_by_scale(df: DataFrame, prefix: str = "") -> DataFrame:
        # Safe to broadcast: there are at most 1,100 decades.
        with_scales = df.join(broadcast(scales), "decade")
        scaled = {prefix + n: col(prefix + n) / col("unit")[n] for n in DECIMAL_COLUMNS}
        return with_scales.withColumns(scaled).drop("unit")

    fits = fit_per_group(
        divide_by_scale(tracks), ["decade"], [*DECIMAL_COLUMNS, "minutes"], "popularity"
    )
    return divide_by_scale(fits, "coef_").withColumnRenamed("nb_rows", "nb_tracks")


def find_optimal_audio(valid_tracks: DataFrame) -> DataFrame:
    """Find the danceability, energy and minutes that maximise each decade's fitted popularity.

    The model is quadratic in each feature. Features are rescaled to [-1, 1], which gives the same
    curve but avoids near-collinearity between a feature and its square.
    """
    scaled = {
        name: clip_and_rescale(col(name), *bounds)
        for name, bounds in SEARCH_RANGES.items()
    }
    squares = {f"{name}_squared": col(name) * col(name) for name in SEARCH_RANGES}
    tracks = (
        filter_valid_audio_features(_with_minutes(valid_tracks))
        .withColumns(scaled)
        .withColumns(squares)
    )
    fits = fit_per_group(tracks, ["decade"], [*scaled, *squares], "popularity")

    optima, popularity = [], col("intercept")
    for name, (low, high) in SEARCH_RANGES.items():
        linear_coef = _zero_if_negligible(f"coef_{name}")
        quadratic_coef = _zero_if_negligible(f"coef_{name}_squared")
        argmax = _quadratic_argmax(linear_coef, quadratic_coef)
        optima.append((low + (argmax + 1) / 2 * (high - low)).alias(f"best_{name}"))
        popularity += (linear_coef + quadratic_coef * argmax) * argmax
    return fits.select(
        "decade",
        col("nb_rows").alias("nb_tracks"),
        *optima,
        popularity.alias("best_popularity"),
    )


def _zero_if_negligible(coefficient: str) -> Column:
    return when(F.abs(coefficient) < _COEFFICIENT_TOLERANCE, 0.0).otherwise(
        col(coefficient)
    )


def _quadratic_argmax(linear_coef: Column, quadratic_coef: Column) -> Column:
    """Return the smallest x in [-1, 1] maximising ``linear_coef * x + quadratic_coef * x^2``."""
    return (
        when(
            F.abs(linear_coef) < -2 * quadratic_coef,
            linear_coef / (-2 * quadratic_coef),
        )
        .when(linear_coef > 0, 1.0)
        .when(linear_coef <= 0, -1.0)
    )


def _with_minutes(valid_tracks: DataFrame) -> DataFrame:
    in_range = valid_tracks.filter(in_covered_decade())
    return in_range.withColumn("minutes", col("duration_ms") / MS_PER_MINUTE)
