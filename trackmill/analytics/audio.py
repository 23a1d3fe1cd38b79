"""Audio feature analytics: relationship to popularity and trends over time.

Each analysis first aggregates tracks into counts and sums. Window functions run only on those
aggregates, which avoids skew even when one decade holds a third of the catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    try_divide,
)

from trackmill.catalogue.features import (
    ALL_FEATURES,
    AUDIO_FEATURES,
    MS_PER_MINUTE,
    unpivot_features,
    filter_valid_audio_features,
)
from trackmill.catalogue.tracks import in_covered_decade, is_hit
from trackmill.functions.numbers import clamp, bucketize_unit_interval
from trackmill.functions.ordering import descending
from trackmill.operators.quantiles import (
    histogram,
    interpolated_quantile,
    with_cumulative_stats,
)
from trackmill.operators.ranking import top_per_group
from trackmill.workspace import materialize

AUDIO_FEATURE_BUCKETS = 5
MAX_DURATION_BUCKET = 6
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def top_feature_combinations(
    valid_tracks: DataFrame, min_rows: int = 5, limit: int = 5
) -> DataFrame:
    """Return each decade's most popular danceability, energy and duration bucket combinations."""
    minutes = floor(col("duration_ms") / MS_PER_MINUTE)
    buckets = {
        "dance_band": bucketize_unit_interval(
            col("danceability"), AUDIO_FEATURE_BUCKETS
        ),
        "energy_band": bucketize_unit_interval(col("energy"), AUDIO_FEATURE_BUCKETS),
        "duration_band": least(minutes, lit(MAX_DURATION_BUCKET)).cast("int"),
    }
    decade_window = Window.partitionBy("decade")
    decade_mean = F.sum(F.sum("popularity")).over(decade_window) / F.sum(
        F.count("*")
    ).over(decade_window)
    combinations = (
        filter_valid_audio_features(valid_tracks.filter(in_covered_decade()))
        .withColumns(buckets)
        .groupBy("decade", *buckets)
        .agg(
            F.count("*").alias("nb_tracks"),
            avg("popularity").alias("avg_popularity"),
            decade_mean.alias("decade_avg_popularity"),
        )
        .filter(col("nb_tracks") >= min_rows)
    )
    order = [descending("avg_popularity"), descending("nb_tracks"), *buckets]
    top_combinations = top_per_group(combinations, ["decade"], order, limit)
    return top_combinations.select("decade", "position", *combinations.columns[1:])


def popularity_correlation(valid_tracks: DataFrame) -> DataFrame:
    """Compute each feature's exact Pearson and Spearman correlation with popularity, per decade.

    Ties receive their average rank. A correlation is null if either variable is constant.
    """
    group_cols = ["decade", "feature"]
    tracks = valid_tracks.filter(in_covered_decade())
    values = unpivot_features(tracks, ["decade", "popularity"], AUDIO_FEATURES)
    joint_counts = materialize(
        values.groupBy(*group_cols, "value", "popularity").count(), "joint-histogram"
    )
    non_null_counts = joint_counts.dropna(subset="value")

    # Each window partition (decade, feature) has at most 101 rows.
    group_window = Window.partitionBy(*group_cols)
    count = F.sum("count")
    total = F.sum(count).over(group_window)
    nb_below = F.sum(count).over(group_window.orderBy("popularity")) - count
    mean = F.sum(count * col("popularity")).over(group_window) / total
    centred_popularity = non_null_counts.groupBy(*group_cols, "popularity").agg(
        (col("popularity") - mean).alias("pearson"),
        _centred_rank(nb_below, count, total).alias("spearman"),
    )

    deviations = {
        "pearson": col("deviation"),
        "spearman": _centred_rank(col("nb_below"), col("nb_rows"), col("nb_values")),
    }
    value_stats = (
        non_null_counts.join(broadcast(centred_popularity), [*group_cols, "popularity"])
        .groupBy(*group_cols, "value")
        .agg(
            count.alias("nb_rows"),
            *(
                F.sum(col("count") * col(method)).alias(f"{method}_sum")
                for method in deviations
            ),
            *(
                F.sum(col("count") * col(method) ** 2).alias(f"{method}_sq")
                for method in deviations
            ),
        )
    )
    correlations = (
        with_cumulative_stats(value_stats, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("nb_rows").alias("nb_tracks"),
            *(
                _correlation(method, deviation).alias(method)
                for method, deviation in deviations.items()
            ),
        )
    )
    return (
        joint_counts.select(*group_cols)
        .distinct()
        .join(correlations, group_cols, "left")
        .fillna(0, "nb_tracks")
    )


def _centred_rank(nb_below: Column, nb_equal: Column, nb_values: Column) -> Column:
    """Return the average rank of tied values minus the overall mean rank."""
    return nb_below + (nb_equal - nb_values) / 2


def _correlation(method: str, deviation: Column) -> Column:
    denominator = sqrt(F.sum(col("nb_rows") * deviation**2)) * sqrt(
        F.sum(f"{method}_sq")
    )
    return clamp(
        try_divide(F.sum(deviation * col(f"{method}_sum")), denominator), -1.0, 1.0
    )


def hit_profile(valid_tracks: DataFrame) -> DataFrame:
    """Compute each feature's mean, stddev and exact quartiles for hits and non-hits, per decade."""
    tracks = valid_tracks.filter(in_covered_decade()).withColumn("is_hit", is_hit())
    group_cols = ["decade", "is_hit", "feature"]
    counts = histogram(
        unpivot_features(tracks, group_cols[:-1], AUDIO_FEATURES), group_cols
    )
    variance = try_divide(
        F.sum(col("nb_rows") * col("deviation") ** 2), F.sum("nb_rows") - 1
    )
    return (
        with_cumulative_stats(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("nb_rows").alias("nb_tracks"),
            F.max("mean").alias("mean_value"),
            (sqrt(variance) * F.max("unit")).alias("stddev_value"),
            interpolated_quantile(0.25).alias("q1"),
            interpolated_quantile(0.5).alias("median_value"),
            interpolated_quantile(0.75).alias("q3"),
        )
    )


def feature_percentiles(
    valid_tracks: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate feature percentiles per decade in one pass, using a fixed-size mergeable sketch."""
    values = unpivot_features(
        valid_tracks.filter(in_covered_decade()), ["decade"], ALL_FEATURES
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = values.groupBy("decade", "feature").agg(
        F.count("value").alias("nb_values"),
        percentile_approx("value", probabilities, round(1 / rank_error)).alias(
            "values"
        ),
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return estimates.select("*", explode(by_percentile).alias("pct", "value")).select(
        "decade", "feature", "pct", "nb_values", "value"
    )


def yearly_trend(valid_tracks: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each feature's yearly mean, row-weighted moving average and previous-year mean."""
    values = unpivot_features(
        valid_tracks.filter(in_covered_decade()), ["release_year"], ALL_FEATURES
    )
    yearly_totals = (
        values.groupBy("release_year", "feature")
        .agg(F.count("value").alias("nb_tracks"), F.sum("value").alias("total"))
        .filter(col("nb_tracks") > 0)
    )

    def mean_over(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("feature")
            .orderBy("release_year")
            .rangeBetween(start, end)
        )
        return F.sum("total").over(window) / F.sum("nb_tracks").over(window)

    means = {
        "mean_value": col("total") / col("nb_tracks"),
        "moving_mean": mean_over(1 - window_years, 0),
        "previous_mean": mean_over(-1, -1),
    }
    return yearly_totals.withColumns(means).drop("total")
