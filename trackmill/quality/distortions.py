"""Detect tracks that distort per-decade metrics: re-releases and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, struct, when

from trackmill.catalogue.features import AUDIO_FEATURES, unpivot_features
from trackmill.catalogue.links import track_credits
from trackmill.catalogue.tracks import deduplicate_tracks
from trackmill.functions.text import base_title
from trackmill.operators.dedupe import first_per_key
from trackmill.operators.quantiles import (
    histogram,
    nearest_rank_quantile,
    with_cumulative_stats,
)
from trackmill.operators.sets import set_fingerprint
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize

# A value exactly on a Tukey fence is not an outlier, regardless of floating-point rounding.
_FENCE_TOLERANCE = 1e-9


def find_rerelease_groups(valid_df: DataFrame) -> DataFrame:
    """Find tracks with the same base title and artists, along with each group's first release."""
    artist_sets = (
        track_credits(valid_df)
        .groupBy("id")
        .agg(set_fingerprint("artist_id").alias("line_up"))
    )
    titles = deduplicate_tracks(valid_df, ["name", "release_year"]).select(
        "id", base_title(col("name")).alias("base_title"), "release_year"
    )
    releases = materialize(titles.join(artist_sets, "id"), "releases").filter(
        col("base_title") != ""
    )
    group_keys = ["base_title", "line_up"]
    originals = (
        first_per_key(
            releases, group_keys, ["release_year", "id"], nb_releases=count("*")
        )
        .filter(col("nb_releases") > 1)
        .withColumnsRenamed({"id": "original_id", "release_year": "original_year"})
    )
    return salted_join(releases, originals, group_keys, spread_by="id").select(
        *titles.columns, "original_id", "original_year", "nb_releases"
    )


def find_audio_outliers(valid_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find feature values more than ``iqr_multiplier`` IQRs outside their decade's quartiles."""
    tracks = materialize(
        deduplicate_tracks(valid_df, ["decade", *AUDIO_FEATURES]), "track-features"
    )
    values = unpivot_features(tracks, ["id", "decade"], AUDIO_FEATURES)
    group_keys = ["decade", "feature"]
    # Small enough to broadcast: at most 1,100 decades times four features.
    quartiles = (
        with_cumulative_stats(histogram(values, group_keys), group_keys)
        .groupBy(struct(*group_keys).alias("group"))
        .agg(
            nearest_rank_quantile(0.25).alias("q1"),
            nearest_rank_quantile(0.75).alias("q3"),
        )
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when((q1 - margin) - value > _FENCE_TOLERANCE, "low").when(
        value - (q3 + margin) > _FENCE_TOLERANCE, "high"
    )
    return (
        values.join(broadcast(quartiles), struct(*group_keys) == col("group"))
        .select("id", "feature", "decade", "value", "q1", "q3", side.alias("side"))
        .dropna(subset="side")
    )
