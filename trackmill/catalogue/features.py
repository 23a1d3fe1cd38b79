"""Helpers to unpivot and filter the numeric features of typed tracks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

AUDIO_FEATURES = ("danceability", "energy", "tempo", "duration_ms")
ALL_FEATURES = ("popularity", *AUDIO_FEATURES)
MS_PER_MINUTE = 60_000


def unpivot_features(
    tracks: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per track and ``feature``, with ``value`` as a nullable double."""
    value_columns = [col(feature).cast("double").alias(feature) for feature in features]
    return tracks.unpivot(list(keys), value_columns, "feature", "value")


def filter_valid_audio_features(tracks: DataFrame) -> DataFrame:
    """Keep tracks whose danceability and energy are both in [0, 1]."""
    return tracks.filter(
        col("danceability").between(0, 1) & col("energy").between(0, 1)
    )
