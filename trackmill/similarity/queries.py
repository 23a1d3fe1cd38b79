"""Similarity queries over the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.links import credits_by_track
from trackmill.catalogue.queries import valid_tracks
from trackmill.similarity import aliases, tracks
from trackmill.sources.tables import read_artists


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's five nearest neighbours by audio features."""
    return tracks.find_similar_tracks(valid_tracks(spark, data_dir))


def match_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ids that refer to the same artist under different spellings to a canonical id."""
    credits, hot_keys = credits_by_track(valid_tracks(spark, data_dir))
    return aliases.resolve_artist_aliases(
        read_artists(spark, data_dir), credits, hot_keys
    )
