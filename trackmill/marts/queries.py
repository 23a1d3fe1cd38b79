"""Mart queries over the raw tables in a data directory, computed without persisting silver."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.queries import valid_tracks
from trackmill.marts import direct, distinct
from trackmill.sources.tables import read_artists, read_tracks


def mart_audio_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean popularity, danceability, energy, duration and tempo per decade since 1920."""
    return direct.audio_by_decade(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def mart_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most popular track-artist rows among the hits."""
    return direct.top_tracks(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def mart_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 genres by mean track popularity, among those with at least 50 rows."""
    return direct.genre_popularity(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def mart_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most popular artists with at least five rows, and their track averages."""
    return direct.top_artists(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def mart_audio_by_decade_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade mart with each track counted once, regardless of artists or duplicates."""
    return distinct.audio_by_decade(valid_tracks(spark, data_dir))


def mart_top_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most popular distinct hits, each with all its artist names."""
    return distinct.top_tracks(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def mart_top_artists_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist mart grouped by artist id, counting each of an artist's tracks once."""
    return distinct.top_artists(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )
