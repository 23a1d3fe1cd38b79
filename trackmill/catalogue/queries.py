"""Queries that build the cleaned catalogue from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from trackmill.catalogue import links, silver, tracks
from trackmill.sources.tables import read_artists, read_tracks


def valid_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed track rows that pass validation, with release year and decade."""
    return tracks.valid_tracks(read_tracks(spark, data_dir))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the track rows read, kept and dropped, and the failures per validation rule."""
    return tracks.validation_counts(read_tracks(spark, data_dir))


def unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid tracks by id, adding each id's row count before deduplication."""
    return tracks.deduplicate_tracks(valid_tracks(spark, data_dir), nb_rows=count("*"))


def track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table from tracks to their credited artists."""
    return links.track_credits(valid_tracks(spark, data_dir))


def artist_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table from artists to their genres."""
    return links.artist_genre_links(read_artists(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unranked silver rows by joining each valid track row to its artists."""
    return silver.silver_rows(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded mean popularity, danceability and energy for every decade in the data."""
    return silver.decade_means(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )
