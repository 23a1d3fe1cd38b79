"""Data quality reports on the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.queries import valid_tracks
from trackmill.quality import distortions, drift, joins, profiles
from trackmill.sources.tables import (
    read_artist_updates,
    read_artists,
    read_deliveries,
    read_tracks,
)


def profile_track_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and parseable numbers in each raw track column."""
    return profiles.profile_columns(read_tracks(spark, data_dir))


def misread_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist and genre lists that are malformed or that the list parser splits incorrectly."""
    return profiles.find_misparsed_lists(
        read_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def release_date_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the precision and reliability of release dates per decade."""
    return profiles.profile_release_date_precision(valid_tracks(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver row counts with valid track counts per decade."""
    return joins.reconcile_layers(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def unmatched_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited ids missing from the artist table, with the time of their first update."""
    artists = read_artists(spark, data_dir)
    updates = read_artist_updates(spark, data_dir)
    return joins.find_unmatched_credits(valid_tracks(spark, data_dir), artists, updates)


def repeated_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate artist ids and count the silver rows that each adds."""
    return joins.find_duplicate_artist_ids(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def merged_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct artists that the artist mart merges because their name and metrics match."""
    return joins.find_artist_name_collisions(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-releases of a title by the same artists, with the original track and its year."""
    return distortions.find_rerelease_groups(valid_tracks(spark, data_dir))


def audio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find durations and audio feature values that are outliers for their decade."""
    return distortions.find_audio_outliers(valid_tracks(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between daily deliveries and the export."""
    return drift.compute_delivery_drift(
        read_tracks(spark, data_dir), read_deliveries(spark, data_dir)
    )
