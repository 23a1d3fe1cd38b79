"""Readers for the raw tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full track export as unvalidated string columns."""
    return spark.read.schema(schemas.TRACKS_SCHEMA).parquet(
        f"{data_dir}/tracks.parquet"
    )


def read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artist snapshot taken at export time; ids may be null or duplicated."""
    return spark.read.schema(schemas.ARTISTS_SCHEMA).parquet(
        f"{data_dir}/artists.parquet"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full track records received after the export; some are late or duplicated."""
    path = f"{data_dir}/track_deliveries.parquet"
    return spark.read.schema(schemas.TRACK_DELIVERIES_SCHEMA).parquet(path)


def read_artist_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full artist records from later database extracts."""
    return spark.read.schema(schemas.ARTIST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/artist_updates.parquet"
    )
