"""Stored tables with one current row per track or artist.

A merge writes only changed rows. Merges are atomic and idempotent, so an interrupted batch can
safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.incremental import versions
from trackmill.plans.job import job
from trackmill.sources.versioned import VersionedTables


class CurrentTracks:
    """The current catalogue, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = VersionedTables(spark, root, {"tracks": "id"})

    def start(self, raw_tracks: DataFrame) -> None:
        """Load the full export, unless the table already exists."""
        if not self.tables.exists():
            with job("start tracks"), self.tables.new_version() as version:
                version.write(tracks=versions.initial_tracks(raw_tracks))

    def merge(self, deliveries: DataFrame) -> None:
        """Validate and upsert a batch, replacing existing rows only with newer versions."""
        with job("merge tracks"), self.tables.new_version() as version:
            version.write(tracks=versions.get_track_upserts(self.tables, deliveries))

    def read(self) -> DataFrame:
        """Return one row per id, with its source delivery, if any."""
        return self.tables.read("tracks")


class CurrentArtists:
    """The current artist dimension, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = VersionedTables(spark, root, {"artists": "id"})

    def start(self, artists: DataFrame) -> None:
        """Load the initial snapshot, unless the table already exists."""
        if not self.tables.exists():
            with job("start artists"), self.tables.new_version() as version:
                version.write(artists=versions.initial_artists(artists))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch, replacing existing rows only with newer versions."""
        with job("merge artists"), self.tables.new_version() as version:
            version.write(artists=versions.get_artist_upserts(self.tables, updates))

    def read(self) -> DataFrame:
        """Return one row per id, with its source update, if any."""
        return self.tables.read("artists")
