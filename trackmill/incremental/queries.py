"""Queries over a data folder's tables after applying its backlog of changes."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.incremental import changes, history
from trackmill.incremental.genre_mart import CurrentGenreMart
from trackmill.incremental.upserts import CurrentArtists, CurrentTracks
from trackmill.incremental.versions import split_into_batches
from trackmill.sources.tables import (
    read_artist_updates,
    read_artists,
    read_deliveries,
    read_tracks,
)
from trackmill.workspace import create_temp_folder

DEFAULT_BATCHES = 2


def upsert_tracks(
    spark: SparkSession, data_dir: str, nb_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert all deliveries into the initial export and return the current catalogue."""
    table = CurrentTracks(spark, create_temp_folder(spark, "current-tracks"))
    table.start(read_tracks(spark, data_dir))
    for batch in split_into_batches(
        read_deliveries(spark, data_dir), "received_at", nb_batches
    ):
        table.merge(batch)
    return table.read()


def upsert_artists(
    spark: SparkSession, data_dir: str, nb_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert all updates into the initial snapshot and return the current artist dimension."""
    table = CurrentArtists(spark, create_temp_folder(spark, "current-artists"))
    table.start(read_artists(spark, data_dir))
    for batch in split_into_batches(
        read_artist_updates(spark, data_dir), "update_id", nb_batches
    ):
        table.merge(batch)
    return table.read()


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added and the fields changed since the initial export."""
    return changes.catalogue_changes(
        read_tracks(spark, data_dir), read_deliveries(spark, data_dir)
    )


def decade_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tracks per decade with the largest rank gains since the initial export."""
    deliveries = read_deliveries(spark, data_dir)
    return changes.decade_rank_movers(read_tracks(spark, data_dir), deliveries)


def decade_popularity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's end-of-day metrics for every date on which a delivery was received."""
    deliveries = read_deliveries(spark, data_dir)
    return changes.decade_popularity_by_day(read_tracks(spark, data_dir), deliveries)
