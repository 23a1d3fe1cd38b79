"""CLI commands that apply one incremental batch to a table initialized from bronze."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from trackmill import schemas
from trackmill.cli.arguments import BRONZE_INPUT_ARGS, Command, open_bronze, open_store
from trackmill.incremental.genre_mart import CurrentGenreMart
from trackmill.incremental.history import store_artist_history
from trackmill.incremental.silver import CurrentSilver
from trackmill.incremental.upserts import CurrentArtists, CurrentTracks
from trackmill.marts.definitions import GENRE_POPULARITY
from trackmill.plans.ingest import BRONZE_DATASETS
from trackmill.plans.publish import publish_rows


def _merge_tracks(spark: SparkSession, args: Namespace) -> None:
    """Upsert deliveries into the current catalogue."""
    table = CurrentTracks(spark, args.output)
    table.start(open_bronze(spark, args, "tracks"))
    table.merge(_read_deliveries(spark, args))


def _merge_artists(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into the current artist dimension."""
    table = CurrentArtists(spark, args.output)
    table.start(open_bronze(spark, args, "artists"))
    table.merge(_read_updates(spark, args))


def _refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh silver and optionally publish its four marts."""
    table = CurrentSilver(spark, args.output)
    _apply_changes(spark, table, args)
    if store := open_store(args.publish_to):
        publish_rows(table.read_unranked(), store)


def _refresh_genre_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the genre mart and optionally publish it."""
    mart = CurrentGenreMart(spark, args.output)
    _apply_changes(spark, mart, args)
    if store := open_store(args.publish_to):
        store.replace(GENRE_POPULARITY.table, mart.read())


def _rebuild_artist_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the artist version history table from all updates to date."""
    artists = open_bronze(spark, args, "artists")
    store_artist_history(artists, _read_updates(spark, args), open_store(args.store))


def _apply_changes(
    spark: SparkSession, table: CurrentSilver | CurrentGenreMart, args: Namespace
) -> None:
    table.start(*(open_bronze(spark, args, dataset) for dataset in BRONZE_DATASETS))
    table.apply(_read_deliveries(spark, args), _read_updates(spark, args))


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.TRACK_DELIVERIES_SCHEMA).parquet(args.deliveries)


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.ARTIST_UPDATES_SCHEMA).parquet(args.updates)


_REFRESH_ARGS = (*BRONZE_INPUT_ARGS, "deliveries", "updates", "output", "--publish-to")

COMMANDS = (
    Command(
        "merge-tracks", _merge_tracks, [*BRONZE_INPUT_ARGS, "deliveries", "output"]
    ),
    Command("merge-artists", _merge_artists, [*BRONZE_INPUT_ARGS, "updates", "output"]),
    Command("refresh-silver", _refresh_silver, _REFRESH_ARGS),
    Command("refresh-genre-mart", _refresh_genre_mart, _REFRESH_ARGS),
    Command(
        "artist-history",
        _rebuild_artist_history,
        [*BRONZE_INPUT_ARGS, "updates", "store"],
    ),
)
