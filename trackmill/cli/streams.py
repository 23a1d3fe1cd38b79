"""CLI commands for streaming jobs that read from a landing directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.tracks import valid_tracks
from trackmill.cli.arguments import BRONZE_INPUT_ARGS, Command, open_bronze, open_store
from trackmill.streaming.bronze import stream_csv_to_bronze
from trackmill.streaming.landing import Landing
from trackmill.streaming.marts import LiveDecadeMart, LiveTopTracks
from trackmill.streaming.monitoring import HitAlerts, HourlyValidation
from trackmill.streaming.scores import StreamedScores
from trackmill.streaming.silver import StreamedSilver


def _stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append incoming track CSV files to bronze."""
    query = stream_csv_to_bronze(
        spark, _build_landing(args), args.output, args.date, args.columns
    )
    query.awaitTermination()


def _stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Join incoming deliveries to their artists and append them to silver."""
    artists = _read_artists(spark, args)
    StreamedSilver(spark, args.output).follow(
        _build_landing(args), artists
    ).awaitTermination()


def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Append popularity predictions for incoming deliveries."""
    static_dfs = _read_artists(spark, args), valid_tracks(
        open_bronze(spark, args, "tracks")
    )
    StreamedScores(spark, args.output).follow(
        _build_landing(args), args.model, *static_dfs
    ).awaitTermination()


def _stream_decades(spark: SparkSession, args: Namespace) -> None:
    """Keep the audio-by-decade mart of delivered tracks up to date."""
    mart = LiveDecadeMart(spark, args.output, open_store(args.publish_to))
    mart.follow(_build_landing(args), _read_artists(spark, args)).awaitTermination()


def _stream_top_tracks(spark: SparkSession, args: Namespace) -> None:
    """Keep the top-tracks mart for the full catalogue up to date."""
    mart = LiveTopTracks(spark, args.output, open_store(args.publish_to))
    tracks = open_bronze(spark, args, "tracks")
    mart.follow(
        _build_landing(args), _read_artists(spark, args), tracks
    ).awaitTermination()


def _stream_validation(spark: SparkSession, args: Namespace) -> None:
    """Count kept, dropped, resent and late deliveries per hour."""
    HourlyValidation(spark, args.output).follow(_build_landing(args)).awaitTermination()


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record deliveries in which a track's popularity crosses the hit threshold."""
    HitAlerts(spark, args.output).follow(_build_landing(args)).awaitTermination()


def _build_landing(args: Namespace) -> Landing:
    return Landing(args.landing, args.checkpoint, args.every)


def _read_artists(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_bronze(spark, args, "artists")


_STREAM_ARGS = ("landing", "checkpoint", "output", "--every")

COMMANDS = (
    Command("stream-bronze", _stream_bronze, [*_STREAM_ARGS, "--date", "--columns"]),
    Command("stream-silver", _stream_silver, [*BRONZE_INPUT_ARGS, *_STREAM_ARGS]),
    Command(
        "stream-scores", _stream_scores, [*BRONZE_INPUT_ARGS, "model", *_STREAM_ARGS]
    ),
    Command(
        "stream-decades",
        _stream_decades,
        [*BRONZE_INPUT_ARGS, *_STREAM_ARGS, "--publish-to"],
    ),
    Command(
        "stream-top-tracks",
        _stream_top_tracks,
        [*BRONZE_INPUT_ARGS, *_STREAM_ARGS, "--publish-to"],
    ),
    Command("stream-validation", _stream_validation, _STREAM_ARGS),
    Command("stream-alerts", _stream_alerts, _STREAM_ARGS),
)
