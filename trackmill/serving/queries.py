"""Queries that build pages and chart data from the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.queries import valid_tracks
from trackmill.marts import queries as marts
from trackmill.marts.definitions import (
    AUDIO_BY_DECADE,
    GENRE_POPULARITY,
    TOP_ARTISTS,
    TOP_TRACKS,
    Mart,
)
from trackmill.serving import charts
from trackmill.workspace import create_temp_folder


def chart_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity, danceability and energy per decade on one scale for the line chart."""
    return charts.decade_trend(marts.mart_audio_by_decade(spark, data_dir))


def chart_genre_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular genres for the bar chart."""
    return charts.genre_bars(marts.mart_genre_popularity(spark, data_dir))


def chart_track_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return danceability and energy for the 100 most popular track-artist rows."""
    return charts.track_scatter(marts.mart_top_tracks(spark, data_dir))


def chart_artist_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists for the leaderboard."""
    return charts.artist_board(marts.mart_top_artists(spark, data_dir))


def chart_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the whole catalogue by danceability and energy for each decade."""
    return charts.build_density_grid(valid_tracks(spark, data_dir))


def sample_tracks_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 200 tracks per decade for a scatter chart not limited to hits."""
    return charts.sample_by_decade(valid_tracks(spark, data_dir))
