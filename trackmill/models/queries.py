"""Queries that train and apply models on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.queries import valid_tracks
from trackmill.models import clusters, decades, popularity, release_year
from trackmill.sources.tables import read_artists


def popularity_regression_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on danceability, energy, tempo and duration for each decade."""
    return decades.fit_popularity_regression(valid_tracks(spark, data_dir))


def optimal_audio_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the danceability, energy and duration that maximise expected popularity per decade."""
    return decades.find_optimal_audio(valid_tracks(spark, data_dir))


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from audio features, release year and artist followers."""
    artists = read_artists(spark, data_dir)
    return popularity.predict_popularity(valid_tracks(spark, data_dir), artists).rows


def explain_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each prediction to sound, era and artists, and rank these factors per decade."""
    artists = read_artists(spark, data_dir)
    return popularity.explain_popularity(valid_tracks(spark, data_dir), artists)


def popularity_factors_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sound, era and artists within each decade by their effect on predicted popularity."""
    artists = read_artists(spark, data_dir)
    return popularity.rank_popularity_factors(valid_tracks(spark, data_dir), artists)


def classify_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's hit probability from audio features and release year only."""
    return popularity.classify_hits(valid_tracks(spark, data_dir)).rows


def cluster_tracks_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight clusters based on its audio features."""
    return clusters.cluster_by_sound(valid_tracks(spark, data_dir)).rows


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's release year, so tracks with invalid dates can be assigned a decade."""
    return release_year.estimate_release_year(valid_tracks(spark, data_dir)).rows
