"""Analytics queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.analytics import artists, audio, genres
from trackmill.catalogue.queries import silver_rows, valid_tracks
from trackmill.sources.tables import read_artists


def best_audio_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular danceability, energy and duration combinations per decade."""
    return audio.top_feature_combinations(valid_tracks(spark, data_dir))


def feature_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each audio feature with popularity per decade, by value and by rank."""
    return audio.popularity_correlation(valid_tracks(spark, data_dir))


def hit_profile_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each audio feature for hits and non-hits per decade."""
    return audio.hit_profile(valid_tracks(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of popularity and each audio feature per decade."""
    return audio.feature_percentiles(valid_tracks(spark, data_dir))


def yearly_audio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly popularity and audio features with a 5-year moving average and 1-year lag."""
    return audio.yearly_trend(valid_tracks(spark, data_dir))


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of tracks per decade."""
    return genres.share_by_decade(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tracks and artists by genre and decade, with distinct-count subtotals."""
    return genres.decade_totals(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per genre from the silver rows."""
    return genres.reach(silver_rows(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres that co-occur on the same artists."""
    return genres.cooccurrence(read_artists(spark, data_dir))


def artist_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each credited artist's career span, output, hits, longest gap and top track."""
    return artists.summarize_careers(valid_tracks(spark, data_dir))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per genre by average track popularity."""
    return artists.rank_artists_by_genre(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def top_tracks_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks per decade, one row per track with all its artist names."""
    return artists.decade_charts(
        valid_tracks(spark, data_dir), read_artists(spark, data_dir)
    )


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists that account for a large share of all credits and so dominate the marts."""
    return artists.find_frequent_artists(valid_tracks(spark, data_dir))
