"""Collaboration network queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.catalogue.links import artist_genres, credits_by_track
from trackmill.catalogue.queries import valid_tracks
from trackmill.graph import network, waves
from trackmill.graph.communities import communities
from trackmill.graph.influence import compute_pagerank
from trackmill.graph.suggestions import recommend_partners
from trackmill.models.linear import is_held_out
from trackmill.sources.tables import read_artists


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, average popularity and first year of each collaborating pair."""
    return network.collaboration_pairs(valid_tracks(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group credited artists into connected components based on shared tracks."""
    return network.components(_load_network(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collaborating artist's weighted PageRank, as a complement to popularity."""
    return compute_pagerank(_load_network(spark, data_dir))


def collaboration_distance(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute each artist's hop distance from ``source`` (default: the most credited artist)."""
    return waves.distances(_load_network(spark, data_dir), source)


def spread_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each artist without one, based on their collaborators."""
    genres = artist_genres(read_artists(spark, data_dir))
    return waves.propagate_genres(_load_network(spark, data_dir), genres)


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who collaborate far more with each other than with others."""
    return communities(_load_network(spark, data_dir))


def recommend_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new partners per collaborating artist, without using held-out tracks."""
    return recommend_partners(
        _build_network(valid_tracks(spark, data_dir).filter(~is_held_out()))
    )


def _load_network(spark: SparkSession, data_dir: str) -> network.Network:
    return _build_network(valid_tracks(spark, data_dir))


def _build_network(tracks: DataFrame) -> network.Network:
    credits, hot_tracks = credits_by_track(tracks)
    return network.Network(credits, long_lists=hot_tracks)
