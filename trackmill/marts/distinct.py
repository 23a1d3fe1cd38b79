"""Mart variants that deduplicate tracks and group artists by id.

The published marts count silver rows, so a track is counted once per artist and again for each
duplicate row. These variants report the same metrics without that weighting.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmill.catalogue.artists import artist_dimension, deduplicate_artists
from trackmill.catalogue.links import credited_tracks, with_artist_names
from trackmill.catalogue.tracks import is_hit, deduplicate_tracks
from trackmill.functions.ordering import descending
from trackmill.marts import definitions
from trackmill.marts.definitions import ARTIST_GRAIN, CORE_FEATURES, DECADE_FEATURES
from trackmill.operators.means import group_means
from trackmill.operators.ranking import top_rows
from trackmill.workspace import materialize


def audio_by_decade(valid_tracks: DataFrame) -> DataFrame:
    """Compute mean popularity and audio features per decade, including tracks without artists."""
    return definitions.audio_by_decade(
        deduplicate_tracks(valid_tracks, ["decade", *DECADE_FEATURES])
    )


def top_tracks(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the most popular hits, one row per track with all its artist names."""
    columns = [
        name
        for name in definitions.TOP_TRACK_INPUTS
        if name not in ("id", "id_artists")
    ]
    # Deduplication keeps each track's most popular row, so it is safe to filter to hits first.
    hits = deduplicate_tracks(valid_tracks.filter(is_hit()), columns)
    top_hits = top_rows(
        hits, [descending("popularity"), "id"], definitions.TOP_TRACKS_LIMIT
    )
    return with_artist_names(materialize(top_hits, "top-tracks"), valid_tracks, artists)


def top_artists(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return track averages per artist id for the most popular named artists with enough tracks."""
    means = group_means(
        credited_tracks(valid_tracks, CORE_FEATURES), ["artist_id"], CORE_FEATURES
    )
    named_artists = artist_dimension(deduplicate_artists(artists)).filter(
        col("artist_name").isNotNull()
    )
    artist_metrics = named_artists.select("artist_id", *ARTIST_GRAIN).join(
        means, "artist_id"
    )
    return definitions.finalize_artist_mart(artist_metrics, ties=["artist_id"])
