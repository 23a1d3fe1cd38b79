"""Build the marts directly from raw tracks and artists when no silver table is persisted.

Results match :mod:`trackmill.marts.definitions`, but the full join of credits to artists is
avoided by first filtering or pre-aggregating the tracks to what each mart needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmill.catalogue import silver
from trackmill.catalogue.artists import artist_dimension
from trackmill.catalogue.tracks import in_covered_decade, is_hit, valid_tracks
from trackmill.marts import definitions
from trackmill.marts.definitions import CORE_FEATURES, TOP_TRACKS_LIMIT
from trackmill.operators.means import group_sums, means_from_sums
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize


def audio_by_decade(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the decade mart, which only needs the number of artist rows matching each credit."""
    means = silver.decade_means(raw_tracks, artists, definitions.DECADE_FEATURES)
    return definitions.finalize_decade_mart(means.filter(in_covered_decade()))


def top_tracks(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the track mart, joining artists only to the top-ranked tracks."""
    tracks = valid_tracks(raw_tracks).select(*definitions.TOP_TRACK_INPUTS)
    top_hits = materialize(
        definitions.leading_hits(tracks, 2 * TOP_TRACKS_LIMIT), "leading-hits"
    )
    # The limit may truncate the rows of one id. Those rows rank below the mart's cutoff unless they
    # make up more than half of top_hits; only then fall back to ranking all hits.
    skewed_ids = top_hits.groupBy("id").count().filter(col("count") > TOP_TRACKS_LIMIT)
    candidates = top_hits if skewed_ids.isEmpty() else tracks.filter(is_hit())
    return definitions.top_tracks(silver.attach_artists(candidates, artists))


def genre_popularity(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the genre mart, parsing each genre list once instead of once per track."""
    sums = definitions.explode_genres(
        _sum_by_artist(raw_tracks, artists.filter(col("genres") != "[]"))
    )
    return definitions.finalize_genre_mart(
        means_from_sums(sums, ["genre"], CORE_FEATURES)
    )


def top_artists(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the artist mart, merging the sums of artist rows with the same name and metrics."""
    sums = _sum_by_artist(raw_tracks, artists.filter(col("name").isNotNull()))
    means = means_from_sums(sums, definitions.ARTIST_GRAIN, CORE_FEATURES)
    return definitions.finalize_artist_mart(means)


def _sum_by_artist(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Join credited artist rows to pre-aggregated track sums, reducing each hot key to one row."""
    sums = group_sums(
        silver.explode_credits(valid_tracks(raw_tracks)), ["artist_id"], CORE_FEATURES
    )
    return salted_join(
        artist_dimension(artists), sums, ["artist_id"], spread_by="artist_id"
    )
