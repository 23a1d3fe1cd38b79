"""Mart definitions and their serving sort orders.

Every sort order is total, so top-k results are deterministic. Each mart is a single aggregation
with a map-side combine, or a single top-k, over a few silver columns, and has at most 1,000 rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from trackmill.catalogue.tracks import in_covered_decade, is_hit
from trackmill.functions.lists import list_items
from trackmill.functions.ordering import Order, descending
from trackmill.operators.means import group_means, group_sums, means_from_sums
from trackmill.operators.ranking import top_rows

# Top-k limits, and the minimum silver row counts for a genre or artist to qualify.
TOP_TRACKS_LIMIT = 1000
TOP_GENRES_LIMIT = 100
TOP_ARTISTS_LIMIT = 500
MIN_GENRE_ROWS = 50
MIN_ARTIST_ROWS = 5

# Decimal places for rounding the published means.
DECIMALS = {
    "avg_popularity": 2,
    "avg_track_popularity": 2,
    "avg_danceability": 4,
    "avg_energy": 4,
    "avg_duration_sec": 2,
    "avg_tempo": 2,
}

# Output columns of the top-tracks mart, in published order.
TOP_TRACK_COLUMNS = (
    "id",
    "name",
    "popularity",
    "danceability",
    "energy",
    "tempo",
    "duration_ms",
    "decade",
    "artist_name",
    "artist_followers",
    "release_date",
)
# Track columns required to build the top-tracks mart.
TOP_TRACK_INPUTS = (
    "id_artists",
    *(name for name in TOP_TRACK_COLUMNS if "artist" not in name),
)
# Artists are grouped by these columns, not by id, so those with the same name and metrics merge.
ARTIST_GRAIN = ("artist_name", "artist_followers", "artist_popularity")
CORE_FEATURES = ("popularity", "danceability", "energy")
DECADE_FEATURES = (*CORE_FEATURES, "duration_ms", "tempo")

TRACK_ORDER = (
    descending("popularity"),
    "id",
    "artist_name",
    "artist_followers",
    "name",
    "release_date",
    "duration_ms",
    "danceability",
    "energy",
    "tempo",
)
GENRE_ORDER = (descending("avg_popularity"), "genre")
_ARTIST_TIEBREAKERS = ("artist_name", "artist_followers")


def audio_by_decade(silver: DataFrame) -> DataFrame:
    """Compute mean popularity and audio features per decade over silver rows."""
    in_range = silver.filter(in_covered_decade())
    return finalize_decade_mart(group_means(in_range, ["decade"], DECADE_FEATURES))


def finalize_decade_mart(means: DataFrame) -> DataFrame:
    """Build the decade mart from unrounded means, whether recomputed or updated incrementally."""
    in_seconds = means.withColumn("avg_duration_ms", col("avg_duration_ms") / 1000)
    return _round_means(
        in_seconds.withColumnRenamed("avg_duration_ms", "avg_duration_sec")
    )


def top_tracks(silver: DataFrame) -> DataFrame:
    """Return the most popular hits. Each of a track's silver rows is ranked separately."""
    hits = silver.filter(is_hit()).select(*TOP_TRACK_COLUMNS)
    return top_rows(hits, TRACK_ORDER, TOP_TRACKS_LIMIT)


def leading_hits(tracks: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` hits in mart order, among those with at least one silver row."""
    hits = tracks.filter(is_hit() & col("id_artists").isNotNull())
    return top_rows(hits, [descending("popularity"), "id"], limit)


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the artist's genre list into one row per ``genre``."""
    return df.withColumn("genre", explode(list_items(col("artist_genres"))))


def genre_popularity(silver: DataFrame) -> DataFrame:
    """Return the top genres by mean track popularity, among those meeting the minimum row count."""
    genre_list_sums = group_sums(silver, ["artist_genres"], CORE_FEATURES)
    return finalize_genre_mart(
        means_from_sums(explode_genres(genre_list_sums), ["genre"], CORE_FEATURES)
    )


def finalize_genre_mart(means: DataFrame) -> DataFrame:
    """Build the genre mart from the unrounded means of all genres, rounding before ranking."""
    qualified = _round_means(means.filter(col("nb_tracks") >= MIN_GENRE_ROWS))
    return top_rows(qualified, GENRE_ORDER, TOP_GENRES_LIMIT)


def top_artists(silver: DataFrame) -> DataFrame:
    """Return the most popular named artists meeting the minimum row count, with track averages."""
    named_artists = silver.filter(col("artist_name").isNotNull())
    return finalize_artist_mart(group_means(named_artists, ARTIST_GRAIN, CORE_FEATURES))


def finalize_artist_mart(
    means: DataFrame, ties: Order = _ARTIST_TIEBREAKERS
) -> DataFrame:
    """Build the artist mart from the unrounded means of all artists with a non-null name."""
    qualified = means.filter(col("nb_tracks") >= MIN_ARTIST_ROWS)
    mart = _round_means(
        qualified.withColumnRenamed("avg_popularity", "avg_track_popularity")
    )
    return top_rows(mart, (descending("artist_popularity"), *ties), TOP_ARTISTS_LIMIT)


def _round_means(means: DataFrame) -> DataFrame:
    columns = [name for name in means.columns if name in DECIMALS]
    return means.withColumns({name: F.round(name, DECIMALS[name]) for name in columns})


@dataclass(frozen=True)
class Mart:
    """A published table's name, the function that builds it from silver, and its pagination order."""

    table: str
    build: Callable[[DataFrame], DataFrame]
    serving_order: Order


AUDIO_BY_DECADE = Mart("dm_audio_by_decade", audio_by_decade, ("decade",))
TOP_TRACKS = Mart("dm_top_tracks", top_tracks, TRACK_ORDER)
GENRE_POPULARITY = Mart("dm_genre_popularity", genre_popularity, GENRE_ORDER)
# Pagination sorts null popularity first to match descending order in the serving database.
TOP_ARTISTS = Mart(
    "dm_top_artists",
    top_artists,
    (descending("artist_popularity", nulls_first=True), *_ARTIST_TIEBREAKERS),
)
MARTS = {
    mart.table: mart
    for mart in (AUDIO_BY_DECADE, TOP_TRACKS, GENRE_POPULARITY, TOP_ARTISTS)
}
