"""Silver layer: one row per valid track row, credited artist and matching artist row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    raise_error,
)

from trackmill.catalogue.artists import artist_dimension
from trackmill.catalogue.tracks import valid_tracks
from trackmill.functions.lists import split_list
from trackmill.operators.means import group_means, group_sums, means_from_sums
from trackmill.operators.metrics import is_broadcastable
from trackmill.operators.skew import HotKeys, many_to_many_join, salted_join
from trackmill.workspace import materialize

SUMMARY_FEATURES = ("popularity", "danceability", "energy")


def credited_artist_ids() -> Column:
    """Parse a track's artist ids for silver, keeping empty and duplicate items."""
    return split_list(col("id_artists"))


def explode_credits(tracks: DataFrame) -> DataFrame:
    """Explode tracks to one row per listed ``artist_id``; a null list produces no rows."""
    return tracks.withColumn("artist_id", explode(credited_artist_ids()))


def find_hot_artists(tracks: DataFrame) -> HotKeys:
    """Find the most credited artist ids. Raw tracks also work and require only one column."""
    return HotKeys(tracks, explode(credited_artist_ids()))


def silver_rows(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build unranked silver rows from raw tracks."""
    return attach_artists(
        valid_tracks(raw_tracks), artists, find_hot_artists(raw_tracks)
    )


def attach_artists(
    tracks: DataFrame, artists: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each track to its credited artists, without deduplicating."""
    return join_artists(explode_credits(tracks), artists, hot_keys)


def join_artists(
    credits: DataFrame, artists: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join credits to all matching artist rows on ``artist_id``."""
    dimension = artist_dimension(artists).filter(col("artist_id").isNotNull())
    if not is_broadcastable(dimension) and is_broadcastable(credits):
        # A left join cannot broadcast its left side, so prefilter to avoid shuffling every artist.
        dimension = dimension.join(credits, "artist_id", "left_semi")
    return many_to_many_join(
        credits, dimension, ["artist_id"], "left", spread_by="id", hot=hot_keys
    )


def repeated_artists(artists: DataFrame) -> DataFrame:
    """Return each duplicated ``artist_id`` with its row count as ``weight``."""
    counts = artists.groupBy(col("id").alias("artist_id")).agg(
        count("*").alias("weight")
    )
    duplicates = counts.filter(col("weight") > 1)
    # Materialize so that the actual size is known before a join is planned.
    return (
        duplicates
        if is_broadcastable(duplicates)
        else materialize(duplicates, "repeated-artists")
    )


def with_credit_weights(
    credits: DataFrame, weights: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``weight``, the number of rows :func:`join_artists` would produce for each credit.

    The weight is 1 except for :func:`repeated_artists`. There are usually few of those, in which
    case the credits are not shuffled.
    """
    weighted = salted_join(
        credits, weights, ["artist_id"], "left", spread_by="id", hot=hot_keys
    )
    return weighted.fillna(1, "weight")


def with_decade_rank(
    df: DataFrame,
    rank_column: str = "rank_in_decade",
    *,
    rank_type: str = "int",
    decade: str = "decade",
    popularity: str = "popularity",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each row's SQL ``RANK`` by descending popularity per decade, including the null decade.

    A window partitioned by decade would sort the whole table in about a dozen tasks. Instead, ranks
    are computed on a histogram and joined back, so the rows are neither shuffled nor sorted. The
    histogram is safe to broadcast: four-character years give at most 1,100 decades, and there are
    101 valid popularity values. Pass ``counts`` (decade, popularity, row count) if the histogram
    can be computed more cheaply elsewhere.

    A rank that overflows ``rank_type`` fails the job; use ``bigint`` for decades with more than two
    billion rows.
    """
    if counts is None:
        counts = df.groupBy(decade, popularity).count()
    decade_window = Window.partitionBy("_decade").orderBy(desc_nulls_last("_score"))
    rank = F.sum("count").over(decade_window) - col("count") + 1
    overflow_error = raise_error(
        f"{rank_column} does not fit {rank_type}; use the rank type bigint"
    )
    ranks = counts.toDF("_decade", "_score", "count").select(
        "_decade",
        "_score",
        coalesce(rank.try_cast(rank_type), overflow_error).alias(rank_column),
    )
    join_condition = col(decade).eqNullSafe(col("_decade")) & (
        col(popularity) == col("_score")
    )
    return df.join(broadcast(ranks), join_condition, "left").drop("_decade", "_score")


def ranked_silver(
    raw_tracks: DataFrame, artists: DataFrame, rank_type: str = "int"
) -> DataFrame:
    """Build silver rows with ``rank_in_decade``, joining the artist dimension only once."""
    hot_keys = find_hot_artists(raw_tracks)
    histogram = score_histogram(credit_scores(raw_tracks), artists, hot_keys)
    counts = histogram.select("decade", "popularity", "nb_tracks")
    silver = attach_artists(valid_tracks(raw_tracks), artists, hot_keys)
    return with_decade_rank(silver, rank_type=rank_type, counts=counts)


def credit_scores(raw_tracks: DataFrame) -> DataFrame:
    """Project valid credits to the columns needed for ranks and summaries, with ``id`` hashed."""
    credits = explode_credits(valid_tracks(raw_tracks))
    return credits.select(
        F.hash("id").alias("id"), "artist_id", "decade", *SUMMARY_FEATURES
    )


def score_histogram(
    scores: DataFrame, artists: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute silver row counts and feature sums by decade and popularity."""
    weighted = with_credit_weights(scores, repeated_artists(artists), hot_keys)
    return group_sums(weighted, ["decade", "popularity"], SUMMARY_FEATURES, "weight")


def decade_summary(silver: DataFrame) -> DataFrame:
    """Compute unrounded feature means per decade, including null and implausible decades."""
    return group_means(silver, ["decade"], SUMMARY_FEATURES)


def decade_means(
    raw_tracks: DataFrame,
    artists: DataFrame,
    features: Sequence[str] = SUMMARY_FEATURES,
) -> DataFrame:
    """Compute :func:`decade_summary` for any ``features`` without building the silver rows."""
    credits = explode_credits(valid_tracks(raw_tracks))
    hot_keys = find_hot_artists(raw_tracks)
    weighted = with_credit_weights(credits, repeated_artists(artists), hot_keys)
    return means_from_sums(
        group_sums(weighted, ["decade"], features, "weight"), ["decade"], features
    )
