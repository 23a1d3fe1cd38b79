"""Genre analytics: trends over time, reach and co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from trackmill.catalogue.links import (
    artist_genres,
    join_track_credits,
    has_several_artists,
)
from trackmill.catalogue.tracks import in_covered_decade, deduplicate_tracks
from trackmill.marts.definitions import explode_genres
from trackmill.operators.sets import pairs_within_groups
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize

# 2^14 HyperLogLog registers give a relative error of about 0.8 percent.
_SKETCH_BITS = 14


def share_by_decade(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each genre's share of tracks per decade, along with its previous-decade share."""
    tracks = materialize(
        _track_popularity(valid_tracks).filter(in_covered_decade()), "standings"
    )
    partial_counts = _partial_genre_counts(
        join_track_credits(valid_tracks, tracks), artist_genres(artists)
    )
    genre_stats = partial_counts.groupBy("decade", "genre").agg(*_track_aggregates())
    decade_counts = tracks.groupBy("decade").agg(count("*").alias("nb_decade_tracks"))
    previous_share_defaults = decade_counts.select(col("decade") + 10, lit(0.0)).toDF(
        "decade", "no_share"
    )
    previous_decade_window = (
        Window.partitionBy("genre").orderBy("decade").rangeBetween(-10, -10)
    )
    return (
        genre_stats.join(decade_counts, "decade")
        .join(previous_share_defaults, "decade", "left")
        .withColumn("share", col("nb_tracks") / col("nb_decade_tracks"))
        .withColumn(
            "previous_share",
            coalesce(F.max("share").over(previous_decade_window), "no_share"),
        )
        .drop("nb_decade_tracks", "no_share")
    )


def decade_totals(valid_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute exact distinct track and artist counts by genre and decade, with all subtotals."""
    genres = artist_genres(artists)
    # Add a null genre per artist to represent "all genres" and produce the cross-genre subtotals.
    genres = genres.unionByName(
        genres.select("artist_id").distinct(), allowMissingColumns=True
    )
    is_all_genres = col("genre").isNull()
    is_all_decades = grouping("decade") == 1
    grain = (
        when(is_all_genres & is_all_decades, "total")
        .when(is_all_genres, "decade")
        .when(is_all_decades, "genre")
        .otherwise("genre_decade")
    )
    return (
        _partial_genre_counts(
            join_track_credits(valid_tracks, _track_popularity(valid_tracks)), genres
        )
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(
            grain.alias("grain"),
            count_distinct("artist_id").alias("nb_artists"),
            *_track_aggregates(),
        )
        .select("grain", "genre", "decade", "nb_tracks", "nb_artists", "avg_popularity")
    )


def reach(silver: DataFrame) -> DataFrame:
    """Count silver rows and estimate distinct tracks and artists for each genre."""

    def estimate_distinct(column: str) -> Column:
        # Hash the id first: the sketch ignores empty strings, which are valid ids.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _SKETCH_BITS))

    return (
        explode_genres(silver)
        .groupBy("genre")
        .agg(
            count("*").alias("nb_rows"),
            estimate_distinct("id").alias("approx_tracks"),
            estimate_distinct("artist_id").alias("approx_artists"),
        )
    )


def cooccurrence(artists: DataFrame) -> DataFrame:
    """Compute the shared artist count, Jaccard index and lift for each co-occurring genre pair."""
    genre_links = materialize(artist_genres(artists), "genre-links")
    pairs = (
        pairs_within_groups(genre_links, "artist_id", "genre")
        .filter(col("genre") < col("partner"))
        .groupBy(col("genre").alias("genre_a"), col("partner").alias("genre_b"))
        .agg(count("*").alias("nb_artists"))
    )
    genre_sizes = genre_links.groupBy("genre").count()
    total_artists = genre_links.agg(count_distinct("artist_id")).scalar()
    overlap = col("nb_artists")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        pairs.join(genre_sizes.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_sizes.toDF("genre_b", "size_b"), "genre_b")
        .select(
            *pairs.columns,
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
            (
                overlap.cast("double")
                * total_artists
                / (size_a.cast("double") * size_b)
            ).alias("lift"),
        )
    )


def _track_popularity(valid_tracks: DataFrame) -> DataFrame:
    return deduplicate_tracks(
        valid_tracks, ["decade", "popularity"], is_shared=has_several_artists()
    )


def _partial_genre_counts(credits: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute partial aggregates by ``genre`` and ``decade``, counting each track once per genre.

    Solo tracks are pre-aggregated into one row per genre for every ``artist_id`` active in the
    decade. Only multi-artist tracks can match a genre twice, so only they are deduplicated at
    track level; their rows have a null ``artist_id``.
    """
    credits = materialize(credits, "credits")
    solo_popularity = when(~col("is_shared"), col("popularity"))
    by_artist = credits.groupBy("artist_id", "decade").agg(
        count(solo_popularity).alias("nb_tracks"),
        F.sum(solo_popularity).alias("sum_popularity"),
    )
    by_track = (
        salted_join(credits.filter("is_shared"), genres, ["artist_id"], spread_by="id")
        .select("id", "genre", "decade", col("popularity").alias("sum_popularity"))
        .distinct()
        .withColumn("nb_tracks", lit(1))
    )
    return by_artist.join(genres, "artist_id").unionByName(
        by_track, allowMissingColumns=True
    )


def _track_aggregates() -> list[Column]:
    """Return track count and mean popularity aggregates over :func:`_partial_genre_counts`."""
    nb_tracks = F.sum("nb_tracks")
    avg_popularity = F.sum("sum_popularity") / nb_tracks
    return [nb_tracks.alias("nb_tracks"), avg_popularity.alias("avg_popularity")]
