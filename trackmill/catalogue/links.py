"""Track-artist and artist-genre link tables, built by exploding list columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    sort_array,
)

from trackmill.catalogue.artists import artist_dimension
from trackmill.catalogue.tracks import deduplicate_tracks
from trackmill.functions.lists import list_items, split_list
from trackmill.operators.skew import HotKeys, many_to_many_join, salted_join
from trackmill.workspace import materialize


def explode_credit_items(valid_df: DataFrame) -> DataFrame:
    """Explode artist lists with 1-based positions, dropping empty items but keeping duplicates."""
    exploded = valid_df.select(
        "id", posexplode(split_list(col("id_artists"))).alias("place", "artist_id")
    )
    return exploded.filter(col("artist_id") != "").select(
        "id", "artist_id", (col("place") + 1).alias("credit_position")
    )


def track_credits(valid_df: DataFrame) -> DataFrame:
    """Return one row per track id and credited artist, with the minimum credit position."""
    grouped = explode_credit_items(valid_df).groupBy("id", "artist_id")
    return grouped.agg(F.min("credit_position").alias("credit_position"))


def credits_by_track(valid_df: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return :func:`track_credits` and its hot keys: tracks with too many credits for one task.

    If there are no hot keys, the credits are partitioned by track id, so deduplication and
    downstream per-track operations share a single shuffle.
    """
    hot_keys = HotKeys(explode_credit_items(valid_df), "id")
    tracks = valid_df.select("id", "id_artists")
    return (
        track_credits(tracks if hot_keys.hashes else tracks.repartition("id")),
        hot_keys,
    )


def has_several_artists() -> Column:
    """Return an aggregate that checks whether a track's rows credit multiple distinct artists."""
    artist_ids = list_items(col("id_artists"))
    return F.min(array_min(artist_ids)) < F.max(array_max(artist_ids))


def credited_tracks(
    valid_df: DataFrame, columns: Sequence[str], **totals: Column
) -> DataFrame:
    """Return one row per track id and credited artist, with :func:`deduplicate_tracks` columns."""
    return join_track_credits(valid_df, deduplicate_tracks(valid_df, columns, **totals))


def join_track_credits(valid_df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Inner-join the distinct credits to ``tracks``, which must have one row per id."""
    credits = explode_credit_items(valid_df).drop("credit_position")
    # Deduplicate after the join to reuse its partitioning.
    joined = salted_join(
        credits, tracks, ["id"], spread_by="artist_id", hot=HotKeys(valid_df, "id")
    )
    return joined.distinct()


def with_artist_names(
    chart: DataFrame, valid_df: DataFrame, artists: DataFrame
) -> DataFrame:
    """Add sorted, distinct ``artist_names`` (or null) to a materialized ``chart`` of track ids."""
    credits = track_credits(
        salted_join(valid_df, chart.select("id"), ["id"], spread_by="id_artists")
    )
    credits = materialize(credits, "chart-credits")
    names = artist_dimension(artists).select("artist_id", "artist_name").dropna()
    names_by_track = (
        many_to_many_join(names, credits, ["artist_id"], spread_by="artist_name")
        .groupBy("id")
        .agg(
            array_join(sort_array(collect_set("artist_name")), "; ").alias(
                "artist_names"
            )
        )
    )
    return chart.join(names_by_track, "id", "left")


def artist_genres(artists: DataFrame) -> DataFrame:
    """Return the distinct (artist id, genre) pairs across all artist rows."""
    genre = explode(list_items(col("genres")))
    artists_with_id = artists.filter(col("id").isNotNull())
    return artists_with_id.select(
        col("id").alias("artist_id"), genre.alias("genre")
    ).distinct()


def artist_genre_links(artists: DataFrame) -> DataFrame:
    """Return :func:`artist_genres` with each artist's genre count."""
    links = artist_genres(artists)
    counts = links.groupBy("artist_id").agg(count("*").cast("int").alias("nb_genres"))
    return salted_join(
        links, counts, ["artist_id"], spread_by="genre", hot=HotKeys(artists, "id")
    )
