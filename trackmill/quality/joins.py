"""Reports on rows that are dropped, duplicated or merged when tracks are joined to artists.

Both sides are pre-aggregated by artist id before the join, so no report has to build the silver
rows it describes, and each hot key is reduced to one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from trackmill.catalogue.artists import artist_dimension
from trackmill.catalogue.links import track_credits
from trackmill.catalogue.silver import explode_credits
from trackmill.marts.definitions import ARTIST_GRAIN
from trackmill.operators.skew import HotKeys, salted_join


def reconcile_layers(valid_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Reconcile row counts per decade: silver = valid - lost + extra items + extra matches."""
    track_counts = valid_df.groupBy("decade").agg(
        count("*").alias("nb_valid"),
        count_distinct("id").alias("nb_ids"),
        count_if(col("id_artists").isNull()).alias("nb_lost"),
    )
    matches = (
        artist_dimension(artists)
        .groupBy("artist_id")
        .agg(count("*").alias("nb_matches"))
    )
    num_credits = col("nb_credits")
    num_matches = col("nb_matches")
    credit_counts = (
        _count_credits(valid_df, "decade")
        .join(matches, "artist_id", "left")
        .groupBy(col("decade").alias("item_decade"))
        .agg(
            F.sum(num_credits).alias("nb_items"),
            F.sum(num_credits * coalesce(num_matches, lit(1))).alias("nb_silver"),
            F.sum(when(num_matches.isNull(), num_credits)).alias("nb_unmatched"),
        )
    )
    return (
        track_counts.join(
            credit_counts, col("decade").eqNullSafe(col("item_decade")), "left"
        )
        .fillna(0, ["nb_items", "nb_silver", "nb_unmatched"])
        .select(
            *track_counts.columns,
            (col("nb_items") - col("nb_valid") + col("nb_lost")).alias(
                "nb_extra_items"
            ),
            (col("nb_silver") - col("nb_items")).alias("nb_extra_matches"),
            "nb_silver",
            "nb_unmatched",
        )
    )


def find_unmatched_credits(
    valid_df: DataFrame, artists: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find credited ids missing from the artist table, with the time of their first update."""
    credited = (
        track_credits(valid_df)
        .groupBy("artist_id")
        .agg(
            count("*").alias("nb_tracks"),
            count_if(col("credit_position") == 1).alias("nb_lead_tracks"),
        )
    )
    artist_id = col("id").alias("artist_id")
    known_ids = artists.groupBy(artist_id).agg(lit(True).alias("is_known"))
    first_updates = updates.groupBy(artist_id).agg(
        F.min("changed_at").alias("first_update_at")
    )
    # Spark would push an anti join below the aggregation, where artist ids are still skewed.
    unmatched = credited.join(known_ids, "artist_id", "left").filter(
        col("is_known").isNull()
    )
    return unmatched.drop("is_known").join(first_updates, "artist_id", "left")


def find_duplicate_artist_ids(valid_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Find duplicate artist ids and count the silver rows they add through join fan-out."""
    dimension = artist_dimension(artists).dropna(subset="artist_id")
    duplicates = (
        dimension.groupBy(*dimension.columns)
        .count()
        .groupBy("artist_id")
        .agg(F.sum("count").alias("nb_rows"), count("*").alias("nb_versions"))
        .filter(col("nb_rows") > 1)
    )
    return (
        duplicates.join(_count_credits(valid_df), "artist_id", "left")
        .fillna(0, "nb_credits")
        .withColumn("nb_extra_rows", col("nb_credits") * (col("nb_rows") - 1))
    )


def find_artist_name_collisions(valid_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Find distinct credited ids that share an artist mart row because name and metrics match."""
    named = artist_dimension(artists).dropna(subset="artist_name")
    keyed = named.select(struct(*ARTIST_GRAIN).alias("grain"), "artist_id")
    row_counts = keyed.groupBy("grain", "artist_id").count()
    hot_ids = HotKeys(artists, "id")
    members = salted_join(
        row_counts,
        _count_credits(valid_df),
        ["artist_id"],
        spread_by="grain",
        hot=hot_ids,
    ).select(
        "grain", "artist_id", (col("count") * col("nb_credits")).alias("nb_tracks")
    )
    collisions = (
        members.groupBy("grain")
        .agg(count("*").alias("nb_ids"), F.sum("nb_tracks").alias("nb_group_tracks"))
        .filter(col("nb_ids") > 1)
    )
    hot_grains = HotKeys(keyed, "grain")
    return salted_join(
        members, collisions, ["grain"], spread_by="artist_id", hot=hot_grains
    ).select("grain.*", "artist_id", "nb_ids", "nb_tracks", "nb_group_tracks")


def _count_credits(valid_df: DataFrame, *keys: str) -> DataFrame:
    return (
        explode_credits(valid_df)
        .groupBy(*keys, "artist_id")
        .agg(count("*").alias("nb_credits"))
    )
