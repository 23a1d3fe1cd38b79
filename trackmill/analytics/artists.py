"""Analytics by artist id: career summaries, rankings and catalogue share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    get,
    sort_array,
    struct,
    transform,
    when,
)

from trackmill.catalogue.links import (
    artist_genres,
    explode_credit_items,
    credited_tracks,
    has_several_artists,
    with_artist_names,
)
from trackmill.catalogue.silver import with_decade_rank
from trackmill.catalogue.tracks import in_covered_decade, is_hit, deduplicate_tracks
from trackmill.functions.ordering import descending
from trackmill.operators.ranking import top_per_large_group
from trackmill.workspace import materialize


def summarize_careers(valid_tracks: DataFrame) -> DataFrame:
    """Summarize each credited artist's tracks, hits, top track, active years and longest gap."""
    columns = ["popularity", "release_year", "decade"]
    top_track = F.min(struct(-col("popularity"), "id"))
    # Years have four digits, so the collected set stays small regardless of the track count.
    years = sort_array(collect_set(when(in_covered_decade(), col("release_year"))))
    gaps = transform("years", lambda year, index: year - get("years", index - 1))
    year_stats = {
        "first_year": array_min("years"),
        "last_year": array_max("years"),
        "longest_gap": array_max(gaps),
    }
    return (
        credited_tracks(valid_tracks, columns, is_shared=has_several_artists())
        .groupBy("artist_id")
        .agg(
            count("*").alias("nb_tracks"),
            count_if(is_hit()).alias("nb_hits"),
            count_if("is_shared").alias("nb_shared"),
            avg("popularity").alias("avg_popularity"),
            top_track["id"].alias("best_track_id"),
            years.alias("years"),
        )
        .withColumns(year_stats)
        .drop("years")
    )


def rank_artists_by_genre(
    valid_tracks: DataFrame, artists: DataFrame, limit: int = 10, min_tracks: int = 5
) -> DataFrame:
    """Return the top artists in each genre by average track popularity."""
    artist_stats = (
        credited_tracks(valid_tracks, ["popularity"])
        .groupBy("artist_id")
        .agg(
            count("*").alias("nb_tracks"),
            avg("popularity").alias("avg_track_popularity"),
        )
        .filter(col("nb_tracks") >= min_tracks)
    )
    order = [descending("avg_track_popularity"), descending("nb_tracks"), "artist_id"]
    candidates = artist_genres(artists).join(artist_stats, "artist_id")
    top_artists = top_per_large_group(candidates, ["genre"], order, limit)
    return top_artists.select("genre", "position", *artist_stats.columns)


def decade_charts(
    valid_tracks: DataFrame, artists: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return each decade's most popular tracks, including ties, with all their artist names."""
    tracks = deduplicate_tracks(valid_tracks, ["name", "popularity", "decade"]).filter(
        in_covered_decade()
    )
    ranked = with_decade_rank(tracks, "track_rank").filter(
        col("track_rank") <= max_rank
    )
    chart = with_artist_names(
        materialize(ranked, "decade-charts"), valid_tracks, artists
    )
    return chart.select(
        "decade", "track_rank", "id", "name", "popularity", "artist_names"
    )


def find_frequent_artists(
    valid_tracks: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return artists with at least ``min_share`` of all credits, with their counts and the total.

    A frequent-items sketch yields up to ``2 / min_share`` candidates with no false negatives. A
    second pass counts only those candidates, so the long tail of artists is never shuffled.
    """
    credits = explode_credit_items(valid_tracks)
    candidates = credits.freqItems(["artist_id"], min_share / 2).first()[0]
    candidate_id = when(col("artist_id").isin(candidates), col("artist_id"))
    credit_counts = credits.groupBy(candidate_id.alias("artist_id")).agg(
        count("*").alias("approx_credits"),
        F.sum(count("*")).over(Window.partitionBy()).alias("total_credits"),
    )
    meets_min_share = col("approx_credits") / col("total_credits") >= min_share
    return credit_counts.filter(col("artist_id").isNotNull() & meets_min_share)
