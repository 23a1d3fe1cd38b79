"""DataFrames shaped for each dashboard chart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    xxhash64,
)

from trackmill.catalogue.features import filter_valid_audio_features
from trackmill.catalogue.tracks import (
    MAX_POPULARITY,
    in_covered_decade,
    is_hit,
    deduplicate_tracks,
)
from trackmill.functions.numbers import bucketize_unit_interval
from trackmill.functions.ordering import to_sort_columns
from trackmill.marts.definitions import (
    AUDIO_BY_DECADE,
    GENRE_POPULARITY,
    TOP_ARTISTS,
    TOP_TRACKS,
    Mart,
)
from trackmill.operators.ranking import top_per_large_group, top_rows
from trackmill.serving.pages import MAX_PAGE_SIZE
from trackmill.sources.stores import Store


def dashboard(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """Return each published mart's chart data (at most 300 rows), keyed by chart name."""
    return {
        "decade_trend": decade_trend(store.read(spark, AUDIO_BY_DECADE.table)),
        "genre_bars": genre_bars(store.read(spark, GENRE_POPULARITY.table)),
        "track_scatter": track_scatter(store.read(spark, TOP_TRACKS.table)),
        "artist_board": artist_board(store.read(spark, TOP_ARTISTS.table)),
    }


def decade_trend(audio_by_decade: DataFrame) -> DataFrame:
    """Unpivot one page of the decade mart, scaling popularity to the features' 0-1 range."""
    decades = top_rows(audio_by_decade, AUDIO_BY_DECADE.serving_order, MAX_PAGE_SIZE)
    scaled = decades.withColumn(
        "avg_popularity", col("avg_popularity") / MAX_POPULARITY
    )
    value_columns = ["avg_popularity", "avg_danceability", "avg_energy"]
    return scaled.unpivot("decade", value_columns, "variable", "value")


def genre_bars(genre_popularity: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most popular genres, with average danceability for the bar colour."""
    columns = ["genre", "avg_popularity", "avg_danceability"]
    return _select_top_rows(genre_popularity, GENRE_POPULARITY, limit, columns)


def track_scatter(top_tracks: DataFrame, limit: int = MAX_PAGE_SIZE) -> DataFrame:
    """Return the most popular track-artist rows as scatter points with size, colour and label."""
    columns = ["danceability", "energy", "popularity", "decade", "name", "artist_name"]
    return _select_top_rows(top_tracks, TOP_TRACKS, limit, columns)


def artist_board(top_artists: DataFrame, limit: int = 20) -> DataFrame:
    """Return the artist leaderboard in the mart's serving order."""
    columns = [
        "artist_name",
        "artist_popularity",
        "artist_followers",
        "nb_tracks",
        "avg_track_popularity",
    ]
    return _select_top_rows(top_artists, TOP_ARTISTS, limit, columns)


def build_density_grid(valid_tracks: DataFrame, num_bins: int = 20) -> DataFrame:
    """Bin tracks by decade, danceability and energy so one chart can cover the whole catalogue."""
    return (
        filter_valid_audio_features(valid_tracks)
        .groupBy(
            "decade",
            bucketize_unit_interval(col("danceability"), num_bins).alias("dance_cell"),
            bucketize_unit_interval(col("energy"), num_bins).alias("energy_cell"),
        )
        .agg(
            count("*").alias("nb_tracks"),
            count_if(is_hit()).alias("nb_hits"),
            avg("popularity").alias("avg_popularity"),
        )
    )


def sample_by_decade(
    valid_tracks: DataFrame, per_decade: int = 200, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_decade`` tracks from each decade.

    ``weight`` is the number of tracks that a sampled row represents. Sampling uses a hash of the
    seed and id, so it does not depend on the order or partitioning of the input.
    """
    columns = ["decade", "name", "popularity", "danceability", "energy"]
    tracks = deduplicate_tracks(valid_tracks, columns).filter(in_covered_decade())
    hashed = tracks.withColumn("lot", xxhash64(lit(seed), "id"))
    sampled = top_per_large_group(hashed, ["decade"], ["lot", "id"], per_decade)
    weight = count("*") / least(count("*"), lit(per_decade))
    weights = tracks.groupBy("decade").agg(weight.alias("weight"))
    return sampled.join(weights, "decade").select("id", *columns, "weight")


def _select_top_rows(
    df: DataFrame, mart: Mart, limit: int, columns: list[str]
) -> DataFrame:
    position = row_number().over(Window.orderBy(*to_sort_columns(mart.serving_order)))
    return top_rows(df, mart.serving_order, limit).select(
        position.alias("position"), *columns
    )
