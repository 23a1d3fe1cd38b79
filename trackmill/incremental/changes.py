"""Reports on how deliveries have changed the catalogue since the initial export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    explode,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from trackmill.catalogue.silver import with_decade_rank
from trackmill.catalogue.tracks import is_hit, deduplicate_tracks, valid_tracks
from trackmill.functions.ordering import descending
from trackmill.incremental.versions import TRACK_VERSION, latest_deliveries
from trackmill.operators.dedupe import latest_per_key
from trackmill.operators.ranking import top_per_large_group
from trackmill.schemas import TRACK_COLUMNS
from trackmill.workspace import materialize

_RANKING_COLUMNS = ("popularity", "decade")


def catalogue_changes(raw_tracks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return added and changed tracks, listing the columns whose typed values changed."""
    compared_columns = TRACK_COLUMNS[1:]
    before = _prefix_columns(
        deduplicate_tracks(valid_tracks(raw_tracks), compared_columns), "old"
    )
    after = _prefix_columns(latest_deliveries(deliveries, compared_columns), "new")
    changed_columns = [
        when(~col(f"old_{name}").eqNullSafe(col(f"new_{name}")), name)
        for name in compared_columns
    ]
    is_existing = col("old_popularity").isNotNull()
    changes = after.join(before, "id", "left").select(
        "id",
        when(is_existing, "changed").otherwise("added").alias("change_type"),
        when(is_existing, concat_ws(",", *changed_columns)).alias("changed_columns"),
        "old_popularity",
        "new_popularity",
    )
    return changes.filter(~col("changed_columns").eqNullSafe(""))


def decade_rank_movers(
    raw_tracks: DataFrame, deliveries: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the tracks with the largest rank gains per decade, whether redelivered or not."""
    before = _prefix_columns(
        deduplicate_tracks(valid_tracks(raw_tracks), _RANKING_COLUMNS), "old"
    )
    has_delivery = col("delivery_id").isNotNull()
    joined = before.join(
        latest_deliveries(deliveries, _RANKING_COLUMNS), "id", "full"
    ).select(
        *before.columns,
        *(
            when(has_delivery, col(name))
            .otherwise(col(f"old_{name}"))
            .alias(f"new_{name}")
            for name in _RANKING_COLUMNS
        ),
    )
    ranked = materialize(joined, "standings")
    for state in ("old", "new"):
        ranked = with_decade_rank(
            ranked,
            f"{state}_rank",
            rank_type="bigint",
            decade=f"{state}_decade",
            popularity=f"{state}_popularity",
        )
    rank_gains = (
        ranked.withColumn("places_gained", col("old_rank") - col("new_rank"))
        .filter((col("old_decade") == col("new_decade")) & (col("places_gained") > 0))
        .withColumnRenamed("new_decade", "decade")
    )
    top_movers = top_per_large_group(
        rank_gains, ["decade"], [descending("places_gained"), "id"], limit
    )
    metric_columns = [
        "old_popularity",
        "new_popularity",
        "old_rank",
        "new_rank",
        "places_gained",
    ]
    return top_movers.select("decade", "position", "id", *metric_columns)


def decade_popularity_by_day(raw_tracks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return end-of-day track count, hit count and mean popularity per decade and receipt date.

    Uses running sums of signed deltas instead of building daily snapshots. Each change adds the
    track's new values to its new decade and subtracts its old values from its old decade.
    """
    initial_export = deduplicate_tracks(valid_tracks(raw_tracks), _RANKING_COLUMNS)
    deltas = _daily_deltas(initial_export, deliveries).unionByName(
        initial_export.select(lit(1).alias("sign"), *_RANKING_COLUMNS),
        allowMissingColumns=True,
    )
    sign = col("sign")
    by_day = Window.partitionBy("decade").orderBy(asc_nulls_first("day"))
    running_totals = deltas.groupBy("decade", "day").agg(
        F.sum(F.sum(sign)).over(by_day).alias("nb_tracks"),
        F.sum(F.sum(sign * is_hit().cast("int"))).over(by_day).alias("nb_hits"),
        F.sum(F.sum(sign * col("popularity"))).over(by_day).alias("sum_popularity"),
        lead("day").over(by_day).alias("next_change"),
    )

    def is_effective_on(day: Column) -> Column:
        has_started = col("day").isNull() | (col("day") <= day)
        return has_started & (col("next_change").isNull() | (day < col("next_change")))

    calendar = deliveries.agg(collect_set(to_date("received_at"))).scalar()
    return (
        running_totals.filter(col("nb_tracks") > 0)
        .withColumn("calendar", calendar)
        .select(
            explode(F.filter("calendar", is_effective_on)).alias("as_of_day"),
            "decade",
            "nb_tracks",
            "nb_hits",
            (col("sum_popularity") / col("nb_tracks")).alias("avg_popularity"),
        )
    )


def _daily_deltas(initial_export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the end-of-day (+1) and start-of-day (-1) state per track and day with a delivery."""
    received = valid_tracks(deliveries).select(
        "id", to_date("received_at").alias("day"), *TRACK_VERSION, *_RANKING_COLUMNS
    )
    # The window sees at most one row per track and day, however often the track was delivered.
    by_day = Window.partitionBy("id").orderBy("day")
    latest_version = F.max(
        struct(*TRACK_VERSION, struct(*_RANKING_COLUMNS).alias("standing"))
    )
    daily_states = (
        latest_per_key(received, ["id", "day"], TRACK_VERSION)
        .select("id", "day", latest_version.over(by_day)["standing"].alias("evening"))
        .withColumn("morning", lag("evening").over(by_day))
        .join(
            initial_export.select("id", struct(*_RANKING_COLUMNS).alias("exported")),
            "id",
            "left",
        )
    )
    state_by_sign = create_map(
        lit(1), "evening", lit(-1), coalesce("morning", "exported")
    )
    return (
        daily_states.select("day", explode(state_by_sign).alias("sign", "standing"))
        .filter(col("standing").isNotNull())
        .select("day", "sign", "standing.*")
    )


def _prefix_columns(tracks: DataFrame, prefix: str) -> DataFrame:
    return tracks.toDF(
        *(name if name == "id" else f"{prefix}_{name}" for name in tracks.columns)
    )
