"""Artist history (SCD Type 2) and point-in-time lookups as of each track's export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, explode, lit, struct

from trackmill.catalogue.tracks import valid_tracks
from trackmill.functions.lists import list_items
from trackmill.incremental.versions import valid_artist_updates, initial_artists
from trackmill.operators.asof import as_of_join
from trackmill.operators.dedupe import latest_per_key
from trackmill.operators.running import (
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)
from trackmill.plans.job import job
from trackmill.schemas import ARTIST_VALUE_COLUMNS
from trackmill.sources.stores import Store
from trackmill.workspace import materialize

HISTORY_TABLE = "artist_history"


def artist_history(artists: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per artist and period of unchanged values, without gaps or overlaps.

    ``valid_from`` is null for an initial row; ``valid_to`` is exclusive and null for the current
    row. Late-arriving updates are ordered by ``changed_at``; the highest ``update_id`` wins ties.
    """
    latest = latest_per_key(
        valid_artist_updates(updates), ["id", "changed_at"], ["update_id"]
    )
    values = struct(*ARTIST_VALUE_COLUMNS)
    candidates = (
        initial_artists(artists)
        .unionByName(latest)
        .select("id", col("changed_at").alias("valid_from"), values.alias("row"))
    )
    window_keys = (["id"], ["valid_from"])
    with_previous = with_running_aggregates(
        candidates,
        *window_keys,
        previous=RunningAggregate(F.max, struct("valid_from", "row")),
    )
    changes = with_previous.filter(~col("row").eqNullSafe(col("previous.row"))).drop(
        "previous"
    )
    periods = with_running_aggregates(
        materialize(changes, "artist-changes"),
        *window_keys,
        nb_earlier=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, "valid_from", WindowFrame.AFTER),
    )
    return periods.select(
        "id",
        (coalesce("nb_earlier", lit(0)) + 1).cast("int").alias("version_no"),
        "row.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def store_artist_history(
    artists: DataFrame, updates: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the history table in ``store`` and return it."""
    with job("artist history", store=store):
        store.replace(HISTORY_TABLE, artist_history(artists, updates))
        return store.read(artists.sparkSession, HISTORY_TABLE)


def credits_as_of_export(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Return each valid delivery's distinct artists, with their attributes as of export time."""
    credits = (
        valid_tracks(deliveries)
        .select("delivery_id", "id", "exported_at", "popularity", "id_artists")
        .distinct()
        .withColumn("artist_id", explode(array_distinct(list_items(col("id_artists")))))
    )
    column_mapping = {name: f"artist_{name}" for name in ("id", *ARTIST_VALUE_COLUMNS)}
    versions = history.drop("valid_to", "is_current").withColumnsRenamed(column_mapping)
    enriched = as_of_join(
        credits,
        versions,
        "artist_id",
        "exported_at",
        "valid_from",
        spread_by="delivery_id",
    )
    artist_columns = [column_mapping[name] for name in ARTIST_VALUE_COLUMNS]
    return enriched.select(
        "delivery_id",
        "artist_id",
        "id",
        "exported_at",
        "popularity",
        *artist_columns,
        "version_no",
    )
