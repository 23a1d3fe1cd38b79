"""Version resolution for track and artist records.

The latest version wins, and any change supersedes the initial row. Because this takes a maximum,
the result is independent of arrival order, batch boundaries and duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, struct

from trackmill.catalogue.artists import deduplicate_artists
from trackmill.catalogue.tracks import deduplicate_tracks, valid_tracks
from trackmill.operators.dedupe import latest_per_key
from trackmill.operators.metrics import is_broadcastable
from trackmill.operators.sieve import might_be_duplicate
from trackmill.schemas import ARTIST_VALUE_COLUMNS, TRACK_COLUMNS
from trackmill.sources.versioned import VersionedTables

TRACK_VERSION = ("exported_at", "delivery_id")
ARTIST_VERSION = ("changed_at", "update_id")
TRACK_VALUES = (*TRACK_COLUMNS[1:], "release_year", "decade")


def initial_tracks(
    raw_tracks: DataFrame, columns: Sequence[str] = TRACK_VALUES
) -> DataFrame:
    """Return one valid row per id from the full export, with a null version."""
    valid = valid_tracks(raw_tracks)
    if is_broadcastable(raw_tracks):
        return with_null_version(deduplicate_tracks(valid, columns))
    # Nearly all ids are unique, so their rows can skip the sort and shuffle.
    is_possible_duplicate = might_be_duplicate(raw_tracks, "id")
    unique_tracks = valid.filter(~is_possible_duplicate).select("id", *columns)
    return with_null_version(
        deduplicate_tracks(valid.filter(is_possible_duplicate), columns).unionByName(
            unique_tracks
        )
    )


def with_null_version(tracks: DataFrame) -> DataFrame:
    """Add null version columns, so that any delivery supersedes these rows."""
    null_version = {
        "delivery_id": lit(None).cast("bigint"),
        "exported_at": lit(None).cast("timestamp_ntz"),
    }
    return tracks.withColumns(null_version)


def valid_deliveries(
    deliveries: DataFrame, columns: Sequence[str] = TRACK_VALUES
) -> DataFrame:
    """Return all valid deliveries, with the same schema as :func:`initial_tracks`."""
    return valid_tracks(deliveries).select("id", *columns, "delivery_id", "exported_at")


def latest_deliveries(
    deliveries: DataFrame, columns: Sequence[str] = TRACK_VALUES
) -> DataFrame:
    """Return the latest valid delivery for each track."""
    return latest_per_key(valid_deliveries(deliveries, columns), ["id"], TRACK_VERSION)


def initial_artists(artists: DataFrame) -> DataFrame:
    """Return one row per artist id from the initial snapshot, with a null version."""
    null_version = {
        "update_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp_ntz"),
    }
    return deduplicate_artists(artists).withColumns(null_version)


def valid_artist_updates(updates: DataFrame) -> DataFrame:
    """Return updates whose id is not null, with the same schema as :func:`initial_artists`."""
    valid = updates.filter(col("id").isNotNull())
    return valid.select("id", *ARTIST_VALUE_COLUMNS, "update_id", "changed_at")


def get_track_upserts(tables: VersionedTables, deliveries: DataFrame) -> DataFrame:
    """Return the rows to upsert into the ``tracks`` table for a batch of raw deliveries."""
    stored = tables.lookup("tracks", deliveries.select("id"), with_replaced=True)
    columns = [name for name in stored.columns if name in TRACK_VALUES]
    return filter_newer_versions(
        stored, latest_deliveries(deliveries, columns), TRACK_VERSION
    )


def get_artist_upserts(tables: VersionedTables, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the ``artists`` table for a batch of updates."""
    latest = latest_per_key(valid_artist_updates(updates), ["id"], ARTIST_VERSION)
    stored = tables.lookup("artists", updates.select("id"), with_replaced=True)
    return filter_newer_versions(stored, latest, ARTIST_VERSION)


def filter_newer_versions(
    stored: DataFrame, changes: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Return the ``changes`` whose id has no equal or higher version in ``stored``.

    ``stored`` may include superseded rows: any change they reject, their replacements reject too.
    """
    # Any change supersedes an initial row, so the scan skips those rows (most of the table).
    stored_versions = stored.filter(col(version_columns[0]).isNotNull()).select(
        col("id").alias("_id"), struct(*version_columns).alias("_version")
    )
    is_stale = (col("id") == col("_id")) & (struct(*version_columns) <= col("_version"))
    return changes.join(stored_versions, is_stale, "left_anti")


def split_into_batches(
    changes: DataFrame, arrival_col: str, nb_batches: int
) -> list[DataFrame]:
    """Split a backlog into ``nb_batches`` similarly sized batches by non-null ``arrival_col``."""
    if nb_batches == 1:
        return [changes]
    quantiles = [i / nb_batches for i in range(1, nb_batches)]
    # Collect boundaries as strings, because Python would convert timestamps to the local time zone.
    boundaries = changes.agg(
        percentile_approx(arrival_col, quantiles).cast("array<string>")
    ).first()[0]
    if boundaries is None:
        return [changes] * nb_batches
    batches, remaining = [], changes
    for boundary in boundaries:
        upper_bound = lit(boundary).cast(changes.schema[arrival_col].dataType)
        batches.append(remaining.filter(col(arrival_col) <= upper_bound))
        remaining = changes.filter(col(arrival_col) > upper_bound)
    return [*batches, remaining]
