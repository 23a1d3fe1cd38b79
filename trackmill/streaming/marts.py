"""Marts updated incrementally from the delivery stream, using only each track's latest version.

Updates are idempotent: a batch replayed after a restart has no versions newer than the stored ones.
If a ``store`` is provided, the mart also overwrites its serving table after every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from trackmill.catalogue.silver import (
    attach_artists,
    credited_artist_ids,
    repeated_artists,
    with_credit_weights,
)
from trackmill.catalogue.tracks import (
    in_covered_decade,
    is_hit,
    deduplicate_tracks,
    valid_tracks,
)
from trackmill.incremental import versions
from trackmill.marts import definitions
from trackmill.operators.means import AdditiveTotals
from trackmill.sources.stores import Store
from trackmill.sources.versioned import VersionedTables
from trackmill.streaming.landing import Landing
from trackmill.workspace import materialize, materialize_with_count

_DECADE_TOTALS = AdditiveTotals(definitions.DECADE_FEATURES)
TOP_TRACKS_BUFFER_SIZE = 3 * definitions.TOP_TRACKS_LIMIT


class LiveDecadeMart:
    """The audio-by-decade mart of all delivered tracks, stored under ``root``.

    Each batch adds its latest versions to the decade totals and subtracts those they supersede. Each
    track is stored with its silver row count, so its contribution can be retracted exactly.
    """

    def __init__(
        self, spark: SparkSession, root: str, store: Store | None = None
    ) -> None:
        self.tables = VersionedTables(
            spark, root, {"tracks": "id", "totals": None, "mart": None}
        )
        self.store = store

    def follow(self, landing: Landing, artists_df: DataFrame) -> StreamingQuery:
        """Update the mart after each batch of deliveries, starting from an empty catalogue."""
        duplicate_artists_df = repeated_artists(artists_df)
        return landing.feed(
            self.tables.spark,
            lambda batch_df: self._apply(batch_df, duplicate_artists_df),
        )

    def read(self) -> DataFrame:
        """Read the mart as of the last committed batch."""
        return self.tables.read("mart")

    def _apply(self, deliveries_df: DataFrame, duplicate_artists_df: DataFrame) -> None:
        columns = ["id_artists", "decade", *definitions.DECADE_FEATURES]
        latest_df = versions.latest_deliveries(deliveries_df, columns)
        has_state = self.tables.exists()
        if has_state:
            existing_df = self.tables.lookup(
                "tracks", deliveries_df.select("id"), with_replaced=True
            )
            latest_df = versions.filter_newer_versions(
                existing_df, latest_df, versions.TRACK_VERSION
            )
        # A version without an artist list has zero weight, but still supersedes the previous version.
        credits_df = latest_df.withColumn(
            "artist_id", explode_outer(credited_artist_ids())
        )
        weight = when(col("artist_id").isNotNull(), col("weight")).otherwise(0)
        weighted_df = (
            with_credit_weights(credits_df, duplicate_artists_df)
            .groupBy(*latest_df.drop("id_artists").columns)
            .agg(F.sum(weight).alias("weight"))
        )
        with self.tables.new_version() as version:
            [upserted_df] = version.write(tracks=weighted_df)
            partial_totals = [self._totals(upserted_df, 1)]
            if has_state:
                superseded_df = self.tables.lookup("tracks", upserted_df.select("id"))
                partial_totals += [
                    self.tables.read("totals"),
                    self._totals(superseded_df, -1),
                ]
            [totals_df] = version.write(
                totals=_DECADE_TOTALS.summed(["decade"], *partial_totals)
            )
            means_df = _DECADE_TOTALS.means(totals_df, ["decade"])
            version.write(mart=definitions.finalize_decade_mart(means_df))
        if self.store:
            self.store.replace(definitions.AUDIO_BY_DECADE.table, self.read())

    @staticmethod
    def _totals(tracks_df: DataFrame, sign: int) -> DataFrame:
        covered_df = tracks_df.filter(in_covered_decade())
        return _DECADE_TOTALS.of(covered_df, ["decade"], col("weight") * sign)


class LiveTopTracks:
    """The top-tracks mart of the full current catalogue; both are stored under ``root``.

    A buffer (the ``reserve`` table) holds all hits down to a rank well below the mart's cutoff. Batches
    update it incrementally, and the catalogue is rescanned only when too few buffered tracks remain.
    """

    def __init__(
        self, spark: SparkSession, root: str, store: Store | None = None
    ) -> None:
        self.tables = VersionedTables(
            spark, root, {"tracks": "id", "reserve": None, "mart": None}
        )
        self.store = store

    def follow(
        self, landing: Landing, artists_df: DataFrame, raw_tracks_df: DataFrame
    ) -> StreamingQuery:
        """Refresh the mart after each batch of deliveries, bootstrapping from the full export."""
        if not self.tables.exists():
            input_columns = [
                name
                for name in versions.TRACK_VALUES
                if name in definitions.TOP_TRACK_INPUTS
            ]
            # Exported non-hits can be skipped: they can enter the mart only as full delivered records.
            hits_df = valid_tracks(raw_tracks_df).filter(is_hit())
            self._store(
                versions.with_null_version(deduplicate_tracks(hits_df, input_columns)),
                artists_df,
            )
        return landing.feed(
            self.tables.spark, lambda batch_df: self.apply(batch_df, artists_df)
        )

    def apply(self, deliveries_df: DataFrame, artists_df: DataFrame) -> None:
        """Update the mart with one batch of raw deliveries."""
        self._store(versions.get_track_upserts(self.tables, deliveries_df), artists_df)

    def read(self) -> DataFrame:
        """Read the mart as of the last committed batch."""
        return self.tables.read("mart")

    def _store(self, changed_tracks_df: DataFrame, artists_df: DataFrame) -> None:
        with self.tables.new_version() as version:
            [upserted_df] = version.write(tracks=changed_tracks_df)
            [buffer_df] = version.write(
                reserve=self._next_reserve(upserted_df, version.read("tracks"))
            )
            # Track ids are unique here, so the buffered tracks are enough to fill the mart.
            version.write(
                mart=definitions.top_tracks(attach_artists(buffer_df, artists_df))
            )
        if self.store:
            self.store.replace(definitions.TOP_TRACKS.table, self.read())

    def _next_reserve(
        self, upserted_df: DataFrame, catalogue_df: DataFrame
    ) -> DataFrame:
        """Return the updated buffer of top hits, with ``is_all`` set if the catalogue has no others."""
        if self.tables.exists():
            previous_df = self.tables.read("reserve")
            sort_key = struct((-col("popularity")).alias("rank"), "id")
            last_key, has_all_hits = previous_df.agg(
                F.max(sort_key), count_if(~col("is_all")) == 0
            ).first()
            candidates_df = (
                previous_df.drop("is_all")
                .join(upserted_df, "id", "left_anti")
                .unionByName(upserted_df)
            )
            if not has_all_hits:
                cutoff = struct(
                    lit(last_key.rank).alias("rank"), lit(last_key.id).alias("id")
                )
                candidates_df = candidates_df.filter(sort_key <= cutoff)
            top_hits_df = definitions.leading_hits(
                candidates_df, TOP_TRACKS_BUFFER_SIZE
            )
            buffer_df, row_count = materialize_with_count(top_hits_df, "leading-hits")
            if has_all_hits or row_count >= definitions.TOP_TRACKS_LIMIT:
                return buffer_df.withColumn(
                    "is_all", lit(has_all_hits and row_count < TOP_TRACKS_BUFFER_SIZE)
                )
        buffer_df = materialize(
            definitions.leading_hits(catalogue_df, TOP_TRACKS_BUFFER_SIZE),
            "leading-hits",
        )
        return buffer_df.withColumn(
            "is_all", lit(buffer_df.count() < TOP_TRACKS_BUFFER_SIZE)
        )
