"""An incrementally maintained genre mart that always matches a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackmill.catalogue.artists import artist_dimension
from trackmill.catalogue.silver import explode_credits
from trackmill.incremental import versions
from trackmill.marts.definitions import (
    CORE_FEATURES,
    explode_genres,
    finalize_genre_mart,
)
from trackmill.operators.means import AdditiveTotals
from trackmill.plans.job import job
from trackmill.sources.versioned import Version, VersionedTables
from trackmill.workspace import materialize

_TOTALS = AdditiveTotals(CORE_FEATURES)


class CurrentGenreMart:
    """The genre mart of the current tracks and artists, stored under ``root``.

    Silver rows are stored only as per-artist totals, which roll up into per-genre totals. Changing
    an artist's genres reassigns one totals row, regardless of the artist's track count. Totals are
    kept for all genres, so any of them can enter the mart later. Applying a batch is atomic and
    idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        keys = {
            "tracks": "id",
            "artists": "id",
            "artist_totals": "artist_id",
            "genre_totals": None,
            "mart": None,
        }
        self.tables = VersionedTables(spark, root, keys)

    def start(self, raw_tracks: DataFrame, raw_artists: DataFrame) -> None:
        """Build the mart from the full exports, unless it already exists."""
        if self.tables.exists():
            return
        with job("start genre mart"), self.tables.new_version() as version:
            tracks, artists = version.write(
                tracks=versions.initial_tracks(
                    raw_tracks, ["id_artists", *CORE_FEATURES]
                ),
                artists=versions.initial_artists(raw_artists),
            )
            [totals] = version.write(
                artist_totals=_artist_totals(artists, _signed_credit_totals(tracks, 1))
            )
            _write_mart(version, explode_genres(totals))

    def apply(self, deliveries: DataFrame, updates: DataFrame) -> None:
        """Apply a batch by subtracting replaced rows from the totals and adding upserted rows."""
        with job("refresh genre mart"), self.tables.new_version() as version:
            track_upserts, artist_upserts = version.write(
                tracks=versions.get_track_upserts(self.tables, deliveries),
                artists=versions.get_artist_upserts(self.tables, updates),
            )
            replaced = self.tables.lookup("tracks", track_upserts.select("id"))
            deltas = _TOTALS.summed(
                ["artist_id"],
                _signed_credit_totals(track_upserts, 1),
                _signed_credit_totals(replaced, -1),
            )
            deltas = materialize(deltas, "credit-changes")

            affected_ids = deltas.select("artist_id").union(artist_upserts.select("id"))
            old_totals = self.tables.lookup("artist_totals", affected_ids)
            artists = version.lookup("artists", affected_ids)
            [new_totals] = version.write(
                artist_totals=_artist_totals(artists, old_totals, deltas)
            )
            retractions = explode_genres(_TOTALS.negated(old_totals))
            _write_mart(
                version,
                self.tables.read("genre_totals"),
                explode_genres(new_totals),
                retractions,
            )

    def read(self) -> DataFrame:
        """Return the mart as of the last committed batch."""
        return self.tables.read("mart")


def _signed_credit_totals(tracks: DataFrame, sign: int) -> DataFrame:
    return _TOTALS.of(explode_credits(tracks), ["artist_id"], lit(sign))


def _artist_totals(artists: DataFrame, *partial_totals: DataFrame) -> DataFrame:
    """Sum the totals per credited artist and join their genres, keeping unknown artist ids."""
    genres = artist_dimension(artists).select("artist_id", "artist_genres")
    return _TOTALS.summed(["artist_id"], *partial_totals).join(
        genres, "artist_id", "left"
    )


def _write_mart(version: Version, *partial_totals: DataFrame) -> None:
    [totals] = version.write(genre_totals=_TOTALS.summed(["genre"], *partial_totals))
    version.write(mart=finalize_genre_mart(_TOTALS.means(totals, ["genre"])))
