"""Bitmap operations on ensembles: tracks with too many artists to expand into pairs.

Artists in exactly the same ensembles have the same partners through them. That set of partners is
called a *circle*, and it is never materialized. Instead, each ensemble's members are encoded in a
bitmap with one 64-bit word per row, and a circle is the union of its ensembles' bitmaps. No
materialized table therefore has more rows than the credits, however the ensembles overlap.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright, struct

from trackmill.operators.ranking import with_row_index
from trackmill.operators.sets import set_fingerprint
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import materialize

WORD_BITS = 64


def word_index(bit_index: Column | str) -> Column:
    """Return the index of the bitmap word that contains ``bit_index``."""
    return shiftright(bit_index, WORD_BITS.bit_length() - 1)


class Ensembles:
    """Ensemble ``credits`` and the circles derived from them."""

    def __init__(self, credits: DataFrame) -> None:
        self.credits = credits.select("id", "artist_id", "nb_artists")
        self._busy_artists = HotKeys(credits, "artist_id")
        self._large_tracks = HotKeys(credits, "id")

    @property
    def circle_of(self) -> DataFrame:
        """The ``circle`` of each ``artist_id`` that is in an ensemble."""
        return self._members.select("artist_id", "circle")

    @cached_property
    def tracks(self) -> DataFrame:
        """One row per ``circle`` and ensemble, with the track's ``id`` and ``nb_artists``."""
        circle_credits = self._with_credits(self.circle_of)
        return materialize(
            circle_credits.select("circle", "id", "nb_artists").distinct(),
            "circle-tracks",
        )

    def partner_counts(self) -> DataFrame:
        """Return each artist's ``circle`` and number of ensemble partners (``nb_partners``)."""
        circle_sizes = self.tally(self._members.select("artist_id"), [])
        joined = salted_join(
            self.circle_of, circle_sizes, ["circle"], spread_by="artist_id"
        )
        return joined.select(
            "artist_id", "circle", (col("count") - 1).alias("nb_partners")
        )

    def tally(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the distinct circle members in ``df``, grouped by ``circle`` and ``keys``."""
        indexed = df.join(self._members.select("artist_id", "row_index"), "artist_id")
        member_count = F.sum(bit_count("bits")).alias("count")
        return self.bitmaps(indexed, keys).groupBy("circle", *keys).agg(member_count)

    def bitmaps(
        self, df: DataFrame, keys: Sequence[str], groups: DataFrame | None = None
    ) -> DataFrame:
        """Build a bitmap per ``circle`` and ``keys`` of its members' ``row_index`` in ``df``.

        Returns one row of ``bits`` per ``word``. If ``groups`` is given, only its combinations of
        circle and keys are included.
        """
        bit_mask = expr(f"shiftleft(1L, int(row_index % {WORD_BITS}))")
        by_track = self._with_credits(df).groupBy(
            "id", *keys, word_index("row_index").alias("word")
        )
        tracks, join_keys = self.tracks, ["id"]
        if groups is not None:
            groups = groups.select("circle", *keys)
            tracks = salted_join(groups, tracks, ["circle"], spread_by=keys[0])
            join_keys = ["id", *keys]
        words = by_track.agg(bit_or(bit_mask).alias("bits"))
        joined = salted_join(
            tracks, words, join_keys, spread_by="circle", hot=self._large_tracks
        )
        return joined.groupBy("circle", *keys, "word").agg(bit_or("bits").alias("bits"))

    def apart(self, pairs: DataFrame, partner_column: str) -> DataFrame:
        """Keep the ``pairs`` whose ``artist_id`` and ``partner_column`` share no ensemble."""
        pair_keys = ["artist_id", partner_column]
        partner_credits = self.credits.select(
            "id", col("artist_id").alias(partner_column)
        )
        artist_credits = salted_join(
            pairs.select(*pair_keys),
            self.credits,
            ["artist_id"],
            spread_by=partner_column,
        )
        return pairs.join(
            artist_credits.join(partner_credits, ["id", partner_column], "left_semi"),
            pair_keys,
            "left_anti",
        )

    def _with_credits(self, df: DataFrame) -> DataFrame:
        return salted_join(
            self.credits, df, ["artist_id"], spread_by="id", hot=self._busy_artists
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Each artist's circle and bit index, ordered by largest ensemble for compact bitmaps."""
        artists = self.credits.groupBy("artist_id").agg(
            set_fingerprint("id").alias("circle"),
            F.max(struct("nb_artists", "id")).alias("home"),
        )
        return with_row_index(artists, ["home", "artist_id"]).select(
            "artist_id", "circle", "row_index"
        )
