"""The artist collaboration network and its connected components."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from trackmill.catalogue.links import credited_tracks
from trackmill.graph.ensembles import Ensembles
from trackmill.operators.components import connected_components
from trackmill.operators.ranking import with_row_index
from trackmill.operators.sets import pairs_within_groups
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import materialize, materialize_with_metrics

# Tracks with more artists than this are ensembles. This affects the query plan, never the results.
MAX_PAIRED_ARTISTS = 100


class Network:
    """A collaboration network whose tables scale linearly with the distinct input ``credits``.

    Artists on regular tracks are linked pairwise. Ensembles are never expanded into pairs, but are
    fully accounted for by :attr:`ensembles`, which is None if there are none. Each table is
    materialized on first use, so several analyses can share one network. If the hot track ids of
    ``credits`` are already known, pass them as ``long_lists``.
    """

    def __init__(
        self,
        credits: DataFrame,
        max_paired: int = MAX_PAIRED_ARTISTS,
        long_lists: HotKeys | None = None,
    ) -> None:
        materialized, metrics = materialize_with_metrics(
            _with_lineup_stats(
                credits.select("id", "artist_id"), long_lists or HotKeys(credits, "id")
            ),
            "credits",
            nb_unpaired=count_if(col("nb_artists") > max_paired),
        )
        self._hold(materialized, max_paired, metrics["nb_unpaired"] > 0)

    def _hold(self, credits: DataFrame, max_paired: int, has_ensembles: bool) -> None:
        nb_artists = col("nb_artists")
        self.credits, self.max_paired = credits, max_paired
        self.shared_credits = credits.filter(nb_artists > 1)
        self._paired_credits = self.shared_credits.filter(nb_artists <= max_paired)
        self.ensembles = (
            Ensembles(credits.filter(nb_artists > max_paired))
            if has_ensembles
            else None
        )

    @cached_property
    def numbered(self) -> "NumberedNetwork":
        """This network with integer ids, for shuffle-heavy analyses."""
        return NumberedNetwork(self)

    @cached_property
    def links(self) -> DataFrame:
        """Symmetric ``artist_id``/``partner`` edges; ``weight`` counts shared regular tracks."""
        edges = (
            self.meetings()
            .groupBy("artist_id", "partner")
            .agg(count("*").alias("weight"))
        )
        return materialize(edges, "links")

    def meetings(self) -> DataFrame:
        """Pair each credit on a regular track with every other artist on it, as ``partner``."""
        partners = self._paired_credits.select("id", col("artist_id").alias("partner"))
        pairs = self._paired_credits.join(partners, "id")
        return pairs.filter(col("artist_id") != col("partner"))

    def outside_ensembles(
        self, pairs: DataFrame, partner_column: str = "partner"
    ) -> DataFrame:
        """Keep the ``pairs`` whose ``artist_id`` and ``partner_column`` share no ensemble."""
        return self.ensembles.apart(pairs, partner_column) if self.ensembles else pairs

    def partner_counts(self) -> DataFrame:
        """Return the exact degree (``nb_partners``) of each artist with at least one partner."""
        counts = self.outside_ensembles(self.links).withColumn("nb_partners", lit(1))
        if self.ensembles:
            counts = counts.unionByName(
                self.ensembles.partner_counts(), allowMissingColumns=True
            )
        return counts.groupBy("artist_id").agg(
            F.sum("nb_partners").alias("nb_partners")
        )


class NumberedNetwork(Network):
    """A network's shared tracks, with artist and track ids encoded as integers.

    The original ids are long and incompressible, so they would dominate shuffle size. Artists are
    numbered in id order, and ``names`` maps each ``number`` back to its original id (``name``).
    """

    def __init__(self, network: Network) -> None:
        credits = network.shared_credits.withColumnRenamed("artist_id", "name")
        id_mapping = with_row_index(credits.select("name").distinct(), ["name"])
        self.names = materialize(
            id_mapping.select(col("row_index").alias("number"), "name"), "names"
        )
        numbered = salted_join(
            credits, self.names, ["name"], spread_by="serial"
        ).select(
            col("serial").alias("id"), col("number").alias("artist_id"), "nb_artists"
        )
        numbered = materialize(numbered, "numbered-credits")
        self._hold(numbered, network.max_paired, network.ensembles is not None)

    def named(self, df: DataFrame, column: str = "artist_id") -> DataFrame:
        """Decode ``column`` to the original artist ids. Assumes ``df`` has few rows per artist."""
        joined = df.join(self.names.toDF(column, "_name"), column)
        return joined.withColumn(column, col("_name")).select(*df.columns)


def collaboration_pairs(tracks: DataFrame) -> DataFrame:
    """Return the track count, average popularity and first year of each collaborating pair."""
    credits = materialize(
        credited_tracks(tracks, ["popularity", "release_year"]), "credits"
    )
    return (
        pairs_within_groups(credits, "id", "artist_id")
        .filter(col("artist_id") < col("partner"))
        .groupBy(col("artist_id").alias("artist_a"), col("partner").alias("artist_b"))
        .agg(
            count("*").alias("nb_tracks"),
            avg("popularity").alias("avg_popularity"),
            F.min("release_year").alias("first_year"),
        )
    )


def components(network: Network) -> DataFrame:
    """Return each credited artist's component id (its smallest artist id) and component size.

    Linking a track's artists in a star gives the same connected components as linking every pair.
    """
    star_edges = network.shared_credits.select("artist_id", "first_artist").distinct()
    labels = connected_components(star_edges.toDF("a", "b")).withColumnRenamed(
        "node", "artist_id"
    )
    labelled = (
        network.credits.select("artist_id").distinct().join(labels, "artist_id", "left")
    )
    with_singletons = labelled.withColumn("label", coalesce("label", "artist_id"))
    return assign_group_ids(materialize(with_singletons, "components"), "component_id")


def assign_group_ids(labelled: DataFrame, id_column: str) -> DataFrame:
    """Replace ``label`` with ``id_column`` (the group's smallest artist id) and ``nb_artists``."""
    groups = labelled.groupBy("label").agg(
        F.min("artist_id").alias(id_column), count("*").alias("nb_artists")
    )
    return salted_join(labelled, groups, ["label"], spread_by="artist_id").drop("label")


def _with_lineup_stats(credits: DataFrame, long_lists: HotKeys) -> DataFrame:
    """Add the track's ``nb_artists`` and smallest artist id (``first_artist``) to each credit.

    Shared tracks also get a unique ``serial``. It is nondeterministic, so the result must be
    materialized before it is shuffled.
    """
    aggregations = {"nb_artists": count("*"), "first_artist": F.min("artist_id")}
    serial = when(col("nb_artists") > 1, monotonically_increasing_id())
    if long_lists.hashes:
        lineups = credits.groupBy("id").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        lineups = materialize(lineups.withColumn("serial", serial), "line-ups")
        return salted_join(
            credits, lineups, ["id"], spread_by="artist_id", hot=long_lists
        )
    track_window = Window.partitionBy("id")
    with_stats = credits.withColumns(
        {name: expr.over(track_window) for name, expr in aggregations.items()}
    )
    return with_stats.withColumn("serial", serial).withColumn(
        "serial", F.min("serial").over(track_window)
    )
