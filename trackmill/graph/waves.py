"""Breadth-first searches (BFS) over the artist network, run until no new artists are reached.

Each BFS level stores only newly reached artists and becomes the frontier for the next level. Edges
are undirected, so a frontier's neighbours lie in the previous, current or next level. Edges from
artists that have already been expanded are pruned as the search proceeds.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, every, lit

from trackmill.functions.ordering import descending
from trackmill.graph.ensembles import Ensembles
from trackmill.graph.network import Network
from trackmill.operators.dedupe import first_per_key
from trackmill.operators.metrics import is_broadcastable, write_with_metrics
from trackmill.operators.ranking import top_rows
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
    create_temp_folder,
)


def distances(network: Network, source: str | None = None) -> DataFrame:
    """Return each artist's ``hops`` from ``source`` and its BFS predecessor with the lowest id.

    The source defaults to the most credited artist. Each step joins artists to tracks and back to
    artists, so the cost of a long credit list is linear in its length rather than quadratic.
    """
    artists = network.credits.groupBy("artist_id").count()
    if source is None:
        source_artist = top_rows(artists, [descending("count"), "artist_id"], 1)
    else:
        source_artist = artists.filter(col("artist_id") == source)
    credits = network.shared_credits.select("id", "artist_id")
    hot_artists = HotKeys(credits, "artist_id")
    hot_tracks = HotKeys(credits, "id")

    def expand_frontier(
        edges: DataFrame, frontier: DataFrame, visited: DataFrame
    ) -> DataFrame:
        tracks = (
            salted_join(
                edges,
                frontier.select("artist_id"),
                ["artist_id"],
                spread_by="id",
                hot=hot_artists,
            )
            .groupBy("id")
            .agg(F.min("artist_id").alias("via_artist_id"))
        )
        if not is_broadcastable(edges):
            # Materialize for accurate size statistics, so a small result can be broadcast.
            tracks = materialize(tracks, "reached-tracks")
        candidates = salted_join(
            edges, tracks, ["id"], spread_by="artist_id", hot=hot_tracks
        )
        return (
            candidates.unionByName(visited, allowMissingColumns=True)
            .groupBy("artist_id")
            .agg(
                F.min("via_artist_id").alias("via_artist_id"),
                every(col("via_artist_id").isNotNull()).alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )

    seeds = source_artist.select(
        "artist_id", lit(None).cast("string").alias("via_artist_id")
    )
    reached = _run_bfs(
        seeds, _UnvisitedEdges(credits, "artist_id"), expand_frontier, "hops"
    )
    return artists.join(reached, "artist_id", "left").select(
        "artist_id", "hops", "via_artist_id"
    )


def propagate_genres(network: Network, artist_genres: DataFrame) -> DataFrame:
    """Assign each unlabelled artist the most common genre among its nearest labelled neighbours.

    Neighbours may have been labelled in an earlier round. Unreachable artists get nulls.
    """
    all_artists = network.credits.unionByName(artist_genres, allowMissingColumns=True)
    genre_counts = all_artists.groupBy("artist_id").agg(
        F.count("genre").alias("nb_genres")
    )
    unlabelled = materialize(
        genre_counts.filter(col("nb_genres") == 0).select("artist_id"), "lacking"
    )
    partners = network.meetings().select("artist_id", "partner")
    hot_artists = HotKeys(network.shared_credits, "artist_id")
    unlabelled_edges = salted_join(
        partners, unlabelled, ["artist_id"], spread_by="partner", hot=hot_artists
    ).distinct()
    unvisited_edges = _UnvisitedEdges(
        network.outside_ensembles(unlabelled_edges), "partner"
    )

    def expand_frontier(
        edges: DataFrame, frontier: DataFrame, visited: DataFrame
    ) -> DataFrame:
        partner_genres = frontier.select(col("artist_id").alias("partner"), "genre")
        votes = (
            salted_join(
                edges,
                partner_genres,
                ["partner"],
                spread_by="artist_id",
                hot=hot_artists,
            )
            .groupBy("artist_id", "genre")
            .agg(F.count("*").alias("nb_votes"))
        )
        if network.ensembles:
            votes = _with_circle_votes(votes, partner_genres, network.ensembles)
        # Visited artists get a row with null votes that sorts first, so dropna excludes them.
        order = [descending("nb_votes", nulls_first=True), "genre"]
        candidates = votes.unionByName(visited, allowMissingColumns=True)
        return first_per_key(candidates, ["artist_id"], order).dropna(subset="nb_votes")

    seeds = artist_genres.withColumn("nb_votes", lit(None).cast("bigint"))
    inferred = _run_bfs(seeds, unvisited_edges, expand_frontier, "round_no").filter(
        col("round_no") > 0
    )
    return unlabelled.join(inferred, "artist_id", "left").select(
        "artist_id", "genre", "round_no", "nb_votes"
    )


def _with_circle_votes(
    direct_votes: DataFrame, partner_genres: DataFrame, ensembles: Ensembles
) -> DataFrame:
    """Add the votes from each artist's circle to ``direct_votes``.

    Votes are aggregated once per circle. Only the circle's top genre or a genre that also has
    direct votes can win, so no other genres are joined to its artists.
    """
    circle_votes = ensembles.tally(partner_genres.toDF("artist_id", "genre"), ["genre"])
    circle_votes = materialize(
        circle_votes.withColumnRenamed("count", "circle_votes"), "circle-votes"
    )
    top_genres = first_per_key(
        circle_votes, ["circle"], [descending("circle_votes"), "genre"]
    )
    top_genre_votes = salted_join(
        ensembles.circle_of, top_genres, ["circle"], spread_by="artist_id"
    )
    direct_with_circle = direct_votes.join(ensembles.circle_of, "artist_id", "left")
    combined_votes = salted_join(
        direct_with_circle,
        circle_votes,
        ["circle", "genre"],
        "left",
        spread_by="artist_id",
    )
    votes = combined_votes.unionByName(
        top_genre_votes, allowMissingColumns=True
    ).fillna(0)
    total = col("nb_votes") + col("circle_votes")
    return votes.select("artist_id", "genre", total.alias("nb_votes"))


class _UnvisitedEdges:
    """Materialized ``rows`` containing all edges whose source artist has not been expanded yet.

    Visited edges are pruned whenever a quarter of the source artists may have been expanded.
    """

    def __init__(self, edges: DataFrame, source_col: str) -> None:
        self._sender = source_col
        self._store(edges)

    def spend(self, expanded: DataFrame, nb_new: int) -> None:
        """Record the ``expanded`` artists, ``nb_new`` of them new, and prune edges if needed."""
        self._nb_spent += nb_new
        if 4 * self._nb_spent >= self._nb_senders and not is_broadcastable(self.rows):
            previous_edges = self.rows
            expanded_ids = expanded.select(col("artist_id").alias(self._sender))
            self._store(previous_edges.join(expanded_ids, self._sender, "left_anti"))
            release_materialized(previous_edges)

    def _store(self, edges: DataFrame) -> None:
        nb_sources = approx_count_distinct(self._sender)
        self.rows, metrics = materialize_with_metrics(
            edges, "unspent-links", nb_senders=nb_sources
        )
        self._nb_senders, self._nb_spent = metrics["nb_senders"], 0


def _run_bfs(
    seeds: DataFrame,
    edges: _UnvisitedEdges,
    expand_frontier: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    level_col: str,
) -> DataFrame:
    """Write BFS levels, numbered from 0, until the frontier is empty, and return all levels.

    ``expand_frontier`` takes the edges, the current frontier and the artist ids of the last two
    levels, and returns the newly reached artists.
    """
    spark = seeds.sparkSession
    root = create_temp_folder(spark, "waves")
    frontier, recent_paths, previous_size = seeds, [], 0
    for level in count():
        recent_paths = [*recent_paths[-1:], f"{root}/{level_col}={level}"]
        _, metrics = write_with_metrics(
            frontier,
            lambda df, path=recent_paths[-1]: df.write.parquet(path),
            reached=F.count("*"),
        )
        reader = spark.read.schema(seeds.schema)
        if not metrics["reached"]:
            return reader.parquet(root)
        if previous_size:
            edges.spend(
                reader.parquet(root).filter(col(level_col) < level), previous_size
            )
        visited = reader.parquet(*recent_paths).select("artist_id")
        frontier = expand_frontier(
            edges.rows, reader.parquet(recent_paths[-1]), visited
        )
        previous_size = metrics["reached"]
