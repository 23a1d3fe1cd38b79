"""Community detection on the collaboration network, using a parallel Louvain method.

Every artist starts in a singleton community. Nodes move to the community with the highest
modularity gain until modularity stops improving. Each community is then contracted into one node,
and the process repeats on the smaller graph.

Edges are never enumerated. A track with ``m`` artists in a node and ``n`` in a community adds
``m * n`` edges between them, so all weights are derived from per-track counts, regardless of lineup
size. Weights are integers and randomness is hash-based, so the result is deterministic for a given
input and seed.

Nodes and tracks are shuffled as integer ids, and a single pass over the tracks both evaluates an
assignment and computes the next moves. Tracks contained in one community emit no rows.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from trackmill.functions.ordering import descending
from trackmill.graph.network import Network, NumberedNetwork, assign_group_ids
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# One in this many nodes is frozen per sweep; if all moved at once, neighbours would swap forever.
_RESTING = 4
# Candidate communities per track in each sweep. The largest are chosen, with ties broken
# differently each time. The sweep's modularity gain is still measured over all edges.
_INVITATIONS = 3


def communities(network: Network, seed: int = 0, tolerance: float = 0.01) -> DataFrame:
    """Return each linked artist's community id (its smallest artist id) and community size.

    Sweeps and levels each continue until one improves modularity by less than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    numbered = network.numbered
    level_labels = [numbered.partner_counts().withColumn("label", col("artist_id"))]
    level = _build_first_level(numbered)
    while level is not None:
        best, gain = level.improved(tolerance, f"{seed}/{len(level_labels)}")
        log.info("level %d: modularity %.4f", len(level_labels), best.modularity)
        level_labels.append(best.nodes.select("node", "label"))
        if gain < tolerance:
            break
        level = level.contracted(best)
    # Project labels from the coarsest level down, so that the large tables are joined only once.
    labelled = reduce(_project_labels, reversed(level_labels))
    return assign_group_ids(
        materialize(numbered.named(labelled), "members"), "community_id"
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    """A materialized assignment: current labels in ``nodes`` and next labels in ``moves``."""

    nodes: DataFrame
    moves: DataFrame
    modularity: float


class _Level:
    """One level of the Louvain hierarchy, where each ``node`` represents a group of artists.

    ``credits`` holds each node's artist count per track (``nb_seats``). ``nodes`` holds its
    ``strength`` (weighted degree) and the ``name`` that is hashed into its random key (``lot``).
    """

    def __init__(self, credits: DataFrame, nodes: DataFrame, total_weight: int) -> None:
        self._seats = credits.toDF("id", "nb_artists", "node", "nb_seats")
        self._nodes = nodes
        self._total_weight = total_weight
        self._hubs, self._long_lists = HotKeys(self._seats, "node"), HotKeys(
            self._seats, "id"
        )

    def improved(
        self, tolerance: float, salt: str
    ) -> tuple[_CommunityAssignment, float]:
        """Run local-move sweeps and return the best assignment and its gain over singletons."""
        initial = best = self._division(None, f"{salt}/0")
        for sweep in count():
            candidate = self._division(best.moves, f"{salt}/{sweep + 1}")
            gain = candidate.modularity - best.modularity
            discarded, best = (best, candidate) if gain > 0 else (candidate, best)
            release_materialized(discarded.nodes, discarded.moves)
            # The first sweep restricts moves, so a small gain there does not imply convergence.
            if gain <= 0 or (sweep and gain < tolerance):
                return best, best.modularity - initial.modularity

    def contracted(self, assignment: _CommunityAssignment) -> "_Level":
        """Build the next level by contracting each community of ``assignment`` into a node."""
        credits = (
            self._seated(assignment.nodes)
            .groupBy("id", "nb_artists", "label")
            .agg(F.sum("nb_seats").alias("count"))
            .filter(col("count") < col("nb_artists"))
        )
        nodes = (
            assignment.nodes.select("label", "label_strength")
            .distinct()
            .toDF("node", "strength")
        )
        nodes = nodes.join(self._nodes.drop("strength"), "node")
        return _Level(
            materialize(credits, "seats"),
            materialize(nodes, "nodes"),
            self._total_weight,
        )

    def _division(
        self, previous_moves: DataFrame | None, salt: str
    ) -> _CommunityAssignment:
        """Evaluate the assignment given by ``previous_moves``, or singletons if it is None."""
        random_key = xxhash64(lit(salt), "name").alias("lot")
        hashed_nodes = self._nodes.select("node", "strength", random_key)
        sum_of_squares = F.sum(col("strength").cast("double") * col("label_strength"))
        labelled = (
            _init_singleton_communities(hashed_nodes)
            if previous_moves is None
            else _with_community_stats(previous_moves, hashed_nodes)
        )
        nodes, node_metrics = materialize_with_metrics(
            labelled, "communities", squares=sum_of_squares
        )
        moves, edge_metrics = materialize_with_metrics(
            self._moves(nodes, hashed_nodes, previous_moves is None),
            "moves",
            outer=F.sum("outer"),
        )
        internal_fraction = (
            self._total_weight - edge_metrics["outer"]
        ) / self._total_weight
        # Round away the floating-point noise caused by summation order.
        modularity = round(
            internal_fraction - node_metrics["squares"] / self._total_weight**2, 9
        )
        return _CommunityAssignment(nodes, moves, modularity)

    def _moves(
        self, nodes: DataFrame, hashed_nodes: DataFrame, all_singletons: bool
    ) -> DataFrame:
        """Pick each node's highest-gain ``label`` among its current and candidate communities.

        ``reach`` is the weight of the node's edges to other nodes, and ``outer`` is the part of
        that weight that leaves its current community.
        """
        candidates = nodes.join(
            self._best_offers(nodes, all_singletons), "node", "left"
        ).fillna(0, "outer")
        if all_singletons:
            candidates = candidates.withColumns(
                {"reach": col("outer"), "rests": lit(False)}
            )
        else:
            is_frozen = (pmod("lot", lit(_RESTING)) == 0).alias("rests")
            candidates = candidates.join(hashed_nodes.select("node", is_frozen), "node")
        current_gain = self._gain(
            col("reach") - col("outer"), col("label_strength") - col("strength")
        )
        should_move = ~col("rests") & (col("offer.gain") > current_gain)
        label = when(should_move, col("offer.label")).otherwise(col("label"))
        return candidates.select(
            "node", "strength", "reach", "outer", label.alias("label")
        )

    def _best_offers(self, nodes: DataFrame, all_singletons: bool) -> DataFrame:
        """Return each boundary node's external weight (``outer``) and best move (``offer``)."""
        order = (
            ["count", "label_strength", "lot"] if all_singletons else ["count", "lot"]
        )
        candidate = col("host")
        may_move = lit(True)
        if all_singletons:
            # In the first sweep every node may move, but only to one of higher (strength, lot).
            may_move = array("host.label_strength", "host.lot") > array(
                "label_strength", "lot"
            )
        other_communities = F.filter("hosts", lambda x: x["label"] != col("label"))
        # A credit with external edges always has a candidate, so count their weight on the first.
        external_weight = when(col("place") == 0, col("nb_artists") - col("count"))
        community_columns = ("label", "label_strength", "lot")
        candidate_weights = (
            self._invited(self._seated(nodes), order)
            .select("*", posexplode(other_communities).alias("place", "host"))
            .withColumns(
                {name: when(may_move, candidate[name]) for name in community_columns}
            )
            .groupBy("node", "strength", *community_columns)
            .agg(
                F.sum(col("nb_seats") * candidate["count"]).alias("weight"),
                F.sum(col("nb_seats") * external_weight).alias("outer"),
            )
        )
        gain = self._gain(col("weight"), col("label_strength")).alias("gain")
        move = when(col("label").isNotNull(), struct(gain, "lot", "label"))
        return candidate_weights.groupBy("node").agg(
            F.max(move).alias("offer"), F.sum("outer").alias("outer")
        )

    def _invited(self, credits: DataFrame, order: list[str]) -> DataFrame:
        """Add the community's artist ``count`` per track and the top candidates (``hosts``)."""
        candidate = struct("label", "label_strength", "lot", "count")
        is_hot_track = self._long_lists.holds(["id"])
        track_window = Window.partitionBy("id")
        rank = dense_rank().over(track_window.orderBy(*map(desc, order)))
        candidates = collect_set(when(col("position") <= _INVITATIONS, candidate)).over(
            track_window
        )
        regular_credits = (
            credits.filter(~is_hot_track)
            .repartition("id")
            .withColumn(
                "count", F.sum("nb_seats").over(Window.partitionBy("id", "label"))
            )
            .filter(col("count") < col("nb_artists"))
            .withColumn("position", rank)
            .select(*credits.columns, "count", candidates.alias("hosts"))
        )
        if not self._long_lists.hashes:
            return regular_credits

        # Hot tracks are too large for one task, so use partial aggregation instead of a window.
        credits = credits.filter(is_hot_track)
        community_counts = credits.groupBy("id", "label", "label_strength", "lot").agg(
            F.sum("nb_seats").alias("count")
        )
        top_communities = top_per_group(
            community_counts, ["id"], list(map(descending, order)), _INVITATIONS
        )
        for stats, join_keys in (
            (community_counts.select("id", "label", "count"), ["id", "label"]),
            (
                top_communities.groupBy("id").agg(
                    collect_list(candidate).alias("hosts")
                ),
                ["id"],
            ),
        ):
            credits = salted_join(
                credits, stats, join_keys, spread_by="node", hot=self._long_lists
            )
        return regular_credits.unionByName(credits)

    def _gain(self, weight: Column, community_strength: Column) -> Column:
        """Return a node's unscaled modularity gain for joining a community linked by ``weight``."""
        return weight - community_strength / self._total_weight * col("strength")

    def _seated(self, nodes: DataFrame) -> DataFrame:
        return salted_join(self._seats, nodes, ["node"], spread_by="id", hot=self._hubs)


def _build_first_level(network: NumberedNetwork) -> _Level | None:
    """Build the level with one node per linked artist, or return None if there are no edges."""
    credits = network.shared_credits.select("id", "nb_artists", "artist_id", lit(1))
    strengths = credits.groupBy("artist_id").agg(F.sum(col("nb_artists") - 1))
    nodes = strengths.toDF("node", "strength").join(
        network.names.toDF("node", "name"), "node"
    )
    nodes, metrics = materialize_with_metrics(nodes, "nodes", weight=F.sum("strength"))
    return _Level(credits, nodes, metrics["weight"]) if metrics["weight"] else None


def _init_singleton_communities(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"label": col("node"), "label_strength": col("strength")})


def _with_community_stats(moves: DataFrame, hashed_nodes: DataFrame) -> DataFrame:
    """Add the ``label_strength`` and random key (``lot``) of each node's new community."""
    strengths = moves.groupBy("label").agg(F.sum("strength").alias("label_strength"))
    community_stats = strengths.join(
        hashed_nodes.select(col("node").alias("label"), "lot"), "label"
    )
    return salted_join(
        moves.drop("outer"), community_stats, ["label"], spread_by="node"
    )


def _project_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Replace each ``label`` in ``fine`` with the label of the matching ``node`` in ``coarse``."""
    label_mapping = coarse.select("node", "label").toDF("label", "merged")
    relabelled = salted_join(fine, label_mapping, ["label"], spread_by=fine.columns[0])
    return relabelled.drop("label").withColumnRenamed("merged", "label")
