"""Weighted PageRank of the collaboration network.

Iterations update each artist's *rate*: their score divided by their strength (weighted degree).
This is the artist's contribution to a partner for each track they share.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, try_divide, when

from trackmill.graph.network import Network
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_ITERATIONS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 100
# Any value gives a valid error bound; a value near the minimum rate gives the tightest.
_LOW_RATE = 0.05


def compute_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute each linked artist's PageRank, with mean 1 and relative error within ``tolerance``.

    A score is ``1 - damping`` plus ``damping`` times the partners' contributions, which are
    proportional to edge weight. Iteration stops once the error bound is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    numbered = network.numbered
    propagate = _build_propagation_step(numbered)
    initial_rate = 1 / F.sum(col("nb_artists") - 1)
    rates = numbered.shared_credits.groupBy("artist_id").agg(
        initial_rate.alias("rate"), initial_rate.alias("last_rate")
    )
    step_sizes = _chebyshev_step_sizes(damping)
    for _ in range(_MAX_CHECKPOINTS):
        previous_rates = rates
        for step_size in islice(step_sizes, _ITERATIONS_PER_CHECKPOINT):
            rates = _update_rates(propagate(rates), damping, step_size)
        rates, metrics = materialize_with_metrics(
            rates, "scores", error=_error_bound(damping)
        )
        release_materialized(previous_rates)
        if (metrics["error"] or 0.0) <= tolerance:
            scores = rates.select("artist_id", "score")
            return numbered.named(numbered.partner_counts().join(scores, "artist_id"))
    raise RuntimeError(f"the scores did not settle to within {tolerance}")


def _build_propagation_step(network: Network) -> Callable[[DataFrame], DataFrame]:
    """Build a function that adds each artist's ``strength`` and ``received`` contributions.

    Each ensemble is a virtual node that sums its members' contributions. Every member receives
    that sum minus their own contribution.
    """
    edges = materialize(_build_weighted_edges(network), "routes")
    hot_artists = HotKeys(edges, "artist_id")
    is_self_loop = col("artist_id") == col("target")
    message_columns = {
        "received": col("rate") * col("weight"),
        "strength": col("weight"),
        "rate": when(is_self_loop, col("rate")),
        "last_rate": when(is_self_loop, col("last_rate")),
    }
    aggregations = [F.sum(expr).alias(name) for name, expr in message_columns.items()]
    recipients = edges.filter(is_self_loop | (col("target") < 0)).drop("weight")
    hot_targets = HotKeys(recipients, "target")

    def propagate(rates: DataFrame) -> DataFrame:
        messages = salted_join(
            edges, rates, ["artist_id"], spread_by="target", hot=hot_artists
        )
        target_totals = messages.groupBy("target").agg(*aggregations)
        if not network.ensembles:
            return target_totals.withColumnRenamed("target", "artist_id")
        contributions = salted_join(
            recipients,
            target_totals,
            ["target"],
            spread_by="artist_id",
            hot=hot_targets,
        )
        return contributions.groupBy("artist_id").agg(
            *(F.sum(name).alias(name) for name in message_columns)
        )

    return propagate


def _build_weighted_edges(network: Network) -> DataFrame:
    """Build weighted edges from each artist to a ``target``: a partner, an ensemble or itself.

    Self-loops carry an artist's own rates forward, saving a join per iteration. Their negative
    weight cancels the artist's own contribution to ensembles. Ensemble nodes have negative ids.
    """
    self_loops = network.shared_credits.select("artist_id", lit(0).alias("weight"))
    edges = network.links.select("artist_id", "partner", "weight")
    if network.ensembles:
        members = network.ensembles.credits
        self_loops = self_loops.union(members.select("artist_id", lit(-1)))
        edges = edges.union(members.select("artist_id", -1 - col("id"), lit(1)))
    self_loops = self_loops.groupBy("artist_id").agg(col("artist_id"), F.sum("weight"))
    return edges.union(self_loops).toDF("artist_id", "target", "weight")


def _update_rates(
    contributions: DataFrame, damping: float, step_size: float
) -> DataFrame:
    score = (1 - damping) + damping * col("received")
    rate = col("rate")
    last_rate = col("last_rate")
    strength = col("strength")
    return contributions.select(
        "artist_id",
        "strength",
        score.alias("score"),
        F.abs(score - rate * strength).alias("miss"),
        (last_rate + (score / strength - last_rate) * step_size).alias("rate"),
        rate.alias("last_rate"),
    )


def _error_bound(damping: float) -> Column:
    """Return an aggregate that bounds every score's relative error from the residuals (``miss``).

    If all residuals are at most ``m``, a score's error is at most ``m / (1 - damping)`` times the
    score. If they are at most ``m`` per unit of strength, it is at most that factor times the
    strength. Combining both is usually tighter, since hubs have the largest residuals.
    """
    residual = col("miss")
    strength = col("strength")
    max_scaled_residual = F.max(residual / (1 + _LOW_RATE * strength))
    combined_bound = max_scaled_residual * (
        1 + _LOW_RATE * F.max(try_divide(strength, F.abs("score")))
    )
    return least(F.max(residual), combined_bound) / (1 - damping)


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes for Chebyshev acceleration.

    On undirected graphs, this takes under a third as many steps as plain power iteration.
    """
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield step_size
