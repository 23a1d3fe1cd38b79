"""DataFrame metrics that need no extra scan: size estimates and observed aggregates."""

from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

Result = TypeVar("Result")


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold.

    The estimate is the one that ``explain("cost")`` prints; PySpark has no public API for it. If
    the Spark version does not expose it, every DataFrame is treated as too large to broadcast.
    ``max_bytes`` overrides the threshold.
    """
    try:
        conf = df.sparkSession._jsparkSession.sessionState().conf()
        estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(estimated_bytes)) <= (
            max_bytes or conf.autoBroadcastJoinThreshold()
        )
    except (AttributeError, Py4JError):
        return False


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the :func:`is_broadcastable` threshold in bytes, or 0 if disabled or unavailable."""
    try:
        conf = df.sparkSession._jsparkSession.sessionState().conf()
        return max(conf.autoBroadcastJoinThreshold(), 0)
    except (AttributeError, Py4JError):
        return 0


def get_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict]:
    """Run ``write(df)`` and return its result along with ``metrics`` aggregated over ``df``.

    The metrics are observed during the first action that ``write`` runs, avoiding an extra scan.
    """
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    result = write(df.observe(observation, *aggregates))
    try:
        return result, observation.get
    except Py4JJavaError:
        # Spark prunes empty branches from the plan, along with their observations.
        return result, df.agg(*aggregates).first().asDict()
