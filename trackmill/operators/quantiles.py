"""Exact ranks and quantiles of large groups, computed from histograms.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This module
counts the values first, then computes cumulative counts in parallel across ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from trackmill.functions.numbers import binary_magnitude
from trackmill.operators.running import (
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)

# Values below this magnitude can be summed without overflow.
_OVERFLOW_GUARD = 2.0**900


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per group and non-null ``value``, as ``nb_rows``."""
    non_null_df = df.filter(col("value").isNotNull())
    return non_null_df.groupBy(*keys, "value").agg(count("*").alias("nb_rows"))


def with_cumulative_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative ``nb_below`` and the group's ``nb_values`` and ``mean`` to a histogram.

    Each value's ``deviation`` from the mean is scaled by the group's ``unit``, so that its square is
    finite even for extreme values.
    """
    value = col("value")
    row_count = col("nb_rows")
    cumulative_df = with_running_aggregates(
        counts,
        keys,
        ["value"],
        nb_below=RunningAggregate(F.sum, row_count),
        nb_values=RunningAggregate(F.sum, row_count, WindowFrame.GROUP),
        unit=RunningAggregate(F.max, F.abs(value), WindowFrame.GROUP),
        total=RunningAggregate(F.sum, value * row_count, WindowFrame.GROUP),
        huge_total=RunningAggregate(
            F.sum, value / _OVERFLOW_GUARD * row_count, WindowFrame.GROUP
        ),
    )
    mean = (
        when(row_count == col("nb_values"), value)
        .when(col("unit") < _OVERFLOW_GUARD, col("total") / col("nb_values"))
        .otherwise(col("huge_total") / col("nb_values") * _OVERFLOW_GUARD)
    )
    unit = binary_magnitude(col("unit"))
    stats = {"mean": mean, "unit": unit, "deviation": value / unit - mean / unit}
    return (
        cumulative_df.withColumns(stats)
        .fillna(0, "nb_below")
        .drop("total", "huge_total")
    )


def nearest_rank_quantile(quantile: float) -> Column:
    """Aggregate :func:`with_cumulative_stats` to the value at 1-based rank ``ceil(quantile * n)``."""
    return _value_at_rank(ceil(col("nb_values") * quantile) - 1)


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate :func:`with_cumulative_stats`, interpolating at 0-based rank ``quantile * (n - 1)``."""
    rank = (col("nb_values") - 1) * quantile
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def _value_at_rank(rank: Column) -> Column:
    return F.max(when(col("nb_below") <= rank, col("value")))
