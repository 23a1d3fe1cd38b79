"""Window aggregates over groups that may be too large for one task.

A plain window sorts each group in a single task. Here the rows are first range-partitioned evenly,
regardless of group boundaries. The window runs within each partition, and the contribution of the
other partitions comes from partial aggregates of the groups that cross a partition boundary.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from trackmill.operators.metrics import is_broadcastable
from trackmill.workspace import materialize


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = "the rows before it"
    AFTER = "the rows after it"
    GROUP = "all rows"


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over a window frame; null if it is empty."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: WindowFrame = WindowFrame.BEFORE

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a plain window expression."""
        window = Window.partitionBy(*keys)
        if self.span is not WindowFrame.GROUP:
            # Spark recomputes a shrinking frame for every row, so run AFTER as BEFORE in reverse.
            direction = asc if self.span is WindowFrame.BEFORE else desc
            ordered = window.orderBy(*map(direction, order_by))
            window = ordered.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(self.value).over(window)

    def combined(self, across: Column, within: Column) -> Column:
        """Merge the cross-partition aggregate with the aggregate within the row's partition."""
        if self.span is WindowFrame.GROUP:
            return coalesce(across, within)
        if self.aggregate is F.sum:
            return coalesce(across + within, across, within)
        return (
            least(across, within)
            if self.aggregate is F.min
            else greatest(across, within)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, equivalent to a window over ``keys`` sorted by ``order_by``.

    The sort is ascending with nulls first, and ``order_by`` must be unique within each group. A
    table that is small enough to broadcast uses a plain window.
    """
    if is_broadcastable(df):
        return df.withColumns(
            {name: agg.over(keys, order_by) for name, agg in measures.items()}
        )

    segment_key = struct(*keys, spark_partition_id().alias("_range"))
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_piece", segment_key
    )
    partitioned = materialize(partitioned, "ranged-rows")
    cross_partition_aggs = _aggregate_across_ranges(partitioned, keys, measures)
    results = {
        name: measure.combined(
            col(f"_across_{name}"), measure.over(["_piece"], order_by)
        )
        for name, measure in measures.items()
    }
    joined = partitioned.join(broadcast(cross_partition_aggs), "_piece", "left")
    return joined.withColumns(results).drop(*cross_partition_aggs.columns)


def _aggregate_across_ranges(
    partitioned: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute cross-partition aggregates for the groups at range partition boundaries.

    Returns at most two rows per partition, since only its first and last group can span partitions.
    """
    boundary_groups = (
        partitioned.groupBy("_piece._range")
        .agg(array(F.min("_piece"), F.max("_piece")).alias("ends"))
        .select(explode("ends").alias("_piece"))
    )
    partial_aggs = (
        partitioned.join(broadcast(boundary_groups), "_piece", "left_semi")
        .groupBy("_piece")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    key_cols = [f"_piece.{key}" for key in keys]
    return partial_aggs.select(
        "_piece",
        *(
            replace(measure, value=name)
            .over(key_cols, ["_piece._range"])
            .alias(f"_across_{name}")
            for name, measure in measures.items()
        ),
    )
