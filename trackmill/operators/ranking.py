"""Top-k selection and row numbering without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from trackmill.functions.ordering import Order, to_sort_columns, to_sort_keys
from trackmill.operators.metrics import get_parallelism
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize

_SALT_BUCKETS = 256
_MIN_SCAN_TASKS = 4096


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ``order``.

    Each task emits its local top-k, which a single task then merges. To keep that merge small, a
    very large table's input splits are coalesced into a few thousand partitions.
    """
    scan_tasks = max(get_parallelism(df), _MIN_SCAN_TASKS)
    return df.coalesce(scan_tasks).orderBy(*to_sort_columns(order)).limit(limit)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows in ``order``, with a 1-based ``position``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so a hot group
    shuffles ``limit`` rows per task. See :func:`top_per_large_group` for larger limits and for groups
    that span all tasks.
    """
    window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= limit
    )


def top_per_large_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Run a salted, two-stage :func:`top_per_group`, for tables made up of a few large groups."""
    salt = pmod(F.hash(*(key.name for key in to_sort_keys(order))), lit(_SALT_BUCKETS))
    candidates = top_per_group(
        df.withColumn("_heat", salt), [*keys, "_heat"], order, limit
    )
    return top_per_group(candidates.drop("_heat", "position"), keys, order, limit)


def with_row_index(df: DataFrame, order: Order) -> DataFrame:
    """Add a 0-based ``row_index`` in ``order`` and the ``total`` row count.

    Rows are range-partitioned, then sorted and numbered within each partition. They are materialised
    before the partitions are counted, since recomputation could choose different range boundaries.
    """
    sort_columns = to_sort_columns(order)
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = (
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(id_columns)
    )
    sorted_df = materialize(sorted_df, "sorted-rows")
    # One row per shuffle partition, regardless of table size.
    partition_sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("nb_rows"), F.max("_serial").alias("last_serial")
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sizes.select(
        "_range",
        (F.sum("nb_rows").over(running_window) - 1 - col("last_serial")).alias(
            "_offset"
        ),
        F.sum("nb_rows").over(full_window).alias("total"),
    )
    return (
        sorted_df.join(broadcast(offsets), "_range")
        .withColumn("row_index", col("_serial") + col("_offset"))
        .drop("_range", "_serial", "_offset")
    )


def join_top_entries(
    requests: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    spread_by: str
) -> DataFrame:
    """Join each request to the top entries matching its ``keys``, limited by its ``depth`` column.

    Entries are numbered once and joined on ``row_index``, so the cost of a request scales with its
    depth rather than with the length of the ranking.
    """
    ranked = with_row_index(entries, [*keys, *order]).drop("total")
    first_index = lit(0)
    last_index = col("depth") - 1
    if keys:
        index_bounds = ranked.groupBy(*keys).agg(
            F.min("row_index").alias("_first"), F.max("row_index").alias("_last")
        )
        requests = salted_join(requests, index_bounds, keys, spread_by=spread_by)
        first_index = col("_first")
        last_index = least(col("_first") + last_index, "_last")
    lookups = requests.withColumn(
        "row_index", explode(sequence(first_index, last_index.cast("bigint")))
    )
    matches = salted_join(
        lookups, ranked.drop(*keys), ["row_index"], spread_by=spread_by
    )
    return matches.drop("_first", "_last", "depth")
