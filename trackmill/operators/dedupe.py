"""Deduplicate to one complete row per key.

These operators use aggregations instead of window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, struct

from trackmill.functions.ordering import Order, SortKey, to_sort_keys


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str] | None = None,
    **totals: Column,
) -> DataFrame:
    """Keep each key's first row in ``order``. Descending sort columns must be int or double.

    Returns ``columns`` (all by default) and the ``totals`` aggregates over all rows of the key.
    """
    columns = columns or df.columns
    sort_keys = to_sort_keys(order)
    ascending_columns = {key.name for key in sort_keys if not key.descending}
    value_columns = [name for name in columns if name not in keys]
    sort_struct = struct(
        *(field for key in sort_keys for field in _ascending_sort_fields(key)),
        *(name for name in value_columns if name not in ascending_columns),
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min(sort_struct).alias("_row"),
            *(expr.alias(name) for name, expr in totals.items()),
        )
        .select(*_unpack_columns(columns, keys), *totals)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep each key's latest row by ``version_columns``, treating a null version as the oldest."""
    value_columns = [
        name for name in df.columns if name not in (*keys, *version_columns)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*version_columns, *value_columns)).alias("_row"))
        .select(*_unpack_columns(df.columns, keys))
    )


def _ascending_sort_fields(key: SortKey) -> list[Column]:
    """Return struct fields whose ascending order matches the sort order of ``key``."""
    column = col(key.name)
    null_order = column.isNotNull() if key.nulls_first else column.isNull()
    if key.descending:
        return [null_order, ~isnan(column), -column.cast("double")]
    return [null_order, column]


def _unpack_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"_row.{name}" for name in columns]
