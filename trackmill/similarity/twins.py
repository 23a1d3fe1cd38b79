"""Handling of arbitrarily large groups of exact duplicates in nearest-neighbour search.

A search for ``k`` neighbours needs only ``k + 1`` items per key. If a key has that many, they are
the nearest neighbours of every item with that key, so those items skip the search.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
)

from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import salted_join


def representatives(items: DataFrame, key_column: str, k: int) -> DataFrame:
    """Keep up to ``k + 1`` items per key, setting ``needs_search`` for keys that have fewer."""
    top_items = top_per_group(items, [key_column], ["id"], k + 1)
    needs_search = count("*").over(Window.partitionBy(key_column)) <= k
    return top_items.select("id", key_column, needs_search.alias("needs_search"))


def find_duplicate_neighbours(
    items: DataFrame, representative_items: DataFrame, key_column: str, k: int
) -> DataFrame:
    """Return ``id``, ``position`` and ``neighbour_id`` for all items whose key needs no search."""
    duplicates = (
        representative_items.filter(~col("needs_search"))
        .groupBy(key_column)
        .agg(sort_array(collect_list("id")).alias("twins"))
    )
    neighbour_ids = F.slice(array_remove("twins", col("id")), 1, k)
    return (
        salted_join(items, duplicates, [key_column], spread_by="id")
        .select("id", posexplode(neighbour_ids).alias("place", "neighbour_id"))
        .select("id", (col("place") + 1).alias("position"), "neighbour_id")
    )
