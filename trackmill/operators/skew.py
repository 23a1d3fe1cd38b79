"""Hot key detection and salted joins for skewed data.

Adaptive execution splits a skewed join only when both sides come directly from a shuffle, which is
not the case when one side was just aggregated by the join key, and it never splits the right side
of a left join. Salting works in every plan.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trackmill.operators.metrics import is_broadcastable, get_parallelism

# Minimum row count for a key to be considered hot; the session setting overrides the default.
HOT_KEY_SETTING = "spark.trackmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
MIN_TASKS = 64
# A key outside the top n has under 1/n of the rows, here 1/16 of an evenly loaded task's share.
_HOT_KEYS_PER_TASK = 16
# Salt buckets for a key at the threshold. Grows with the key's row count, up to the task count.
_MIN_SALT_BUCKETS = 32
_SAMPLED_ROWS_PER_HOT_KEY = 50


class HotKeys:
    """Detects high-frequency values of ``keys`` in ``df`` by sampling on first use.

    The result can be reused across joins, including those whose join keys start with ``keys``. It
    only affects partitioning, never the join result, so ``df`` may be any cheap proxy for the
    table being joined.
    """

    def __init__(self, df: DataFrame, *keys: str | Column) -> None:
        self._rows = df
        self._keys = keys

    @cached_property
    def hashes(self) -> dict[int, int]:
        """Salt bucket counts by hot key hash. Empty if the table is small enough to broadcast."""
        if is_broadcastable(self._rows):
            return {}
        min_rows = int(
            self._rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        num_tasks = max(get_parallelism(self._rows), MIN_TASKS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = self._rows.sample(fraction, seed=0).select(*self._keys)
        top_keys = (
            sample.groupBy(xxhash64(*sample.columns))
            .agg((F.count("*") / (min_rows * fraction)).alias("heat"))
            .filter(col("heat") >= 1)
            .orderBy(desc("heat"))
            .limit(_HOT_KEYS_PER_TASK * num_tasks)
        )
        return {
            key_hash: min(
                _MIN_SALT_BUCKETS << math.ceil(math.log2(skew_ratio)), num_tasks
            )
            for key_hash, skew_ratio in top_keys.collect()
        }

    def slices(self, keys: Sequence[str]) -> Column:
        """Return the salt bucket count for the key in columns ``keys``; 1 unless it is hot."""
        key_hash = xxhash64(*keys[: len(self._keys)])
        num_buckets = lit(1)
        for bucket_count in set(self.hashes.values()):
            hot_hashes = [
                hash_ for hash_, count in self.hashes.items() if count == bucket_count
            ]
            num_buckets = when(key_hash.isin(hot_hashes), bucket_count).otherwise(
                num_buckets
            )
        return num_buckets

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true where the columns ``keys`` form a hot key."""
        return self.slices(keys) > 1


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute an inner or left ``facts.join(dimension, on, how)``, salting hot keys.

    Fact rows with a hot key are spread over salt buckets, and only that key's dimension rows are
    replicated to every bucket. The salt hashes the ``spread_by`` column and the partition id, so
    duplicate rows are spread too, and salts are deterministic across task retries.

    Hot keys are detected in ``facts`` unless ``hot`` is given. Detection is skipped if Spark will
    broadcast the dimension.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    join_keys = list(on)
    hot = hot or HotKeys(facts, *join_keys)
    if is_broadcastable(dimension) or not hot.hashes:
        return facts.join(dimension, join_keys, how)

    num_buckets = hot.slices(join_keys)
    salted = facts.withColumn(
        "_slice", pmod(F.hash(spread_by, spark_partition_id()), num_buckets)
    )
    replicated = dimension.withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, "_slice"], how).drop("_slice")


def many_to_many_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run :func:`salted_join` against a dimension that may also be skewed.

    The dimension's hot keys are joined separately, with the sides swapped. The main join gets one
    placeholder row for each of them, so that their fact rows are not treated as unmatched.
    """
    dim_hot_keys = HotKeys(dimension, *on)
    if not dim_hot_keys.hashes:
        return salted_join(facts, dimension, on, how, spread_by=spread_by, hot=hot)

    is_hot = dim_hot_keys.holds(on)
    hot_dim = dimension.filter(is_hot)
    placeholders = hot_dim.select(*on).distinct().withColumn("_joined_apart", lit(True))
    main_dim = dimension.filter(~is_hot).unionByName(
        placeholders, allowMissingColumns=True
    )
    main = salted_join(facts, main_dim, on, how, spread_by=spread_by, hot=hot)
    swapped = salted_join(
        hot_dim, facts.filter(is_hot), on, spread_by=on[0], hot=dim_hot_keys
    )
    return (
        main.filter(col("_joined_apart").isNull())
        .drop("_joined_apart")
        .unionByName(swapped)
    )
