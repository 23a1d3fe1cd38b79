"""Compare and pair group members without collecting a whole group into one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trackmill.operators.metrics import get_parallelism
from trackmill.operators.skew import salted_join
from trackmill.workspace import materialize, materialize_with_count

# Joining two blocks of a group produces at most about 65,000 pairs.
BLOCK_MEMBERS = 256


def set_fingerprint(member_col: str) -> Column:
    """Aggregate distinct members into an order-independent 128-bit hash of the set."""
    return array(*(bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2)))


def pairs_within_groups(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Pair each row of ``df`` with every other member of its group, added as ``partner``.

    Use this only when the output itself consists of pairs. The cost is quadratic in group size, so
    large groups are split into blocks, and each pair of blocks can be joined in a separate task.
    ``df`` is read several times and should be materialized.
    """
    num_blocks = ceil(count("*") / BLOCK_MEMBERS).alias("_blocks")
    large_groups = df.groupBy(key).agg(num_blocks).filter(col("_blocks") > 1)
    large_groups, num_large_groups = materialize_with_count(
        large_groups, "large-groups"
    )
    is_not_self = col(member_col) != col("partner")
    if not num_large_groups:
        partners = df.select(key, col(member_col).alias("partner"))
        return df.join(partners, key).filter(is_not_self)

    sized = salted_join(df, large_groups, [key], "left", spread_by=member_col).fillna(
        1, "_blocks"
    )
    sized = materialize(sized, "blocked-members")
    join_keys = [key, "_block", "_partner_block"]

    def partition_by_block(
        side: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        cols = {
            block_col: pmod(xxhash64(member_col), "_blocks"),
            other_block_col: explode(sequence(lit(0), col("_blocks") - 1)),
        }
        # An explicit count stops AQE from coalescing partitions that only grow in the join.
        return (
            side.withColumns(cols)
            .drop("_blocks")
            .repartition(get_parallelism(side), *join_keys)
        )

    partners = partition_by_block(
        sized.select(key, member_col, "_blocks"), "_partner_block", "_block"
    )
    pairs = partition_by_block(sized, "_block", "_partner_block").join(
        partners.withColumnRenamed(member_col, "partner"), join_keys
    )
    return pairs.filter(is_not_self).drop("_block", "_partner_block")
