"""Size-bounded Bloom filters that prune non-matching rows before a shuffle.

A filter only decides which rows reach an exact join or aggregation. A saturated filter produces
more false positives, but never false negatives.
"""

import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr, lit, pmod, xxhash64

from trackmill.operators.metrics import is_broadcastable
from trackmill.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Caps each filter at 32 MiB.
MAX_WORDS = 1 << 22
_BLOOM_KEYS_PER_WORD = 3
# The low bits of a hash select a 64-bit word; the six bits at each offset select a bit in it.
_HASH_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over 64-bit hashes."""

    words: np.ndarray

    @classmethod
    def sized(cls, df: DataFrame, hash_col: Column, num_words: int) -> "Sieve":
        """Build a filter from ``hash_col``, collecting only non-zero words to the driver.

        ``num_words`` must be a power of two.
        """
        words = np.zeros(num_words, np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _HASH_BIT_SHIFTS
        )
        nonzero_words = (
            df.select(hash_col.alias("hash"))
            .groupBy(pmod("hash", lit(num_words)).alias("place"))
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each hash."""
        hashes = hashes.view(np.int64)
        masks = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _HASH_BIT_SHIFTS)
        )
        return self.words[hashes & (len(self.words) - 1)] & masks == masks

    def may_hold(self, hash_col: Column | str) -> Column:
        """Apply the :meth:`passes` membership test to a column of hashes."""

        @arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        return might_contain(hash_col)


def might_be_in(key: str, keys_df: DataFrame) -> Column:
    """Return a predicate for ``key`` being in ``keys_df``, with rare false positives.

    ``keys_df`` must have a single column of the same type as ``key``.
    """
    num_words = min(
        1 << (keys_df.count() // _BLOOM_KEYS_PER_WORD).bit_length(), MAX_WORDS
    )
    bloom_filter = Sieve.sized(keys_df, xxhash64(keys_df[0]), num_words)
    return col(key).isNotNull() & bloom_filter.may_hold(xxhash64(key))


def bloom_join_filter(key: str, keys_df: DataFrame) -> Column:
    """Return :func:`might_be_in`, or a true literal if broadcasting already avoids the shuffle."""
    return lit(True) if is_broadcastable(keys_df) else might_be_in(key, keys_df)


def might_be_duplicate(df: DataFrame, key: str) -> Column:
    """Return a predicate for ``key`` being duplicated in ``df``, with rare false positives."""
    counts = df.groupBy(xxhash64(key).alias("hash")).count()
    duplicates = materialize(
        counts.filter(col("count") > 1).select("hash"), "repeated-keys"
    )
    num_words = min(1 << duplicates.count().bit_length(), MAX_WORDS)
    return Sieve.sized(duplicates, col("hash"), num_words).may_hold(xxhash64(key))


def bloom_anti_join(df: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    """Anti join two materialized tables on ``key`` while shuffling very few full rows.

    Rows that the Bloom filter proves have no match skip the shuffle. For the rest only the keys are
    joined, and full rows are then fetched for the few false positives.
    """
    excluded = excluded.select(key)
    if is_broadcastable(excluded) or is_broadcastable(df):
        return df.join(excluded, key, "left_anti")
    might_match = might_be_in(key, excluded)
    unmatched = df.select(key).filter(might_match).join(excluded, key, "left_anti")
    unmatched = materialize(unmatched, "cleared-keys")
    false_positives = df.filter(bloom_join_filter(key, unmatched)).join(
        unmatched, key, "left_semi"
    )
    return df.filter(~might_match).unionByName(false_positives)
