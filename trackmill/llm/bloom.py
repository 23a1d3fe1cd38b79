"""A bounded-size Bloom filter that prunes non-matching rows before a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmill.operators.sieve import MAX_WORDS, Sieve


class BloomFilter(Sieve):
    """A ``Sieve`` with several bitset words per hash, since each false positive shuffles a text."""

    @classmethod
    def of(cls, df: DataFrame, column: str, nb_rows: int) -> Sieve:
        """Build a filter from the hashes in ``column``."""
        return cls.sized(df, col(column), min(4 << nb_rows.bit_length(), MAX_WORDS))
