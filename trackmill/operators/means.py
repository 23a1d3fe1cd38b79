"""Group means, computed directly, from partial sums, or from totals that support retraction."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    floor,
    greatest,
    lit,
    log10,
    rint,
    try_divide,
    when,
)

# Values are stored as integer multiples of 10 ** (scale - 12). The scale is 0 below one million
# and increases in steps of 6, so the units of any finite double fit in 64 bits.
_UNIT_DIGITS = 12
_SCALE_STEP = 6
_UNITS_TYPE = "decimal(38,0)"


def group_means(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each group's ``avg_<feature>``, ignoring nulls, and its row count as ``nb_tracks``."""
    means = [avg(feature).alias(f"avg_{feature}") for feature in features]
    return df.groupBy(*keys).agg(*means, count("*").alias("nb_tracks"))


def group_sums(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    weight_column: str | None = None,
) -> DataFrame:
    """Compute partial sums and counts for group means, optionally weighted by ``weight_column``."""
    weight = col(weight_column) if weight_column else lit(1)
    sums = {"nb_tracks": weight}
    for feature in features:
        sums[f"sum_{feature}"] = col(feature).cast("double") * weight
        sums[f"known_{feature}"] = when(col(feature).isNotNull(), weight)
    return df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )


def means_from_sums(
    sums: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Merge :func:`group_sums` output by ``keys`` into the schema of :func:`group_means`."""
    means = [
        (F.sum(f"sum_{feature}") / F.sum(f"known_{feature}")).alias(f"avg_{feature}")
        for feature in features
    ]
    return sums.groupBy(*keys).agg(*means, F.sum("nb_tracks").alias("nb_tracks"))


@dataclass(frozen=True)
class AdditiveTotals:
    """Retractable totals of ``features`` that yield means in the schema of :func:`group_means`.

    Floating-point sums cannot be retracted exactly: adding and then subtracting an outlier such as
    1e20 loses the rest of the sum. These totals are integers, with very different magnitudes kept
    in separate rows, so retracting a row restores the previous totals exactly.
    """

    features: Sequence[str]

    def of(self, df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
        """Convert each row to weighted, unaggregated totals; a negative ``weight`` retracts it."""
        columns = {"nb_tracks": weight.cast("bigint")}
        for feature in self.features:
            value = col(feature).cast("double")
            steps = greatest(floor(log10(F.abs(value)) / _SCALE_STEP), lit(0))
            scale = (steps * _SCALE_STEP).cast("int")
            units = rint(value * F.pow(10.0, _UNIT_DIGITS - scale)).cast("bigint")
            columns[f"scale_{feature}"] = scale
            columns[f"units_{feature}"] = (units.cast("decimal(19,0)") * weight).cast(
                _UNITS_TYPE
            )
            columns[f"known_{feature}"] = value.isNotNull().cast("bigint") * weight
        return df.select(
            *keys, *(column.alias(name) for name, column in columns.items())
        )

    def negated(self, totals: DataFrame) -> DataFrame:
        """Return the retraction rows that cancel ``totals``."""
        return totals.withColumns({name: -col(name) for name in self._sums()})

    def summed(self, keys: Sequence[str], *partials: DataFrame) -> DataFrame:
        """Sum partial totals by ``keys`` and scale. Fully retracted groups remain, with zeros."""
        group_keys = [*keys, *(f"scale_{feature}" for feature in self.features)]
        combined = reduce(
            DataFrame.union, (df.select(*group_keys, *self._sums()) for df in partials)
        )
        return combined.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in self._sums())
        )

    def means(self, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the means and row count of each non-empty group."""
        means = []
        for feature in self.features:
            non_null_count = F.sum(f"known_{feature}")
            # Decimal arithmetic would round to six places; casting from a string rounds only once.
            exponent = col(f"scale_{feature}") - _UNIT_DIGITS
            total = F.sum(concat(f"units_{feature}", lit("E"), exponent).cast("double"))
            means.append(try_divide(total, non_null_count).alias(f"avg_{feature}"))
        groups = totals.groupBy(*keys).agg(
            *means, F.sum("nb_tracks").alias("nb_tracks")
        )
        return groups.filter(col("nb_tracks") > 0)

    def _sums(self) -> list[str]:
        prefixes = ("units", "known")
        return [
            "nb_tracks",
            *(
                f"{prefix}_{feature}"
                for feature in self.features
                for prefix in prefixes
            ),
        ]
