"""Lenient numeric parsing: unparseable strings become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log2,
    rint,
    substring_index,
    when,
)

# An optional sign, digits and an optional fractional part, which is truncated when parsed.
INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
# Decimal and scientific notation only; rejects NaN, Infinity, hex and type suffixes as in "1f".
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
# Fast path: nearly all decimals have this form, which is cheaper to match and always finite.
_PLAIN_DECIMAL_PATTERN = r"^\d{1,18}+(?!\d)\.?+\d*+\z"


def is_integer_text(text: Column) -> Column:
    """Check for :data:`INTEGER_PATTERN`, which matches ``'85'`` and ``' 85.7 '``, not ``'1e2'``."""
    return text.rlike(INTEGER_PATTERN)


def parse_integer_part(integer_text: Column, data_type: str = "int") -> Column:
    """Parse the integer part of a string that passes :func:`is_integer_text`; null on overflow."""
    return substring_index(integer_text, ".", 1).try_cast(data_type)


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, truncating ``' 85.7 '`` to 85; null for ``'1e2'`` or on overflow."""
    return when(is_integer_text(text), parse_integer_part(text, data_type))


def read_decimal(text: Column) -> Column:
    """Parse a finite double, such as ``'0.73'`` or ``'2.5e-05'``; ``'0,73'`` becomes null."""
    number = text.try_cast("double")
    is_finite = text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN) | is_finite, number)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def binary_magnitude(value: Column) -> Column:
    """Return a power of two near ``abs(value)``, or 1 for 0.

    Dividing by it is exact and prevents overflow and underflow when squaring.
    """
    return coalesce(F.pow(2.0, clamp(floor(log2(F.abs(value))), -1022, 1023)), lit(1.0))


def bucketize_unit_interval(value: Column, num_buckets: int) -> Column:
    """Return the 0-based index of ``value`` among ``num_buckets`` equal-width buckets on [0, 1].

    A boundary value belongs to the upper bucket, and 1 to the last. Floating-point multiplication
    can round a value just below a boundary up to it, so the value is compared with its nearest
    boundary instead of being scaled and floored.
    """
    boundary = rint(value * num_buckets)
    bucket = when(value < boundary / num_buckets, boundary - 1).otherwise(boundary)
    return clamp(bucket, 0, num_buckets - 1).cast("int")
