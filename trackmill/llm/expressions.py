"""Column expressions for per-row text scanning, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array copies it, so this makes log2(n) passes with a doubling offset instead.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(
                combine(get(acc, i - offset), x)
            ),
        )

    def scan(bound_values: Column) -> Column:
        last_step = length(F.bin(size(bound_values))) - 1
        return aggregate(sequence(lit(0), last_step), bound_values, scan_step)

    return let(values, scan)


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets use the unit of ``length_fn`` (code points by default), and ``end`` is exclusive. The
    pattern must not match the empty string.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(
            gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = zip_with(
            cumulative_scan(strides, lambda acc, x: acc + x),
            values,
            lambda end, value: struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
