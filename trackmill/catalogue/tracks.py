"""Validation, type casting and deduplication of raw track rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, length, when

from trackmill.functions.dates import year_to_decade, release_year
from trackmill.functions.numbers import (
    is_integer_text,
    read_decimal,
    parse_integer_part,
)
from trackmill.functions.ordering import descending
from trackmill.operators.dedupe import first_per_key
from trackmill.schemas import TRACK_COLUMNS

MAX_POPULARITY = 100
# A track is a hit if its popularity exceeds this value.
HIT_THRESHOLD = 70
# First decade in time-series analyses; earlier dates are too sparse or unreliable.
FIRST_DECADE = 1920

DECIMAL_COLUMNS = ("danceability", "energy", "tempo")
_TIE_BREAK_COLUMNS = tuple(
    name for name in TRACK_COLUMNS if name not in ("id", "popularity")
)
_DERIVED_FROM = {"release_year": "release_date", "decade": "release_date"}


def is_hit(popularity_column: str = "popularity") -> Column:
    """Check whether popularity exceeds :data:`HIT_THRESHOLD`."""
    return col(popularity_column) > HIT_THRESHOLD


def in_covered_decade() -> Column:
    """Check whether the decade is non-null and not before :data:`FIRST_DECADE`."""
    return col("decade") >= FIRST_DECADE


def validation_rules() -> dict[str, Column]:
    """Return the predicates a raw row must pass, keyed by rejection reason. A null result fails."""
    popularity = col("popularity")
    duration = col("duration_ms")
    in_range = parse_integer_part(popularity).between(0, MAX_POPULARITY)
    return {
        "null_id": col("id").isNotNull(),
        "null_name": col("name").isNotNull(),
        "bad_popularity": is_integer_text(popularity) & in_range,
        "bad_duration": is_integer_text(duration)
        & (parse_integer_part(duration, "bigint") > 0),
        "bad_release_date": length("release_date") >= 4,
    }


def is_valid() -> Column:
    """Check whether a raw row passes every validation rule. The result is never null."""
    return reduce(and_, validation_rules().values()).eqNullSafe(True)


def valid_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Filter to valid rows, cast numeric columns, and add ``release_year`` and ``decade``.

    An unparseable audio feature or year becomes null and the row is kept. Other columns pass
    through unchanged.
    """
    parsed_columns = {
        "popularity": parse_integer_part(col("popularity")),
        "duration_ms": parse_integer_part(col("duration_ms"), "bigint"),
        **{name: read_decimal(col(name)) for name in DECIMAL_COLUMNS},
        "release_year": release_year(col("release_date")),
    }
    return (
        raw_tracks.filter(reduce(and_, validation_rules().values()))
        .withColumns(parsed_columns)
        .withColumn("decade", year_to_decade(col("release_year")))
    )


def rejected_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`valid_tracks` drops, with all their rejection ``reasons``."""
    reasons = [when(failed, reason) for reason, failed in _failure_conditions().items()]
    return raw_tracks.filter(~is_valid()).withColumn(
        "reasons", concat_ws(",", *reasons)
    )


def validation_metrics() -> dict[str, Column]:
    """Return aggregates that count raw rows read, kept and dropped, and failures per rule."""
    valid_count = count_if(is_valid())
    return {
        "rows_read": count("*"),
        "rows_kept": valid_count,
        "rows_dropped": count("*") - valid_count,
        **{
            reason: count_if(failed) for reason, failed in _failure_conditions().items()
        },
    }


def validation_counts(raw_tracks: DataFrame) -> DataFrame:
    """Compute :func:`validation_metrics` in a single pass, returning one row per metric."""
    metrics = validation_metrics()
    counts = raw_tracks.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return counts.unpivot([], list(metrics), "metric", "nb_rows")


def deduplicate_tracks(
    valid_df: DataFrame, columns: Sequence[str] | None = None, **totals: Column
) -> DataFrame:
    """Keep the most popular row per id, breaking ties by the remaining columns in order.

    ``columns`` lists the output columns besides ``id``. Tie-breakers after the last requested
    column cannot affect the result, so they are not read, parsed or shuffled. ``totals`` are
    aggregates over all rows of each id, computed in the same pass.
    """
    selected = (
        [name for name in valid_df.columns if name != "id"]
        if columns is None
        else list(columns)
    )
    source_columns = {_DERIVED_FROM.get(name, name) for name in selected}
    num_tie_breakers = max(
        (i for i, name in enumerate(_TIE_BREAK_COLUMNS, 1) if name in source_columns),
        default=0,
    )
    order_by = [descending("popularity"), *_TIE_BREAK_COLUMNS[:num_tie_breakers]]
    return first_per_key(valid_df, ["id"], order_by, ["id", *selected], **totals)


def _failure_conditions() -> dict[str, Column]:
    return {
        reason: ~rule.eqNullSafe(True) for reason, rule in validation_rules().items()
    }
