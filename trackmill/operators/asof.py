"""As-of (point-in-time) joins against versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from trackmill.operators.running import RunningAggregate, with_running_aggregates
from trackmill.operators.skew import salted_join


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from <= event_time``.

    A null ``valid_from`` sorts before any timestamp. Events that precede all versions get nulls.

    A range join would compare every event of a hot key with every version. Instead, versions and
    distinct event times are unioned into one timeline and the latest version is forward-filled.
    """
    value_columns = [name for name in versions.columns if name not in (key, valid_from)]
    version_starts = versions.select(
        key,
        col(valid_from).alias(event_time),
        lit(False).alias("_is_event"),
        struct(valid_from, *value_columns).alias("_version"),
    )
    distinct_events = (
        events.select(key, event_time).distinct().withColumn("_is_event", lit(True))
    )
    timeline = with_running_aggregates(
        version_starts.unionByName(distinct_events, allowMissingColumns=True),
        [key],
        [event_time, "_is_event"],
        _in_force=RunningAggregate(F.max, "_version"),
    )
    matches = timeline.filter("_is_event").select(
        key, event_time, *(f"_in_force.{name}" for name in value_columns)
    )
    return salted_join(events, matches, [key, event_time], "left", spread_by=spread_by)
