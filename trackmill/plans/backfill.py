"""Backfill: load or reload a date range of the bronze table, partitioned by received date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from trackmill.functions.dates import date_literal
from trackmill.plans.job import job
from trackmill.sources.folders import (
    read_complete_folder,
    overwrite_date_range,
    add_day_columns,
    filter_date_range,
)

log = logging.getLogger(__name__)


def load_days(
    deliveries: DataFrame, bronze_path: str, first_day: date, last_day: date
) -> int:
    """Overwrite only partitions ``first_day`` to ``last_day`` and return the written row count."""
    with job(
        "backfill", bronze_path=bronze_path, first_day=first_day, last_day=last_day
    ):
        if first_day > last_day:
            raise ValueError(
                f"the first day {first_day} is after the last day {last_day}"
            )
        # Filter on the raw timestamp so that predicate pushdown skips the other days' data.
        start = date_literal(first_day).cast("timestamp_ntz")
        end = date_add(date_literal(last_day), 1).cast("timestamp_ntz")
        received_at = col("received_at")
        in_range = (received_at >= start) & (received_at < end)
        bronze_df = add_day_columns(
            deliveries.filter(in_range), received_at.cast("date")
        )
        num_written = overwrite_date_range(bronze_df, bronze_path, first_day, last_day)
        log.info("%s to %s: %d rows written", first_day, last_day, num_written)
        return num_written


def read_days(
    spark: SparkSession, bronze_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Read a date range from the bronze table using partition pruning."""
    return filter_date_range(
        read_complete_folder(spark, bronze_path), first_day, last_day
    )
