"""Read and write Parquet folders, optionally partitioned by ``year``, ``month`` and ``day``.

Writes preserve the input DataFrame's partitioning, so they add no shuffle and use every core.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, make_date

from trackmill.functions.dates import date_literal
from trackmill.operators.metrics import write_with_metrics
from trackmill.sources import files

log = logging.getLogger(__name__)

DAY_COLUMNS = ("year", "month", "day")
# Replaced folders are archived here; cleanup is left to the owner's retention policy.
REPLACED_FOLDER = "_replaced"
# Batch writes create _SUCCESS on completion; streams log committed files in _spark_metadata.
_COMPLETION_MARKERS = ("_SUCCESS", "_spark_metadata")


class IncompleteFolderError(RuntimeError):
    """Raised when a folder is missing or the job that wrote it did not finish."""


def read_complete_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder with its partition columns, raising if it has no completion marker."""
    if not any(
        files.exists(spark, f"{path}/{marker}") for marker in _COMPLETION_MARKERS
    ):
        raise IncompleteFolderError(f"{path} is missing or was not written to the end")
    return spark.read.parquet(path)


def add_day_columns(df: DataFrame, day: date | Column) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` from a fixed date or a date column."""
    conflicts = [name for name in df.columns if name.lower() in DAY_COLUMNS]
    if conflicts:
        log.warning(
            "the date stamp replaces the source columns %s", ", ".join(conflicts)
        )
    value = date_literal(day) if isinstance(day, date) else day
    return df.withColumns(
        {"year": F.year(value), "month": F.month(value), "day": F.day(value)}
    )


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive date range. On a stored folder, other partitions are pruned."""
    partition_date = make_date(*DAY_COLUMNS)
    return df.filter(
        partition_date.between(date_literal(start_date), date_literal(end_date))
    )


def overwrite_folder(df: DataFrame, path: str, day: date) -> int:
    """Replace the whole folder with ``df`` in the ``day`` partition and return the row count.

    Data is written to a staging folder and moved into place only once complete, so a failed write
    leaves the existing folder intact. The previous folder is archived in ``_replaced``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    parent, name = posixpath.split(path)
    run_id = generate_run_id()
    staging_path = posixpath.join(parent, "_incoming", f"{name}-{run_id}")
    _, metrics = write_with_metrics(
        add_day_columns(df, day),
        lambda output_df: output_df.write.partitionBy(*DAY_COLUMNS).parquet(
            staging_path
        ),
        rows_written=count("*"),
    )
    if not metrics["rows_written"]:
        _write_empty_partition(df, staging_path, day)
    if files.exists(spark, path):
        files.move(
            spark, path, posixpath.join(parent, REPLACED_FOLDER, f"{name}-{run_id}")
        )
    files.move(spark, staging_path, path)
    return metrics["rows_written"]


def generate_run_id() -> str:
    """Return a unique id that sorts chronologically, for use by retention policies."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def get_day_partition_path(path: str, day: date) -> str:
    """Return the partition path for ``day``."""
    return f"{path}/year={day.year}/month={day.month}/day={day.day}"


def overwrite_date_range(
    dated_df: DataFrame, path: str, start_date: date, end_date: date
) -> int:
    """Overwrite only the partitions in a date range with the matching rows of ``dated_df``.

    Existing partitions in the range that have no new rows are emptied. Returns the number of rows
    written. To recover from an interrupted write, rerun the same range.
    """
    spark = dated_df.sparkSession
    _, metrics = write_with_metrics(
        filter_date_range(dated_df, start_date, end_date),
        lambda output_df: _overwrite_partitions(output_df, path),
        rows_written=count("*"),
        days=collect_set(make_date(*DAY_COLUMNS).cast("string")),
    )
    written_dates = {date.fromisoformat(day) for day in metrics["days"]}
    for day in (set(iter_partition_dates(spark, path)) or {start_date}) - written_dates:
        if start_date <= day <= end_date:
            _write_empty_partition(dated_df, path, day)
    if not files.exists(spark, f"{path}/_SUCCESS"):
        files.create_marker(spark, f"{path}/_SUCCESS")
    return metrics["rows_written"]


def iter_partition_dates(spark: SparkSession, path: str) -> Iterator[date]:
    """Yield the date of each partition in the folder without opening any files."""

    def list_partition_values(folder: str, column: str) -> list[int]:
        parts = (name.partition("=") for name in files.list_names(spark, folder))
        return [int(value) for name, _, value in parts if name == column]

    for year in list_partition_values(path, "year"):
        for month in list_partition_values(f"{path}/year={year}", "month"):
            for day in list_partition_values(
                f"{path}/year={year}/month={month}", "day"
            ):
                yield date(year, month, day)


def _overwrite_partitions(dated_df: DataFrame, path: str) -> None:
    writer = dated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*DAY_COLUMNS).parquet(path)


def _write_empty_partition(df: DataFrame, path: str, day: date) -> None:
    """Write a schema-only partition for readers, as an empty partitioned write creates no files."""
    df.drop(*DAY_COLUMNS).limit(0).write.mode("overwrite").parquet(
        get_day_partition_path(path, day)
    )
