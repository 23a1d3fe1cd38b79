"""Compaction: merge the small files that frequent appends leave in daily partitions."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from trackmill.plans.job import job
from trackmill.sources import files
from trackmill.sources.folders import (
    REPLACED_FOLDER,
    get_day_partition_path,
    generate_run_id,
    iter_partition_dates,
)
from trackmill.workspace import run_concurrently

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# Partitions with at most this many files are never worth compacting.
FEW_FILES = 4
_MAX_CONCURRENT_DAYS = 8


@dataclass(frozen=True)
class CompactionReport:
    """Row and data file counts of one daily partition, before and after compaction."""

    day: date
    nb_rows_before: int
    nb_rows_after: int
    nb_files_before: int
    nb_files_after: int


def compact_days(
    spark: SparkSession,
    folder: str,
    first_day: date,
    last_day: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionReport]:
    """Compact each daily partition in the range that has more files than its size requires.

    Each partition is written to a staging folder and its row count verified before it replaces the
    original, which is backed up in ``_replaced``. A swap interrupted between those two moves is
    completed by the next run. Concurrent writes to these partitions are not allowed.
    """
    with job("compact", folder=folder, first_day=first_day, last_day=last_day):
        if files.exists(spark, f"{folder}/_spark_metadata"):
            raise ValueError(
                f"{folder} belongs to a stream, whose list of files must stay true"
            )
        _complete_pending_swaps(spark, folder)
        days = sorted(
            day
            for day in iter_partition_dates(spark, folder)
            if first_day <= day <= last_day
        )
        run_id, reports = generate_run_id(), []
        for start in range(0, len(days), _MAX_CONCURRENT_DAYS):
            reports += run_concurrently(
                spark,
                lambda day: _compact_day(spark, folder, day, target_bytes, run_id),
                days[start : start + _MAX_CONCURRENT_DAYS],
            )
        for report in reports:
            log.info("%s", report)
        return reports


def _compact_day(
    spark: SparkSession, folder: str, day: date, target_bytes: int, run_id: str
) -> CompactionReport:
    live_path, staging_path, backup_path = _compaction_paths(folder, day, run_id)
    file_sizes = files.get_data_file_sizes(spark, live_path)
    if not file_sizes:
        return CompactionReport(day, 0, 0, 0, 0)
    df = spark.read.parquet(live_path, mergeSchema=True)
    num_rows = df.count()
    max_files = max(FEW_FILES, math.ceil(sum(file_sizes.values()) / target_bytes))
    if len(file_sizes) <= max_files:
        return CompactionReport(
            day, num_rows, num_rows, len(file_sizes), len(file_sizes)
        )

    # Repartition by source file and row index, which are deterministic across task retries.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    df.repartition(max_files, row_hash).write.option("maxRecordsPerFile", 0).parquet(
        staging_path
    )
    num_written = spark.read.parquet(staging_path).count()
    if (
        num_written != num_rows
        or files.get_data_file_sizes(spark, live_path) != file_sizes
    ):
        raise RuntimeError(
            f"{live_path} changed while it was compacted, and is left as it is"
        )
    files.move(spark, live_path, backup_path)
    files.move(spark, staging_path, live_path)
    return CompactionReport(
        day,
        num_rows,
        num_written,
        len(file_sizes),
        len(files.get_data_file_sizes(spark, live_path)),
    )


def _complete_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Promote each staged partition whose original files have already been moved to backup."""
    for run_id in files.list_names(spark, f"{folder}/_incoming"):
        for day in list(iter_partition_dates(spark, f"{folder}/_incoming/{run_id}")):
            live_path, staging_path, backup_path = _compaction_paths(
                folder, day, run_id
            )
            if files.exists(spark, backup_path):
                # Move files individually, as rows may have been appended since the interruption.
                for name in files.get_data_file_sizes(spark, staging_path):
                    files.move(spark, f"{staging_path}/{name}", f"{live_path}/{name}")


def _compaction_paths(folder: str, day: date, run_id: str) -> list[str]:
    roots = (
        folder,
        f"{folder}/_incoming/{run_id}",
        f"{folder}/{REPLACED_FOLDER}/{run_id}",
    )
    return [get_day_partition_path(root, day) for root in roots]
