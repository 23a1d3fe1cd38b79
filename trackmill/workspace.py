"""Materialization of intermediate tables in the cluster's shared folder.

Results of iterative jobs, and results that are read repeatedly, are written here as Parquet. Unlike
cached blocks, a materialized table survives executor loss, and the planner knows its actual size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from trackmill.operators.metrics import write_with_metrics
from trackmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

_stored_in: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str]] = ContextVar("folders made in the current scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    """Return the temporary root folder for local-mode sessions, creating it on first use."""
    folder = tempfile.mkdtemp(prefix="trackmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).resolve()}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a unique, empty folder that is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, path = files.resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders created by :func:`create_temp_folder` inside the block.

    A long-running stream would otherwise accumulate the intermediate tables of every batch.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _remove_temp_folder(spark, folder)


def _remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder created by :func:`create_temp_folder`."""
    file_system, path = files.resolve(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query inside the block as soon as it completes.

    Once a result is materialized, its shuffle files are never read again. By default they remain
    until garbage collection, so a multi-step job would need disk space for all its steps at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, truncating the lineage."""
    return _store(rows, create_temp_folder(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    folder = create_temp_folder(spark, label)
    with short_lived_folders(spark):
        return _store(build(), folder)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _stored_in[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete tables from :func:`materialize` that are no longer needed; other DataFrames are ignored."""
    for df in dfs:
        if folder := _stored_in.pop(df, None):
            _remove_temp_folder(df.sparkSession, folder)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also evaluate the aggregate ``metrics`` in the same pass."""
    return write_with_metrics(
        rows, lambda observed_df: materialize(observed_df, label), **metrics
    )


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, rows_written=count("*")
    )
    return materialized_df, metrics["rows_written"]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``action`` on a few independent items, one thread each, so their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
