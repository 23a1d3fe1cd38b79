import csv
import random
import re
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import (
    collect_sorted_rows,
    session_settings,
)
from trackmill import workspace
from trackmill.schemas import TRACK_COLUMNS
from trackmill.sources import files, folders


def test_overwrite_folder_drops_old_partitions_even_in_dynamic_mode(spark, tmp_path):
    path = str(tmp_path / "days")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert folders.overwrite_folder(spark.range(3), path, date(2024, 2, 29)) == 3
        assert folders.overwrite_folder(spark.range(1), path, date(2024, 3, 1)) == 1
    assert collect_sorted_rows(folders.read_complete_folder(spark, path)) == [
        (0, 2024, 3, 1)
    ]

    assert folders.overwrite_folder(spark.range(0), path, date(2024, 3, 2)) == 0
    empty_df = folders.read_complete_folder(spark, path)
    assert (empty_df.columns, empty_df.count()) == (["id", "year", "month", "day"], 0)


def test_add_day_columns_warns_when_overwriting_a_column(spark, caplog):
    result = folders.add_day_columns(spark.range(1).toDF("Year"), date(2024, 3, 1))
    assert collect_sorted_rows(result) == [(2024, 3, 1)]
    assert "Year" in caplog.text


def test_intermediate_tables_are_written_under_shared_root(spark):
    materialized_df, count = workspace.materialize_with_count(
        spark.range(10), "numbers"
    )
    assert count == materialized_df.count() == 10
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    external_df = spark.read.parquet(f"{tmp_path}/theirs")
    materialized_df = workspace.materialize(external_df, "copy")
    workspace.release_materialized(materialized_df, external_df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (materialized_df, external_df)
    ] == [False, True]


def test_short_lived_folders_deletes_only_folders_created_in_scope(spark):
    def create_folder(label):
        return workspace.create_temp_folder(spark, label)

    existing_folder = create_folder("before")
    with workspace.short_lived_folders(spark):
        scoped_folders = [
            create_folder("inside"),
            *workspace.run_concurrently(spark, create_folder, ["left", "right"]),
        ]
    folder_exists = [
        files.exists(spark, folder)
        for folder in (existing_folder, *scoped_folders, create_folder("after"))
    ]
    assert folder_exists == [True, False, False, False, True]


def test_materialize_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    def build():
        intermediate_df = workspace.materialize(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert collect_sorted_rows(
        workspace.materialize_result(spark, build, "result")
    ) == [(1,), (2,)]
    assert {files.exists(spark, path) for path in intermediate_files} == {False}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
