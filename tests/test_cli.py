import json
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    collect_sorted_rows,
    track,
    update,
    write_parquet,
    write_tables,
)
from trackmill.cli import main


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "arguments", [[], ["ingest", "a.csv"], ["enrich", "bronze"], ["publish"]]
)
def test_missing_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: trackmill" in capsys.readouterr().err


def test_report_saves_output_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", [track("t", "ab")])
    run("report", "collaboration_pairs", data_dir, "--save", tmp_path / "pairs")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/pairs")) == [
        ("a", "b", 1, 50.0, 1994)
    ]


def test_persistent_catalog_accepts_cities_differing_by_trailing_space(spark, tmp_path):
    rows = [("1", "Inn", "Lyon", None), ("2", "Inn", "Lyon ", None)]
    schema = "id string, name string, city string, state string"
    write_parquet(tmp_path / "raw.parquet", rows, schema)
    # The catalog implementation is fixed at Spark startup, so run the command in a subprocess.
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "trackmill", "curate", "raw.parquet"]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    curated_df = spark.read.parquet(f"{tmp_path}/spark-warehouse/breweries_curated")
    assert collect_sorted_rows(curated_df, "id", "city") == [(1, "Lyon"), (2, "Lyon ")]
