import os
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import session_settings
from trackmill import workspace
from trackmill.operators.skew import HOT_KEY_SETTING
from trackmill.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "trackmill-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On tiny tables the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Fail on codegen errors instead of falling back to slower interpreted execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stored_tables(monkeypatch):
    """Track intermediate tables materialized during the test and not yet released."""
    tables = {}
    monkeypatch.setattr(workspace, "_stored_in", tables)
    return tables


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the source DataFrame of each intermediate table, with lineage intact, by label."""
    dfs_by_label = defaultdict(list)
    original_store = workspace._store

    def record_and_store(df, path):
        dfs_by_label[Path(path).name.rpartition("-")[0]].append(df)
        return original_store(df, path)

    monkeypatch.setattr(workspace, "_store", record_and_store)
    return dfs_by_label


@pytest.fixture
def like_a_cluster(spark):
    """Force cluster-scale plans on small inputs: shuffle joins, salting and multiple tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        HOT_KEY_SETTING: "20",
    }
    with session_settings(spark, settings):
        yield
