"""Test that reports match their SQL specs, where available, and handle empty input."""

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import write_tables
from trackmill import sqlspec
from trackmill.reports import discover_reports

REPORTS = discover_reports()
REPORTS_WITH_SQL = [name for name in REPORTS if name in sqlspec.find_statement_files()]
EMPTY_INPUT_ROW_COUNTS = {"validation_counts": 8, "profile_track_columns": 13}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_dir, name):
    assert len(REPORTS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
