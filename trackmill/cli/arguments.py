"""Shared CLI argument definitions and helpers that resolve them to data sources and stores."""

import os
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from trackmill.marts.definitions import MARTS
from trackmill.plans.curate import CURATED_TABLE
from trackmill.plans.ingest import DEFAULT_READERS, read_bronze
from trackmill.reports import discover_reports
from trackmill.schemas import TRACK_COLUMNS
from trackmill.serving.pages import DEFAULT_PAGE_SIZE
from trackmill.sources.database import Database
from trackmill.sources.stores import Store, TableFolder


@dataclass(frozen=True)
class Command:
    """A subcommand with its handler, :data:`ARGUMENTS` keys, Spark settings and help epilog."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    arguments: Sequence[str]
    settings: Mapping[str, str] = field(default_factory=dict)
    epilog: str | None = None


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
ARGUMENTS = {
    "csv": {"help": "track CSV file, or folder of them"},
    "database": {"help": "JDBC address"},
    "bronze": {"help": "root of the bronze folders"},
    "silver": {"help": "root of the silver folder"},
    "store": {"help": "JDBC address, or folder of Parquet tables"},
    "source": {"help": "Parquet folder to read"},
    "deliveries": {"help": "Parquet folder of track deliveries"},
    "updates": {"help": "Parquet folder of artist updates"},
    "model": {"help": "folder of a trained model"},
    "output": {"help": "folder to write"},
    "landing": {"help": "folder in which files arrive"},
    "checkpoint": {"help": "folder in which this stream keeps its progress"},
    "data": {"help": "folder with the raw tables as <name>.parquet"},
    "first_day": {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
    "last_day": {"type": date.fromisoformat, "help": "as YYYY-MM-DD; it is loaded too"},
    "mart": {"choices": list(MARTS)},
    "report": {
        "choices": list(discover_reports()),
        "metavar": "report",
        "help": "one of those below",
    },
    "--date": {**_DATE_OPTIONS, "help": "run date; today by default"},
    "--ingested-on": {**_DATE_OPTIONS, "help": "read only this bronze day"},
    "--run-id": {"help": "lets another attempt with this id skip the finished stages"},
    "--artist-table": {
        "default": "artists",
        "help": "source table; %(default)s by default",
    },
    "--readers": {
        "type": int,
        "default": DEFAULT_READERS,
        "help": "database connections",
    },
    "--by-position": {
        "action": "store_true",
        "help": "read the usual CSV columns, in their order",
    },
    "--columns": {
        "type": lambda names: names.split(","),
        "default": TRACK_COLUMNS,
        "help": "the header of the CSV files, if it is not the usual one",
    },
    "--file-size": {
        "type": int,
        "default": 128,
        "metavar": "MIB",
        "help": "size to aim at",
    },
    "--keep-other-days": {
        "action": "store_true",
        "help": "replace only the run's day in bronze",
    },
    "--rank-type": {
        "choices": ["int", "bigint"],
        "default": "int",
        "help": "of rank_in_decade",
    },
    "--repair": {
        "action": "store_true",
        "help": "put miswritten values right before validation",
    },
    "--preview": {
        "type": int,
        "default": 0,
        "metavar": "ROWS",
        "help": "print each mart's start",
    },
    "--publish-to": {
        "metavar": "STORE",
        "help": "JDBC address or folder that serves the result",
    },
    "--table": {
        "default": CURATED_TABLE,
        "help": "catalog table; %(default)s by default",
    },
    "--location": {"help": "folder of the table; the warehouse by default"},
    "--page": {"type": int, "default": 1, "help": "counted from 1"},
    "--size": {"type": int, "default": DEFAULT_PAGE_SIZE, "help": "rows per page"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result to a new folder; else it is shown",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, with batches of e.g. "1 minute"',
    },
}
BRONZE_INPUT_ARGS = ("bronze", "--ingested-on")


def open_bronze(spark: SparkSession, args: Namespace, dataset: str) -> DataFrame:
    """Read the bronze ``dataset`` using the :data:`BRONZE_INPUT_ARGS` arguments."""
    return read_bronze(spark, args.bronze, dataset, args.ingested_on)


def open_database(url: str, role: str = "DB") -> Database:
    """Return the database at ``url``, with credentials and options from the role's env vars."""
    if not any(name.startswith(f"TRACKMILL_{role}_") for name in os.environ):
        role = "DB"
    user, password, options = (
        os.getenv(f"TRACKMILL_{role}_{suffix}")
        for suffix in ("USER", "PASSWORD", "OPTIONS")
    )
    return Database(url, user, password, dict(parse_qsl(options or "")))


def open_store(location: str | None) -> Store | None:
    """Return the serving database for a JDBC URL, a table folder for a path, or None if unset."""
    if not location:
        return None
    if location.startswith("jdbc:"):
        return open_database(location, "SERVING")
    return TableFolder(location)
