"""CLI commands for batch jobs, mart pagination and reports."""

import json
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from trackmill.catalogue.tracks import valid_tracks
from trackmill.cli.arguments import (
    BRONZE_INPUT_ARGS,
    Command,
    open_bronze,
    open_database,
    open_store,
)
from trackmill.marts.definitions import MARTS
from trackmill.models.popularity import train_popularity
from trackmill.plans.backfill import load_days
from trackmill.plans.chain import run_chain
from trackmill.plans.compact import compact_days
from trackmill.plans.curate import curate_breweries
from trackmill.plans.enrich import enrich
from trackmill.plans.ingest import ingest, ingest_csv
from trackmill.plans.publish import publish
from trackmill.plans.quarantine import quarantine
from trackmill.plans.update import update
from trackmill.reports import discover_reports
from trackmill.schemas import TRACK_DELIVERIES_SCHEMA
from trackmill.serving.charts import dashboard
from trackmill.serving.pages import serve_page


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the track CSV files and the artist table into bronze."""
    options = {"keep_other_days": args.keep_other_days, **_source_options(args)}
    ingest(
        spark, args.csv, open_database(args.database), args.bronze, args.date, **options
    )


def _ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Load only track CSV files into bronze, flagging malformed records."""
    ingest_csv(spark, args.csv, args.bronze, args.date)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Build silver by validating, joining and ranking the bronze data."""
    options = {
        "ingested_on": args.ingested_on,
        "rank_type": args.rank_type,
        "repair": args.repair,
    }
    enrich(spark, args.bronze, args.silver, args.date, **options)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and overwrite the four marts from silver."""
    publish(spark, args.silver, open_store(args.store), preview_rows=args.preview)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, enrich and publish in one restartable run."""
    options = {
        "run_id": args.run_id,
        "rank_type": args.rank_type,
        "repair": args.repair,
    }
    options |= {"serving": open_store(args.publish_to), **_source_options(args)}
    database = open_database(args.database)
    run_date = args.date or date.today()
    run_chain(spark, args.csv, database, args.bronze, args.silver, run_date, **options)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Apply new deliveries and artist updates to silver, and publish the marts."""
    stores = open_database(args.database), open_store(args.store)
    update(
        spark, args.source, args.deliveries, args.silver, *stores, readers=args.readers
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a date range."""
    compact_days(
        spark, args.output, args.first_day, args.last_day, args.file_size * 2**20
    )


def _train_popularity(spark: SparkSession, args: Namespace) -> None:
    """Train the popularity model on bronze data and save it."""
    valid_df = valid_tracks(open_bronze(spark, args, "tracks"))
    train_popularity(valid_df, open_bronze(spark, args, "artists")).save(
        spark, args.model
    )


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Save the raw brewery data as a catalog table partitioned by city."""
    curate_breweries(spark, args.source, args.table, args.location)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the bronze tracks that fail validation, with their rejection reasons."""
    quarantine(open_bronze(spark, args, "tracks"), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load or reload deliveries for a date range, leaving other dates unchanged."""
    deliveries = spark.read.schema(TRACK_DELIVERIES_SCHEMA).parquet(args.deliveries)
    load_days(deliveries, args.output, args.first_day, args.last_day)


def _print_page(spark: SparkSession, args: Namespace) -> None:
    """Print one page of a mart as JSON."""
    page = serve_page(
        spark, open_store(args.store), MARTS[args.mart], args.page, args.size
    )
    print(json.dumps(page.as_dict(), ensure_ascii=False))


def _print_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the mart data for the four dashboard charts as JSON."""
    charts = dashboard(spark, open_store(args.store))
    rows = {
        name: [row.asDict() for row in chart.collect()]
        for name, chart in charts.items()
    }
    print(json.dumps(rows, ensure_ascii=False))


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Show or save a report on the raw tables."""
    result = discover_reports()[args.report](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _source_options(args: Namespace) -> dict:
    return {
        name: getattr(args, name) for name in ("artist_table", "readers", "by_position")
    }


_SOURCE_ARGS = (
    "csv",
    "database",
    "--date",
    "--artist-table",
    "--readers",
    "--by-position",
)
_RUN_ARGS = ("--publish-to", "--run-id", "--rank-type", "--repair")
_PERSISTENT_CATALOG_CONF = {
    # Spark's default in-memory catalog does not persist tables across applications.
    "spark.sql.catalogImplementation": "hive",
    # Some metastores treat "Lyon" and "Lyon " as one partition, so discover partitions from paths.
    "spark.sql.hive.manageFilesourcePartitions": "false",
}
_REPORT_HELP = "\n".join(
    f"{name}\n    {report.__doc__}" for name, report in discover_reports().items()
)

COMMANDS = (
    Command("ingest", _ingest, [*_SOURCE_ARGS, "bronze", "--keep-other-days"]),
    Command("ingest-csv", _ingest_csv, ["csv", "bronze", "--date"]),
    Command(
        "enrich",
        _enrich,
        [*BRONZE_INPUT_ARGS, "silver", "--date", "--rank-type", "--repair"],
    ),
    Command("publish", _publish, ["silver", "store", "--preview"]),
    Command("run", _run, [*_SOURCE_ARGS, "bronze", "silver", *_RUN_ARGS]),
    Command(
        "update",
        _update,
        ["source", "deliveries", "silver", "database", "store", "--readers"],
    ),
    Command("compact", _compact, ["output", "first_day", "last_day", "--file-size"]),
    Command("train-popularity", _train_popularity, [*BRONZE_INPUT_ARGS, "model"]),
    Command(
        "curate", _curate, ["source", "--table", "--location"], _PERSISTENT_CATALOG_CONF
    ),
    Command("quarantine", _quarantine, [*BRONZE_INPUT_ARGS, "output"]),
    Command("backfill", _backfill, ["deliveries", "output", "first_day", "last_day"]),
    Command("page", _print_page, ["store", "mart", "--page", "--size"]),
    Command("dashboard", _print_dashboard, ["store"]),
    Command("report", _run_report, ["report", "data", "--save"], epilog=_REPORT_HELP),
)
