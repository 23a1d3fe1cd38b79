"""Jobs that read the raw tables in a data folder and write to the shared work folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from trackmill.plans.backfill import load_days
from trackmill.plans.quarantine import quarantine
from trackmill.sources.folders import read_complete_folder
from trackmill.sources.tables import read_deliveries, read_tracks
from trackmill.workspace import create_temp_folder


def quarantine_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the track rows that fail validation and return them with all rejection reasons."""
    return quarantine(
        read_tracks(spark, data_dir),
        f"{create_temp_folder(spark, 'quarantine')}/tracks",
    )


def backfill_bronze_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill deliveries by received date: load all days but the last, then the last two."""
    deliveries = read_deliveries(spark, data_dir)
    received_date = col("received_at").cast("date")
    days = sorted(deliveries.agg(collect_set(received_date)).first()[0]) or [
        date.today()
    ]
    bronze_path = f"{create_temp_folder(spark, 'bronze')}/deliveries"
    for batch_days in (days[:-1], days[-2:]):
        if batch_days:
            load_days(deliveries, bronze_path, batch_days[0], batch_days[-1])
    return read_complete_folder(spark, bronze_path)
