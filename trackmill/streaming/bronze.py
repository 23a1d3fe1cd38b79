"""Streaming ingestion of track CSV files into the bronze layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date
from pyspark.sql.streaming import StreamingQuery

from trackmill import schemas
from trackmill.sources.folders import DAY_COLUMNS, add_day_columns
from trackmill.sources.track_csv import parse_lines
from trackmill.streaming.landing import Landing


def stream_csv_to_bronze(
    spark: SparkSession,
    landing: Landing,
    output_path: str,
    run_date: date | None = None,
    columns: Sequence[str] = schemas.TRACK_COLUMNS,
) -> StreamingQuery:
    """Append unvalidated records exactly once, partitioned by ``run_date`` or the ingestion date."""
    records_df = add_day_columns(
        parse_lines(landing.lines(spark), columns), run_date or current_date()
    )
    writer = records_df.writeStream.format("parquet").partitionBy(*DAY_COLUMNS)
    return landing.start(writer.option("path", output_path))


def read_streamed_bronze(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the records of all committed batches; the result is empty if there are none yet."""
    partition_schema = ", ".join(f"{column} int" for column in DAY_COLUMNS)
    schema = f"file_name string, {schemas.TRACKS_SCHEMA}, is_malformed boolean, {partition_schema}"
    return spark.read.schema(schema).parquet(output_path)
