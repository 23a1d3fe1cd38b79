"""Curate: load the raw brewery data into a catalog table partitioned by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from trackmill.functions.numbers import read_integer
from trackmill.operators.metrics import is_broadcastable
from trackmill.plans.job import job

CURATED_TABLE = "default.breweries_curated"
_TEXT_COLUMNS = ("name", "state", "city")


def clean_breweries(raw: DataFrame) -> DataFrame:
    """Select the curated columns and parse the id; rows with an invalid id get a null id."""
    return raw.select(
        "name", "state", read_integer(col("id").cast("string")).alias("id"), "city"
    )


def curate_breweries(
    spark: SparkSession,
    raw_path: str,
    table: str = CURATED_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Overwrite ``table``, in the warehouse or at ``location``, and return it.

    An empty city is read back as null, since both are written to Spark's default partition.
    """
    with job("curate", raw_path=raw_path, table=table):
        curated = clean_breweries(_read_raw(spark, raw_path))
        _repartition_by_city(curated).write.saveAsTable(
            table,
            format="parquet",
            mode="overwrite",
            partitionBy="city",
            partitionOverwriteMode="static",
            **({"path": location} if location else {}),
        )
        return spark.table(table)


def _repartition_by_city(df: DataFrame) -> DataFrame:
    """Repartition so that small cities get one file each and large ones are split across tasks."""
    if is_broadcastable(df):
        # Rebalancing is size-based, so a single task would end up writing the files for all cities.
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "city")
    return df.hint("rebalance", "city")


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read with an explicit schema so that string partition values like ``007`` stay strings."""
    id_field = spark.read.parquet(path).schema["id"]
    text_fields = [StructField(name, StringType()) for name in _TEXT_COLUMNS]
    return spark.read.schema(StructType([id_field, *text_fields])).parquet(path)
