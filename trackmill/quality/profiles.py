"""Data profiling for raw string columns, lists and release dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, size, when

from trackmill.functions.dates import date_form
from trackmill.functions.lists import is_proper_list, list_items, quoted_values
from trackmill.functions.numbers import read_decimal, read_integer


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count nulls, exact distinct values and parseable numbers per column of an all-string table.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    value_counts = (
        raw.unpivot([], raw.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still has every column in its profile.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(raw.columns)).alias("column_name"), lit(None).alias("value"), lit(0)
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("nb_rows"),
            count_rows_where(value.isNull()).alias("nb_null"),
            count_rows_where(value == "").alias("nb_empty"),
            count(value).alias("nb_distinct"),
            count_rows_where(read_integer(value, "bigint").isNotNull()).alias(
                "nb_integer"
            ),
            count_rows_where(read_decimal(value).isNotNull()).alias("nb_decimal"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_misparsed_lists(raw_tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Find artist and genre lists that are malformed or that the list parser splits incorrectly."""
    lists = raw_tracks.select(lit("tracks"), "id_artists").union(
        artists.select(lit("artists"), "genres")
    )
    text = col("list_text")
    is_well_formed = is_proper_list(text)
    return (
        lists.toDF("dataset", "list_text")
        .filter(~is_well_formed | (quoted_values(text) != list_items(text)))
        .groupBy("dataset", "list_text")
        .agg(
            when(is_well_formed, "misread").otherwise("not_a_list").alias("problem"),
            count("*").alias("nb_rows"),
            when(is_well_formed, size(quoted_values(text))).alias("nb_true_items"),
        )
    )


def profile_release_date_precision(valid_df: DataFrame) -> DataFrame:
    """Compute each decade's share of rows by date precision: year, month, day or unreliable."""
    num_tracks = count("*")
    return valid_df.groupBy(
        "decade", date_form(col("release_date")).alias("date_form")
    ).agg(
        num_tracks.alias("nb_tracks"),
        (num_tracks / F.sum(num_tracks).over(Window.partitionBy("decade"))).alias(
            "share"
        ),
    )
