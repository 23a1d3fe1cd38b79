"""Column expressions for free-text release dates and timezone-naive timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, length, lit, make_dt_interval, substring, when

from trackmill.functions.numbers import read_integer

_DATE_PATTERN = r"^\d{4}(?:-\d{2}){0,2}\z"


def date_literal(day: date) -> Column:
    """Build a date literal by casting a string, since ``lit`` fails for years before 1000."""
    return lit(day.isoformat()).cast("date")


def release_year(release_date: Column) -> Column:
    """Parse the first four characters of the untrimmed string as an integer; null if invalid."""
    return read_integer(substring(release_date, 1, 4))


def year_to_decade(year: Column) -> Column:
    """Truncate the year toward zero to a multiple of ten."""
    return (year / 10).cast("int") * 10


def date_form(release_date: Column) -> Column:
    """Classify a date string as ``year``, ``month``, ``day``, ``impossible`` or ``other``."""
    is_invalid_date = (
        release_date.startswith("0000") | release_date.try_cast("date").isNull()
    )
    return (
        when(~release_date.rlike(_DATE_PATTERN), "other")
        .when(is_invalid_date, "impossible")
        .when(length(release_date) == len("yyyy"), "year")
        .when(length(release_date) == len("yyyy-mm"), "month")
        .otherwise("day")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this ignores the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
