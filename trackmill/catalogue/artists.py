"""Type casting and deduplication for the artist table, whose ids may be null or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmill.functions.numbers import read_decimal, read_integer
from trackmill.functions.ordering import descending
from trackmill.operators.dedupe import first_per_key
from trackmill.schemas import ARTIST_VALUE_COLUMNS


def cast_artists(artists: DataFrame) -> DataFrame:
    """Select the id and value columns and cast the numeric ones. Unparseable values become null."""
    dtypes = dict(artists.dtypes)
    followers = col("followers")
    popularity = col("popularity")
    if dtypes["followers"] == "string":
        followers = read_decimal(followers)
    if dtypes["popularity"] == "string":
        popularity = read_integer(popularity)
    casts = {
        "followers": followers.try_cast("double"),
        "popularity": popularity.try_cast("int"),
    }
    return artists.select("id", *ARTIST_VALUE_COLUMNS).withColumns(casts)


def artist_dimension(artists: DataFrame) -> DataFrame:
    """Return all typed artist rows with silver column names, such as ``artist_id``."""
    return cast_artists(artists).toDF(
        *(f"artist_{name}" for name in ("id", *ARTIST_VALUE_COLUMNS))
    )


def deduplicate_artists(artists: DataFrame) -> DataFrame:
    """Keep the typed row with the most followers per artist id, which is usually the latest."""
    order_by = [descending("followers"), descending("popularity"), "name", "genres"]
    return first_per_key(
        cast_artists(artists).filter(col("id").isNotNull()), ["id"], order_by
    )
