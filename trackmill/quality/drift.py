"""Detect distribution drift between each day's deliveries and the catalogue.

If a source changes a unit or stops populating a column, its rows still pass validation. The change
is only visible in the distribution of the values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    struct,
    zip_with,
)

from trackmill.catalogue.tracks import MAX_POPULARITY, valid_tracks
from trackmill.functions.numbers import clamp, bucketize_unit_interval

# Each feature has equal-width bins from 0 to this bound; out-of-range values go in the edge bins.
FEATURE_SPANS = {
    "popularity": MAX_POPULARITY,
    "danceability": 1,
    "energy": 1,
    "tempo": 250,
    "duration_ms": 600_000,
}
NUM_BINS = 10
# Added to every bin count so that an empty bin does not make the stability index infinite.
_PSEUDOCOUNT = 0.5


def compute_delivery_drift(raw_tracks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare distinct valid deliveries with the valid export rows, per received date and feature.

    ``stability_index`` is the population stability index (PSI) over the bins, plus one for nulls.
    It is 0 for identical distributions; values of about 0.25 or more are worth investigating.
    """
    day = col("received_at").cast("date").alias("received_on")
    received = (
        valid_tracks(deliveries).select("delivery_id", day, *FEATURE_SPANS).distinct()
    )
    daily = _compute_distributions(received, "received_on")
    # Small enough to broadcast: one row per feature.
    baseline = _compute_distributions(valid_tracks(raw_tracks)).select(
        "feature", "mean_value", "shares"
    )
    baseline = broadcast(baseline.toDF("feature", "export_mean", "export_shares"))
    psi_terms = zip_with("shares", "export_shares", lambda p, q: (p - q) * ln(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return daily.join(baseline, "feature", "left").select(
        *daily.drop("shares").columns, "export_mean", psi.alias("stability_index")
    )


def _compute_distributions(tracks: DataFrame, *keys: str) -> DataFrame:
    """Compute each feature's counts, mean and smoothed proportion of rows per bin (``shares``)."""
    total = count("*") + (NUM_BINS + 1) * _PSEUDOCOUNT
    shares = [
        (count_if(col("band") == n) + _PSEUDOCOUNT) / total for n in range(NUM_BINS + 1)
    ]
    return (
        tracks.unpivot(
            list(keys), list(map(_bin_feature, FEATURE_SPANS)), "feature", "banded"
        )
        .select(*keys, "feature", "banded.*")
        .groupBy(*keys, "feature")
        .agg(
            count("*").alias("nb_rows"),
            count("value").alias("nb_values"),
            avg("value").alias("mean_value"),
            array(*shares).alias("shares"),
        )
    )


def _bin_feature(feature: str) -> Column:
    value = col(feature).cast("double")
    bin_index = bucketize_unit_interval(
        clamp(value / FEATURE_SPANS[feature], 0.0, 1.0), NUM_BINS
    )
    bin_index = coalesce(bin_index, lit(NUM_BINS))
    return struct(value.alias("value"), bin_index.alias("band")).alias(feature)
