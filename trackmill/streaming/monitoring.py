"""Delivery stream monitoring: hourly validation metrics and hit threshold alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, some, struct, when
from pyspark.sql.streaming import StreamingQuery

from trackmill.catalogue.tracks import is_hit, is_valid, valid_tracks
from trackmill.functions.dates import hour_start
from trackmill.incremental.versions import TRACK_VERSION
from trackmill.operators.dedupe import latest_per_key
from trackmill.operators.running import RunningAggregate, with_running_aggregates
from trackmill.sources.versioned import VersionedTables
from trackmill.streaming.landing import Landing, not_seen_before
from trackmill.workspace import materialize

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"
_ARRIVAL_ORDER_COLUMNS = ("received_at", "delivery_id")


class HourlyValidation:
    """Counts of valid, invalid, resent and late deliveries per export hour, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = VersionedTables(
            spark, root, {"hours": "hour_start", "seen": "delivery_id"}
        )

    def follow(self, landing: Landing) -> StreamingQuery:
        """Update the hours affected by each batch. Rows count toward their export hour, however late."""
        deliveries_df = landing.deliveries(self.tables.spark)
        return landing.process(
            deliveries_df,
            lambda batch_df, batch_id: self.apply(
                batch_df, f"{landing.checkpoint}#{batch_id}"
            ),
        )

    def apply(self, deliveries_df: DataFrame, batch_name: str) -> None:
        """Add one batch to the hourly counts, unless the last applied batch has the same name."""
        validation_columns = {
            "hour_start": hour_start(col("exported_at")),
            "is_kept": is_valid(),
            "is_late": col("received_at")
            > col("exported_at") + expr(LATENESS_THRESHOLD),
        }
        arrivals_df = (
            deliveries_df.withColumns(validation_columns)
            .groupBy("delivery_id", *validation_columns)
            .count()
        )
        arrivals_df = materialize(arrivals_df, "arrivals")
        first_seen_df = not_seen_before(self.tables, arrivals_df)
        # Every occurrence is counted as resent below, so subtract one for the first occurrence.
        first_seen_metrics = {
            "nb_deliveries": lit(1),
            "nb_resent": lit(-1),
            "nb_kept": col("is_kept").cast("int"),
            "nb_dropped": (~col("is_kept")).cast("int"),
            "nb_late": col("is_late").cast("int"),
        }
        occurrences_df = arrivals_df.withColumns(
            {"nb_resent": col("count"), "batch": lit("")}
        )
        counts_df = first_seen_df.withColumns(first_seen_metrics).unionByName(
            occurrences_df, allowMissingColumns=True
        )
        if self.tables.exists():
            existing_df = self.tables.lookup(
                "hours", arrivals_df.select("hour_start").distinct()
            )
            counts_df = counts_df.unionByName(existing_df, allowMissingColumns=True)
        metric_sums = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in first_seen_metrics
        )
        hourly_df = (
            counts_df.groupBy("hour_start")
            .agg(*metric_sums, some(col("batch") == batch_name).alias("is_counted"))
            .filter(~col("is_counted"))
            .select("hour_start", *first_seen_metrics, lit(batch_name).alias("batch"))
        )
        with self.tables.new_version() as version:
            version.write(hours=hourly_df, seen=first_seen_df.select("delivery_id"))

    def read(self) -> DataFrame:
        """Read the hourly metrics as of the last committed batch."""
        return self.tables.read("hours").drop("batch")


class OutOfOrderError(RuntimeError):
    """Raised when a delivery lands after a later-received one was accepted for the same track."""


class HitAlerts:
    """Alerts for deliveries that move a track across the hit threshold, stored under ``root``.

    Alerts are never retracted, so deliveries must land in order of receipt; an out-of-order delivery
    fails the job. All available files are processed as one batch, within which file order and row
    order do not matter. Replaying a batch produces no new alerts.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        table_keys = {"accepted": "id", "alerts": "delivery_id", "seen": "delivery_id"}
        self.tables = VersionedTables(spark, root, table_keys)

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start a streaming query that appends the alerts for each batch of deliveries."""
        return replace(landing, max_batch_bytes=None).feed(
            self.tables.spark, self.apply
        )

    def apply(self, deliveries_df: DataFrame) -> None:
        """Append the alerts for one batch and store each track's latest accepted version."""
        valid_df = valid_tracks(deliveries_df).select(
            "id", *TRACK_VERSION, "popularity", "received_at"
        )
        history_df = first_seen_df = materialize(
            not_seen_before(self.tables, valid_df.distinct()), "fresh"
        )
        if self.tables.exists():
            accepted_df = self.tables.lookup(
                "accepted", first_seen_df.select("id").distinct()
            )
            _check_arrival_order(first_seen_df, accepted_df)
            history_df = first_seen_df.unionByName(accepted_df)
        with self.tables.new_version() as version:
            version.write(
                accepted=latest_per_key(history_df, ["id"], TRACK_VERSION),
                alerts=detect_hit_crossings(history_df),
                seen=first_seen_df.select("delivery_id"),
            )

    def read(self) -> DataFrame:
        """Read all alerts emitted so far."""
        # Alerts are append-only, so there are no superseded rows to filter out.
        return self.tables.read_with_replaced("alerts")


def _check_arrival_order(first_seen_df: DataFrame, accepted_df: DataFrame) -> None:
    arrival_key = struct(*_ARRIVAL_ORDER_COLUMNS)
    earliest_df = first_seen_df.groupBy("id").agg(F.min(arrival_key).alias("earliest"))
    if (
        violation := earliest_df.join(accepted_df, "id")
        .filter(col("earliest") < arrival_key)
        .first()
    ):
        raise OutOfOrderError(
            f"delivery {violation.earliest.delivery_id} of track {violation.id} was received before "
            f"delivery {violation.delivery_id}, but landed after it"
        )


def detect_hit_crossings(history_df: DataFrame) -> DataFrame:
    """Return the versions that were their track's latest on arrival and crossed the hit threshold.

    The previously accepted version is the running maximum over the preceding rows, which avoids
    iterating over each track's deliveries.
    """
    with_previous_df = with_running_aggregates(
        history_df,
        ["id"],
        _ARRIVAL_ORDER_COLUMNS,
        previous=RunningAggregate(
            F.max, struct(struct(*TRACK_VERSION).alias("version"), "popularity")
        ),
    )
    is_newer = struct(*TRACK_VERSION) > col("previous.version")
    return with_previous_df.filter(
        is_newer & (is_hit() != is_hit("previous.popularity"))
    ).select(
        "delivery_id",
        "id",
        "exported_at",
        when(is_hit(), "up").otherwise("down").alias("direction"),
        col("previous.popularity").alias("old_popularity"),
        col("popularity").alias("new_popularity"),
    )
