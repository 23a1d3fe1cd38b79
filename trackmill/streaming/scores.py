"""Streaming popularity predictions for incoming deliveries, using a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from trackmill.models.linear import LinearModel
from trackmill.models.popularity import predict_deliveries
from trackmill.streaming.appends import DeliveryLog
from trackmill.streaming.landing import Landing


class StreamedScores(DeliveryLog):
    """A log of each valid delivery's ``predicted`` popularity, with an ``is_new`` flag for its track."""

    def follow(
        self,
        landing: Landing,
        model_path: str,
        artists_df: DataFrame,
        catalogue_df: DataFrame,
    ) -> StreamingQuery:
        """Score each batch with the saved model. ``catalogue_df`` holds the valid, known tracks."""
        model = LinearModel.load(self.spark, model_path)

        def score_batch(first_seen_df: DataFrame) -> DataFrame:
            matched_ids_df = catalogue_df.select("id").join(
                first_seen_df.select("id").distinct(), "id", "left_semi"
            )
            known_df = matched_ids_df.distinct().withColumn("is_new", lit(False))
            scored_df = predict_deliveries(first_seen_df, artists_df, model).join(
                known_df, "id", "left"
            )
            return scored_df.fillna(True).select(
                "delivery_id", "id", "is_new", "popularity", "predicted"
            )

        return landing.feed(
            self.spark, lambda batch_df: self.append(batch_df, score_batch)
        )
