"""Quarantine: store the track rows that fail validation so they can be fixed at the source."""

from pyspark.sql import DataFrame

from trackmill.catalogue.tracks import rejected_tracks
from trackmill.plans.job import job
from trackmill.sources.folders import read_complete_folder


def quarantine(raw_tracks: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rejected rows and their rejection reasons, and read it back."""
    with job("quarantine", path=path):
        # Each input file has only a few rejected rows, so rebalance to avoid many small files.
        rejected_tracks(raw_tracks).hint("rebalance").write.mode("overwrite").parquet(
            path
        )
        return read_complete_folder(raw_tracks.sparkSession, path)
