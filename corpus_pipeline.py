"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema. Null and empty texts fail the quality rules, rows with
the same id and text are deduplicated, and every stage returns an empty result for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from trackmill.llm.corpus import read_benchmark, read_documents
from trackmill.llm.decontamination import drop_contaminated
from trackmill.llm.near_duplicates import drop_near_duplicates
from trackmill.llm.packing import pack_documents
from trackmill.llm.quality import drop_low_quality
from trackmill.llm.queries import END_ID, PACKING_TOKENIZER
from trackmill.llm.secret_scan import redact_secrets
from trackmill.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from trackmill.session import get_session
from trackmill.sources import files
from trackmill.workspace import (
    release_materialized,
    materialize_result,
    short_lived_shuffles,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ``ids`` and its position in a 4096-token sequence."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_documents(docs, tokenizer).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    A stage's input and intermediate tables are released as soon as its result is materialized, so
    the shared directory does not accumulate one copy of the corpus per stage.
    """
    docs = read_documents(spark, sf_dir)
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            result_df = materialize_result(
                spark, partial(stage, spark, docs, sf_dir), name
            )
            release_materialized(docs)
            docs = result_df
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line: ``python corpus_pipeline.py DATA OUTPUT``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training data."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = get_session("trackmill corpus pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
