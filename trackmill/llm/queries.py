"""Queries that run each operator with production settings on a data directory's ``documents`` table.

Texts, spans and token ids are reduced to counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from trackmill.llm.corpus import read_benchmark, read_documents, text_or_empty
from trackmill.llm.decontamination import flag_contaminated
from trackmill.llm.lattice import SubwordModel
from trackmill.llm.licenses import scan_licenses
from trackmill.llm.near_duplicates import find_near_duplicates
from trackmill.llm.packing import pack_documents
from trackmill.llm.quality import measure_quality
from trackmill.llm.repeats import remove_repeated_passages
from trackmill.llm.scoring import fit_language_model, score_documents
from trackmill.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from trackmill.llm.sharding import write_shards
from trackmill.llm.token_files import read_token_files, write_token_files
from trackmill.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from trackmill.workspace import create_temp_folder

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
NB_FOLDS, HELD_OUT_FOLD = 7, 2


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each chunk."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    digest = crc32("ids").alias("ids_crc32")
    return pack_documents(read_documents(spark, data_dir), tokenizer, payload=digest)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % NB_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    vocabulary = SubwordModel.from_sentencepiece(
        resolve_tokenizer_path(SCORING_VOCABULARY)
    )
    scores = score_documents(
        documents, fit_language_model(documents.filter(~held_out), vocabulary)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    starts = col("base_matches.start")
    base_labels = sort_array(array_distinct("base_matches.label"))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).cast("long").alias("first_word"),
        array_max(starts).cast("long").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB and read back each document's shard."""
    sharded = write_shards(
        read_documents(spark, data_dir),
        f"{create_temp_folder(spark, 'shards')}/documents",
    )
    return sharded.select(
        "doc_id",
        "shard",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        crc32(text_or_empty()).alias("text_crc32"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in an earlier document and return per-document statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or modified item from the ``benchmark`` table."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_quality(read_documents(spark, data_dir))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write seekable token files and read back the location of each document's token ids."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER), END_ID)
    output_dir = create_temp_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), tokenizer, output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document by kind and full match span."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_entry(secret: Column) -> Column:
        start = secret["match_start"]
        kind = secret["kind"]
        rank = array_position(lit(list(KINDS)), kind)
        entry = concat_ws(":", kind, start, secret["end"])
        return struct(start.alias("start"), rank.alias("rank"), entry.alias("entry"))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, to_sortable_entry))["entry"], ","
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
