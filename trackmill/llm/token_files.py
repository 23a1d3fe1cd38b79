"""Store a corpus as compressed token id files with random access to individual documents.

The output directory contains :mod:`trackmill.llm.seekable` files and a Parquet ``manifest`` table
that records their order. Tasks write to unique file names and Spark commits the manifest last, so
orphaned files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from trackmill.llm import arrays
from trackmill.llm.corpus import select_id_and_text
from trackmill.llm.seekable import TokenFileReader, TokenFileWriter
from trackmill.llm.tokenizer import Encoder, Tokenizer
from trackmill.operators.metrics import get_parallelism
from trackmill.operators.running import RunningAggregate, with_running_aggregates
from trackmill.sources import files
from trackmill.workspace import materialize

MANIFEST = "manifest"
_TOKENS_PER_BATCH = 1 << 20
_MANIFEST_NUMERIC_COLUMNS = (
    "part",
    "number",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)


@dataclass(frozen=True)
class FileLayout:
    """Token file settings. Smaller frames make point lookups cheaper but files slightly larger."""

    frame_tokens: int = 1 << 16
    file_tokens: int = 1 << 28
    compression_level: int = 3


def write_token_files(
    documents: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Write each row's token ids plus the end id, sorted by ``doc_id``, and return the manifest.

    ``output_dir`` must be accessible from all executors and must not already contain a manifest.
    A null or empty text produces only the end id. Null ``doc_id`` values sort first, and rows with
    duplicate ids are all written, ordered by text hash. Long texts span multiple frames, extra
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} holds token files already")
    uri = files.qualify_path(spark, output_dir)
    layout = layout or FileLayout()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("file", pa.string()),
                *((name, pa.int64()) for name in _MANIFEST_NUMERIC_COLUMNS),
            ]
        )
        for entry in _write_partition(batches, tokenizer, uri, layout):
            yield pa.RecordBatch.from_pylist([entry], schema)

    # The last key acts as a salt, so a heavily duplicated row can span multiple partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_documents = (
        select_id_and_text(documents)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = ", ".join(
        ["file string", *(f"{name} long" for name in _MANIFEST_NUMERIC_COLUMNS)]
    )
    written_files = materialize(
        sorted_documents.mapInArrow(write_batches, schema), "written-files"
    )
    manifest = with_running_aggregates(
        written_files, [], ["part", "number"], start=RunningAggregate(F.sum, "n_tokens")
    )
    manifest.fillna({"start": 0}).drop("part", "number").write.parquet(
        f"{output_dir}/{MANIFEST}"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per ``file`` with its ``doc_id`` range, counts and ``start`` token offset."""
    return spark.read.parquet(f"{input_dir}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or just those in ``doc_ids``, decompressing only the required frames.

    Each row has ``doc_id``, ``start`` (its token offset in the whole corpus), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers). A corrupt frame fails the job.
    """
    uri = files.qualify_path(spark, input_dir)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                    yield from _read_documents(
                        TokenFileReader(stream), entry["start"], requested_ids
                    )

    manifest = read_manifest(spark, input_dir)
    repartitioned = manifest.repartitionByRange(get_parallelism(manifest), "start")
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    uri: str,
    layout: FileLayout,
) -> Iterator[dict]:
    """Write a partition, rolling files over by token count, and yield a manifest entry per file."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    encoder = Encoder(tokenizer)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    partition_id = TaskContext.get().partitionId()
    batch_iter = arrays.slice_batches(batches)
    for file_index, first_batch in enumerate(batch_iter):
        name = f"tokens-{partition_id:06d}-{file_index:03d}-{uuid.uuid4().hex}.zst"
        entry = {
            "file": name,
            "part": partition_id,
            "number": file_index,
            "n_documents": 0,
            "n_tokens": 0,
        }
        entry["first_doc_id"] = first_batch["doc_id"][0].as_py()
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            writer = TokenFileWriter(
                stream, id_bytes, layout.frame_tokens, layout.compression_level
            )
            for batch in chain([first_batch], batch_iter):
                ids, offsets = encoder.encode(batch["text"])
                writer.append(batch["doc_id"], ids, offsets)
                entry["last_doc_id"] = batch["doc_id"][-1].as_py()
                entry["n_documents"] += len(batch)
                entry["n_tokens"] += len(ids)
                if entry["n_tokens"] >= layout.file_tokens:
                    break
            writer.finish()
        yield entry


def _may_contain_ids(entry: dict, sorted_ids: np.ndarray) -> bool:
    """Return whether any of ``sorted_ids`` falls within the file's ``doc_id`` range."""
    first_id = entry["first_doc_id"]
    last_id = entry["last_doc_id"]
    lower_index = 0 if first_id is None else np.searchsorted(sorted_ids, first_id)
    return last_id is not None and lower_index < np.searchsorted(
        sorted_ids, last_id, "right"
    )


def _read_documents(
    reader: TokenFileReader, file_start: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield documents from one file in batches of contiguous rows."""
    row_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        row_indices = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    run_ids = row_indices - np.arange(len(row_indices))
    batch_offsets = arrays.run_offsets(
        arrays.run_start_mask(run_ids, reader.bounds[row_indices] // _TOKENS_PER_BATCH)
    )
    for start, end in pairwise(batch_offsets):
        start_row = row_indices[start]
        end_row = row_indices[end - 1] + 1
        offsets = reader.bounds[start_row : end_row + 1]
        ids = reader.tokens(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start_row:end_row],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.binary_array(ids, offsets - offsets[0]),
            }
        )
