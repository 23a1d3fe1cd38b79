import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard

from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows, session_settings
from trackmill.llm.corpus import read_documents
from trackmill.llm.queries import FILE_TOKENIZER, token_file_contents
from trackmill.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from trackmill.llm.token_files import FileLayout, read_token_files, write_token_files
from trackmill.llm.tokenizer import Tokenizer, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER), 2)


def expected_ids(rows, tokenizer):
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    for doc_id, text in rows:
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 2], "<u4").tobytes()


@pytest.fixture
def stored():
    """Return a serialized token file: IDs 70,000 to 70,999, ten documents, 64 tokens per frame."""
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4, frame_tokens=64, level=3)
    writer.append(
        pa.array(range(10)), np.arange(70_000, 71_000), np.arange(0, 1001, 100)
    )
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_decoder_reads_token_ids(stored):
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(stored), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == list(range(70_000, 71_000))


def test_corrupt_frame_affects_only_its_documents(stored):
    # Flip a bit to corrupt the first frame.
    stored[40] ^= 0x10
    reader = TokenFileReader(io.BytesIO(stored))
    assert reader.tokens(*reader.bounds[3:5]).tolist() == list(range(70_300, 70_400))
    with pytest.raises(CorruptTokenFile):
        reader.tokens(*reader.bounds[0:2])


@pytest.mark.parametrize("size", [0, 5, 300])
def test_rejects_truncated_file(stored, size):
    with pytest.raises(CorruptTokenFile):
        TokenFileReader(io.BytesIO(stored[:size]))


def test_edge_cases_round_trip_in_doc_id_order(
    spark, tokenizer, tmp_path, like_a_cluster
):
    rows = make_edge_case_rows() + [(200 - i, random_text(i, 30)) for i in range(40)]
    output_dir = str(tmp_path / "with space")
    layout = FileLayout(frame_tokens=100, file_tokens=1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        manifest_df = write_token_files(
            make_documents_df(spark, rows), tokenizer, output_dir, layout
        )
    assert manifest_df.count() > 3
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "with space" / "tokens-000000-000-lost.zst").write_bytes(b"half a file")

    all_rows = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, _ = zip(*all_rows, strict=True)
    assert_same_rows([row[2:] for row in all_rows], expected_ids(rows, tokenizer))
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]

    requested_ids = [-5, 11, 170, 171, 199, 12_345]
    filtered_rows = collect_sorted_rows(
        read_token_files(spark, output_dir, requested_ids),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    assert filtered_rows == [row for row in all_rows if row[2] in requested_ids]


def test_empty_output_is_readable_and_not_overwritten(spark, tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path))


def test_sample_data_round_trip(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    expected, start = [], 0
    for doc_id, ids in expected_ids(rows, tokenizer):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert collect_sorted_rows(token_file_contents(spark, data_dir)) == expected
