"""Read and write token id files in the Zstandard seekable format.

::

    data frames     independent frames, each holding a chunk of the documents' token ids
    document index  a skippable frame with the id and token count of every document
    seek table      a skippable frame with the sizes and checksum of every preceding frame

Any Zstandard decoder can decompress the file to raw little-endian token ids.
:class:`TokenFileReader` loads the two trailing tables, then reads only the frames that contain the
requested documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from trackmill.llm import arrays

# Magic numbers and layouts of the seekable format, version 0.1.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_size", "<u4"), ("plain_size", "<u4"), ("checksum", "<u4")]
)


class CorruptTokenFile(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to ``stream``. Documents with a null id must be written first."""

    def __init__(
        self, stream: BinaryIO, id_bytes: int, frame_tokens: int, level: int
    ) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents given as a ragged array of ``token_ids`` and ``offsets``."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(offsets))
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> None:
        """Flush the last frame, then write the document index and seek table."""
        if self._pending:
            self._write_frame()
        header = [self._id_bytes, sum(map(len, self._lengths))]
        index = np.concatenate([header, *self._lengths, *self._doc_ids]).astype("<i8")
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(
            index.tobytes()
        )
        self._entries.append(
            (
                self._write_skippable(SKIPPABLE_MAGIC, compressed_index),
                0,
                _checksum(b""),
            )
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._write_skippable(
            SEEK_TABLE_MAGIC,
            np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
        )

    def _write_frame(self) -> None:
        uncompressed = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        frame = self._compressor.compress(uncompressed)
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))

    def _write_skippable(self, magic: int, content: bytes) -> int:
        return self._stream.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content
        )


class TokenFileReader:
    """Random-access reader. Document ``doc_ids[i]`` starts at token offset ``bounds[i]``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")

        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = stream.seek(0, 2) - footer_size
        nb_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_start, footer_size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        table_size = nb_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(footer_start - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._stored_bounds = arrays.lengths_to_offsets(self._entries["stored_size"])
        self._plain_bounds = arrays.lengths_to_offsets(self._entries["plain_size"])

        index_start = self._stored_bounds[-2] + struct.calcsize(
            _SKIPPABLE_HEADER_FORMAT
        )
        index = np.frombuffer(
            self._decompress(index_start, self._stored_bounds[-1]), "<i8"
        )
        self._id_bytes, nb_documents = index[:2]
        lengths, doc_ids = np.split(index[2:], [nb_documents])
        null_ids = pa.nulls(nb_documents - len(doc_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([null_ids, pa.array(doc_ids)])
        self.bounds = arrays.lengths_to_offsets(lengths)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)`` as uint32."""
        start = start * self._id_bytes
        stop = stop * self._id_bytes
        first_frame, last_frame = (
            np.searchsorted(self._plain_bounds, [start, stop - 1], "right") - 1
        )
        uncompressed = b"".join(
            self._frame(frame_index)
            for frame_index in range(first_frame, last_frame + 1)
        )
        base_offset = self._plain_bounds[first_frame]
        token_data = uncompressed[start - base_offset : stop - base_offset]
        return np.frombuffer(token_data, f"<u{self._id_bytes}").astype("<u4")

    def _frame(self, frame_index: int) -> bytes:
        if self._last_frame[0] != frame_index:
            uncompressed = self._decompress(
                *self._stored_bounds[frame_index : frame_index + 2]
            )
            if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
                raise CorruptTokenFile(
                    f"frame {frame_index} does not match its checksum"
                )
            self._last_frame = (frame_index, uncompressed)
        return self._last_frame[1]

    def _decompress(self, start: int, stop: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, stop - start))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"the frame at byte {start} cannot be read"
            ) from error

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("the file is shorter than its seek table")
        self._stream.seek(int(start))
        return self._stream.read(int(size))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
