"""Token file reader and writer, using the public zstandard seekable format with one frame per document.

    frames 0 to n-1       token ids of one document each, as little-endian unsigned integers
    skippable frame       bytes per token id, number of leading null document ids, remaining document ids as int64
    skippable frame       seek table: compressed size, decompressed size and checksum of each frame above

Any zstandard tool decompresses the whole file to the raw token ids. All numbers are little-endian.
"""

from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from pricelens.llm.arrays import lengths_to_offsets

# Zstandard seekable format constants. The document id frame uses the first of the 16 skippable-frame magic numbers.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DOC_IDS_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_DOC_IDS_HEADER = "<II"


class CorruptFileError(ValueError):
    """Raised when a token file is truncated, or a frame fails decompression or checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to a stream. Documents with a null id must be added first."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append one document."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Append the document ids and the seek table."""
        non_null_ids = np.array(
            [doc_id for doc_id in self.doc_ids if doc_id is not None], "<i8"
        )
        header = pack(
            _DOC_IDS_HEADER, self._id_bytes, len(self.doc_ids) - len(non_null_ids)
        )
        self._write_frame(
            _pack_skippable_frame(_DOC_IDS_MAGIC, header + non_null_ids.tobytes()), b""
        )
        footer = pack(_FOOTER, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += pack(_ENTRY, len(frame), len(content), _checksum(content))


class TokenFileReader:
    """Loads the seek table and document ids from the end of a seekable stream, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - calcsize(_FOOTER)
        n_frames, descriptor, magic = unpack(
            _FOOTER, self._read(table_end, calcsize(_FOOTER))
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError("The file doesn't end in a seek table")
        seek_table = self._read(
            table_end - n_frames * calcsize(_ENTRY), n_frames * calcsize(_ENTRY)
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._bounds = lengths_to_offsets(compressed_sizes)

        metadata = self._frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER) :]
        self._id_bytes, n_null_ids = unpack_from(_DOC_IDS_HEADER, metadata)
        self.doc_ids = [None] * n_null_ids + np.frombuffer(
            metadata, "<i8", offset=calcsize(_DOC_IDS_HEADER)
        ).tolist()
        self.n_tokens = decompressed_sizes[:-1].astype(np.int64) // self._id_bytes

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`, after validating their checksum."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed") from error
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"Frame {index} doesn't match its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, index: int) -> bytes:
        start, stop = map(int, self._bounds[index : index + 2])
        return self._read(start, stop - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is shorter than its seek table")
        self._stream.seek(start)
        return self._stream.read(size)
