"""Read and write token id files in the Zstandard seekable format::

    one compressed frame per document | document index | seek table

Each frame holds little-endian ids and can be decompressed independently. The index and seek table
are skippable frames, so any Zstandard tool decompresses the file to the raw stream of ids. The index
stores the bytes per id, each frame's document id and a checksum of both. The seek table stores each
frame's compressed size, decompressed size and checksum.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from wordprior.llm.ragged import lengths_to_offsets

# Magic numbers and the checksum flag, as defined by the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_UINT32 = struct.Struct("<I")
_DOC_ID = struct.Struct("<q")


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open file. Call :meth:`finish` to make the file readable."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int = 3):
        self._file = file
        self._id_type = f"<u{id_bytes}"
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._index = bytearray(_UINT32.pack(id_bytes))
        self._table = bytearray()

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a frame."""
        content = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self._index += _DOC_ID.pack(doc_id)

    def finish(self) -> None:
        """Write the document index and the seek table."""
        index = self._index + _UINT32.pack(_checksum(self._index))
        self._write_frame(_SKIPPABLE_HEADER.pack(_INDEX_MAGIC, len(index)) + index, b"")
        n_frames = len(self._table) // _SEEK_TABLE_ENTRY.size
        table = self._table + _FOOTER.pack(n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._file.write(_SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(table)) + table)

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and document index of an open file, then reads frames on demand.

    ``doc_ids`` and ``n_tokens`` have one entry per document, in frame order.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._read_table().T
        self._offsets = lengths_to_offsets(compressed_sizes)

        index = self._frame(len(compressed_sizes) - 1)[_SKIPPABLE_HEADER.size :]
        index, checksum = index[: -_UINT32.size], index[-_UINT32.size :]
        if _UINT32.pack(_checksum(index)) != checksum:
            raise CorruptTokenFileError("the document index fails its checksum")
        self._id_type = np.dtype(f"<u{_UINT32.unpack_from(index)[0]}")
        self.doc_ids = np.frombuffer(index[_UINT32.size :], "<i8")
        self.n_tokens = (
            decompressed_sizes[:-1].astype(np.int64) // self._id_type.itemsize
        )

    def read(self, frame_idx: int) -> np.ndarray:
        """Return the token ids of one frame, validated against the seek table."""
        try:
            content = self._decompressor.decompress(self._frame(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"document {self.doc_ids[frame_idx]}: {error}"
            ) from error
        n_bytes = self.n_tokens[frame_idx] * self._id_type.itemsize
        if len(content) != n_bytes or _checksum(content) != self._checksums[frame_idx]:
            raise CorruptTokenFileError(
                f"document {self.doc_ids[frame_idx]} fails its checksum"
            )
        return np.frombuffer(content, self._id_type)

    def _read_table(self) -> np.ndarray:
        footer_offset = self._file.seek(0, 2) - _FOOTER.size
        if footer_offset >= 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._bytes(footer_offset, _FOOTER.size)
            )
            n_bytes = n_frames * _SEEK_TABLE_ENTRY.size
            if (flags, magic) == (
                _CHECKSUM_FLAG,
                _FOOTER_MAGIC,
            ) and 0 < n_bytes < footer_offset:
                entries = self._bytes(footer_offset - n_bytes, n_bytes)
                return np.frombuffer(entries, "<u4").reshape(n_frames, -1)
        raise CorruptTokenFileError("the file does not end in a seek table")

    def _frame(self, frame_idx: int) -> bytes:
        start, end = self._offsets[frame_idx : frame_idx + 2].tolist()
        return self._bytes(start, end - start)

    def _bytes(self, start: int, n_bytes: int) -> bytes:
        self._file.seek(start)
        return self._file.read(n_bytes)
