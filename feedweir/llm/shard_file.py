"""A file format for bit-packed token ids that gives a trainer random access without Spark.

All numbers are little-endian::

    blocks          token ids of consecutive whole documents; each block is byte-aligned
    block_offsets   int64 byte offset per block, plus the end offset
    block_starts    int64 token offset per block, plus the end offset
    doc_ids         int64 per document, ascending
    doc_starts      int64 token offset per document, plus the end offset
    trailer         int64 block count, int64 document count, uint8 bits per id, 7-byte signature
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np

from feedweir.llm.bit_packing import locate, pack, packed_size, unpack
from feedweir.llm.tasks import sizes_to_offsets, chunk_by_size

SIGNATURE = b"FWTOK01"
BLOCK_IDS = 1 << 18

_TRAILER = struct.Struct("<qqB7s")


class ShardWriter:
    """Streams documents into a shard file, keeping only document ids and lengths in memory."""

    def __init__(
        self, stream: BinaryIO, width: int, block_ids: int = BLOCK_IDS
    ) -> None:
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._block_bytes: list[int] = []
        self._block_lengths: list[int] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and per-document ``lengths``."""
        offsets = sizes_to_offsets(lengths)
        for chunk in chunk_by_size(lengths, self._block_ids):
            block = token_ids[offsets[chunk.start] : offsets[chunk.stop]]
            self._block_bytes.append(self._stream.write(pack(block, self._width)))
            self._block_lengths.append(len(block))
        self.doc_ids += doc_ids.tolist()
        self.lengths += lengths.tolist()

    def finish(self) -> None:
        """Write the offset tables and the trailer. Readers reject a file without them."""
        block_tables = sizes_to_offsets(self._block_bytes), sizes_to_offsets(
            self._block_lengths
        )
        for table in (*block_tables, self.doc_ids, sizes_to_offsets(self.lengths)):
            self._stream.write(np.asarray(table, "<i8").tobytes())
        self._stream.write(
            _TRAILER.pack(
                len(self._block_bytes), len(self.doc_ids), self._width, SIGNATURE
            )
        )


class ShardReader:
    """Provides random access to an open shard file. Each call reads only the bytes of the requested token ids."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        trailer_offset = stream.seek(0, io.SEEK_END) - _TRAILER.size
        trailer = (
            self._read(trailer_offset, _TRAILER.size) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(SIGNATURE):
            raise ValueError("this is not a complete token shard")
        n_blocks, n_documents, self.width, _ = _TRAILER.unpack(trailer)
        table_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_documents, n_documents + 1]
        ).tolist()
        tables = np.frombuffer(
            self._read(trailer_offset - 8 * table_ends[-1], 8 * table_ends[-1]), "<i8"
        )
        self._block_offsets, self._block_starts, self.doc_ids, self.doc_starts = (
            np.split(tables, table_ends[:-1])
        )

    def __len__(self) -> int:
        return int(self.doc_starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, which may span documents and blocks."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = int(min(stop, self._block_starts[block + 1]) - start)
            byte_offset, n_skipped = locate(
                int(start - self._block_starts[block]), self.width
            )
            packed = self._read(
                int(self._block_offsets[block]) + byte_offset,
                packed_size(n_skipped + count, self.width),
            )
            parts.append(unpack(packed, self.width, n_skipped + count)[n_skipped:])
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.doc_starts[index], self.doc_starts[index + 1])

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
