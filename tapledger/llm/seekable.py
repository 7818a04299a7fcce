"""Reader and writer for the seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially; the seek table also allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_PAIR_BYTES = struct.calcsize(_PAIR)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._table = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._table), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._table) + struct.pack(
            _FOOTER, len(self._table), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._table.append(struct.pack(_PAIR, len(frame), len(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Provides random access to frames, loading only the seek table up front."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        seek_table = file.read_at(
            num_frames * _PAIR_BYTES, footer_offset - num_frames * _PAIR_BYTES
        )
        self._offsets = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_PAIR, seek_table)
            ),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
