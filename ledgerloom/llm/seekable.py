"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can read the file sequentially.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts of the format; all integers are little-endian.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_ENTRY_WITH_CHECKSUM = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers whole records into checksummed frames of about `frame_bytes`."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(_TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER.size, os.SEEK_END)
        self.frame_count, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_struct = _ENTRY_WITH_CHECKSUM if flags & CHECKSUM_FLAG else _ENTRY
        file.seek(-_FOOTER.size - self.frame_count * entry_struct.size, os.SEEK_END)
        entries = entry_struct.iter_unpack(
            file.read(self.frame_count * entry_struct.size)
        )
        self._starts = list(accumulate((entry[0] for entry in entries), initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at `index`."""
        self._file.seek(self._starts[index])
        size = self._starts[index + 1] - self._starts[index]
        return zstandard.decompress(self._file.read(size))
