"""Zstandard's seekable format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can read the file as one stream.
"""

from __future__ import annotations

import itertools
import struct

import pyarrow as pa
import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Magic number and size of the skippable frame.
_TABLE_HEADER_FORMAT = "<II"
# Compressed and decompressed size of a frame.
_ENTRY_FORMAT = "<II"
# Frame count, flags and magic number. No flag is set, since each frame has its own checksum.
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            compressed_size = self._file.write(
                self._compressor.compress(self._open_frame)
            )
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, compressed_size, len(self._open_frame))
            )
            self._open_frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by :class:`SeekableWriter`."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes, entry_bytes = map(
            struct.calcsize, (_FOOTER_FORMAT, _ENTRY_FORMAT)
        )
        footer_start = file.size() - footer_bytes
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_bytes, footer_start)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table = file.read_at(
            num_frames * entry_bytes, footer_start - num_frames * entry_bytes
        )
        sizes = (
            compressed_size
            for compressed_size, _ in struct.iter_unpack(_ENTRY_FORMAT, table)
        )
        self._starts = list(itertools.accumulate(sizes, initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._starts[number : number + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
