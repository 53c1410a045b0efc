"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table stores frame sizes for random access.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

# Seek table layout: header (magic, size), entry (compressed size, uncompressed size), footer (frame count, flags, magic).
HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))


class FrameWriter:
    """Packs records into frames of about ``frame_bytes``. A record is never split between frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int) -> None:
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.entries: list[bytes] = []
        self.pending = bytearray()

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and byte offset within the uncompressed frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self.pending:
            self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            FOOTER, len(self.entries), 0, SEEKABLE_MAGIC
        )
        self.sink.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.sink.write(frame)
        self.entries.append(struct.pack(ENTRY, len(frame), len(self.pending)))
        self.pending = bytearray()


class FrameReader:
    """Reads frames by index. A truncated or corrupt file raises an error instead of returning partial data."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        footer_start = source.size() - FOOTER_BYTES
        footer = (
            source.read_at(FOOTER_BYTES, footer_start)
            if footer_start >= 0
            else bytes(FOOTER_BYTES)
        )
        frame_count, flags, magic = struct.unpack(FOOTER, footer)
        table_start = footer_start - frame_count * ENTRY_BYTES
        if (magic, flags) != (SEEKABLE_MAGIC, 0) or table_start < HEADER_BYTES:
            raise ValueError("The file does not end in a seek table.")
        entries = struct.iter_unpack(
            ENTRY, source.read_at(footer_start - table_start, table_start)
        )
        self.starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        if self.starts[-1] != table_start - HEADER_BYTES:
            raise ValueError("The seek table does not match the file's length.")

    def __len__(self) -> int:
        return len(self.starts) - 1

    def frame(self, index: int) -> bytes:
        start, end = self.starts[index : index + 2]
        return zstandard.decompress(self.source.read_at(end - start, start))
