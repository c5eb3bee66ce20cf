"""Zstandard's seekable format: independent frames followed by a seek table of their sizes and checksums.

Any Zstandard decoder can read such a file as one stream, since the seek table is stored in a skippable frame.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from quarterbook.llm.words import counts_to_offsets

# The format's magic numbers and the seek table's checksum flag.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class SeekableWriter:
    """Writes one frame per call to `add`."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing `metadata` in a skippable frame, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                _METADATA_MAGIC, metadata + struct.pack("<I", _checksum(metadata))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Reads individual frames of a file. `sizes` holds their decompressed lengths, and `note` the writer's metadata.

    Corruption in the seek table, the metadata or a requested frame raises `ValueError`. Other frames are never read.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_start = footer_start - num_frames * _ENTRY_BYTES
        table = np.frombuffer(
            self._read(table_start, num_frames * _ENTRY_BYTES), "<u4"
        ).reshape(num_frames, 3)
        self._offsets = counts_to_offsets(table[:, 0])
        self.sizes = table[:-1, 1]
        self._checksums = table[:, 2]
        if not num_frames or self._offsets[-1] != table_start - _HEADER_BYTES:
            raise ValueError("the seek table does not add up to the file's length")
        metadata_frame = self._stored(num_frames - 1)
        self.note = metadata_frame[_HEADER_BYTES:-4]
        if _checksum(self.note) != int.from_bytes(metadata_frame[-4:], "little"):
            raise ValueError("the file's note fails its checksum")

    def frame(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged: {error}") from error
        if (
            _checksum(content) != self._checksums[index]
            or len(content) != self.sizes[index]
        ):
            raise ValueError(f"frame {index} is damaged: it fails its checksum")
        return content

    def _stored(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(length)
