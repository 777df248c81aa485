"""Validate an lzop file's framing and read its declared size without decompressing it."""

from __future__ import annotations

import io
import struct
import sys
import zlib
from typing import BinaryIO

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# lzop format constants: the magic bytes, the fixed part of the header up to the file name length,
# the flags that add a four-byte checksum, and the maximum block size.
_MAGIC = bytes.fromhex("894c5a4f000d0a1a0a")
_HEADER_FORMAT = ">8xI12xB"
_UNCOMPRESSED_CHECKSUM_FLAGS = 0x0001 | 0x0100
_COMPRESSED_CHECKSUM_FLAGS = 0x0002 | 0x0200
_HEADER_CRC_FLAG = 0x1000
_MAX_BLOCK_BYTES = 64 * 2**20


class NotLzopError(ValueError):
    """The file does not begin with the lzop magic bytes."""


class CorruptFrameError(ValueError):
    """The file is truncated, or has an invalid header or block length."""


def read_uncompressed_size(file: BinaryIO) -> int:
    """Return an open file's uncompressed size by summing block lengths up to the end marker."""

    def read_exact(length: int) -> bytes:
        if len(data := file.read(length)) < length:
            raise CorruptFrameError("the file is cut short")
        return data

    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if file.read(len(_MAGIC)) != _MAGIC:
        raise NotLzopError("no lzop magic bytes")
    header = read_exact(struct.calcsize(_HEADER_FORMAT))
    flags, name_length = struct.unpack(_HEADER_FORMAT, header)
    checksum = zlib.crc32 if flags & _HEADER_CRC_FLAG else zlib.adler32
    if checksum(header + read_exact(name_length)).to_bytes(4) != read_exact(4):
        raise CorruptFrameError("wrong header checksum")

    total_size = 0
    while uncompressed_size := int.from_bytes(read_exact(4)):
        compressed_size = int.from_bytes(read_exact(4))
        checksum_flags = flags & _UNCOMPRESSED_CHECKSUM_FLAGS
        if compressed_size < uncompressed_size:
            checksum_flags |= flags & _COMPRESSED_CHECKSUM_FLAGS
        block_end = file.tell() + 4 * checksum_flags.bit_count() + compressed_size
        if (
            block_end > file_size
            or max(uncompressed_size, compressed_size) > _MAX_BLOCK_BYTES
        ):
            raise CorruptFrameError(f"a block does not fit at byte {file.tell()}")
        file.seek(block_end)
        total_size += uncompressed_size
    return total_size
