"""The binary format of token records. All numbers are little-endian.

A frame is laid out as in TFRecord files, with the CRC-32 of zlib as its checksum:

    uint64 length | uint32 masked checksum of length | payload | uint32 masked checksum of payload

A `.records` file is a run of frames, each with one sequence as its payload:

    int64 document id | uint8 whether there is an id | uint8 bytes per token | tokens

Its `.index` file is one frame of uint64 offsets: where each record starts, and the file's size.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_SEQUENCE_HEADER = struct.Struct("<q?B")

# The standard CRC masking constant.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(OSError):
    """Raised when a record file is truncated or fails checksum verification."""


class TokenSequence(NamedTuple):
    """The document id and token ids stored in one record."""

    doc_id: int | None
    token_ids: np.ndarray


def masked_checksum(content: bytes) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_frame(payload: bytes) -> bytes:
    """Frame a payload with its length and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_frame(file: BinaryIO) -> bytes:
    """Read and verify the next frame and return its payload. The length is verified before use."""
    (length,) = _LENGTH.unpack(_read_and_verify(file, _LENGTH.size))
    return _read_and_verify(file, length)


def serialize(sequence: TokenSequence) -> bytes:
    """Serialize a sequence to a payload. Tokens must be little-endian unsigned integers."""
    doc_id, tokens = sequence
    header = _SEQUENCE_HEADER.pack(doc_id or 0, doc_id is not None, tokens.itemsize)
    return header + tokens.tobytes()


def read_sequences(file: BinaryIO, count: int) -> Iterator[TokenSequence]:
    """Read `count` records from the current file position."""
    for _ in range(count):
        payload = read_frame(file)
        doc_id, has_id, bytes_per_token = _SEQUENCE_HEADER.unpack_from(payload)
        tokens = np.frombuffer(
            payload, f"<u{bytes_per_token}", offset=_SEQUENCE_HEADER.size
        )
        yield TokenSequence(doc_id if has_id else None, tokens)


def _read_and_verify(file: BinaryIO, size: int) -> bytes:
    buffer = file.read(size + _CHECKSUM.size)
    if len(buffer) < size + _CHECKSUM.size:
        raise CorruptRecordError("the file ends inside a record")
    content = buffer[:size]
    if masked_checksum(content) != buffer[size:]:
        raise CorruptRecordError("a record does not match its checksum")
    return content
