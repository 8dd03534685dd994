"""Length-delimited records with masked checksums, framed as in the TFRecord format.

A frame consists of the 8-byte payload length, the masked CRC-32C of those 8 bytes, the payload, and the masked
CRC-32C of the payload. All integers are little-endian.
"""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

# The reflected Castagnoli polynomial, the four-byte prefix that advances a zero register to the CRC-32C
# initial value, and the constant that TFRecord adds to mask a checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_CRC_INIT_PREFIX = bytes.fromhex("54641f64")
_MASK_DELTA = np.uint32(0xA282EAD8)

_FAN_IN = 16
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")


class CorruptRecord(ValueError):
    """Raised when a frame's length or checksums do not match its content."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def unframe_records(frames: Sequence[bytes]) -> list[bytes]:
    """Extract the payload of each frame. Raises :class:`CorruptRecord` if any frame fails validation."""
    payloads = [
        frame[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size] for frame in frames
    ]
    if frame_records(payloads) != list(frames):
        raise CorruptRecord("a record's length or checksum does not fit its content")
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    The checksum is linear and unaffected by leading zeros, so the 32-bit words of all messages are combined
    in a vectorized tree reduction with a fan-in of 16.
    """
    padded = [
        bytes(-len(message) % 4) + _CRC_INIT_PREFIX + message for message in messages
    ]
    words = np.frombuffer(b"".join(padded), "<u4")
    lengths = np.array([len(message) // 4 for message in padded], np.int64)
    level = 0
    while len(words) > len(lengths):
        padding = -lengths % _FAN_IN
        columns = (
            np.insert(words, np.repeat(np.cumsum(lengths) - lengths, padding), 0)
            .reshape(-1, _FAN_IN)
            .T
        )
        words = columns[0]
        for column in columns[1:]:
            words = _advance_crc(words, level) ^ column
        lengths = (lengths + padding) // _FAN_IN
        level = level + 1
    return ~_advance_crc(words, 0)


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    return list(
        map(
            _CHECKSUM.pack, ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()
        )
    )


def _advance_crc(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance the CRC registers by ``16 ** level`` zero words."""
    low, high = _crc_advance_tables(level)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


@cache
def _crc_advance_tables(level: int) -> np.ndarray:
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    if level == 0:
        for _ in range(32):
            registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    else:
        for _ in range(_FAN_IN):
            registers = _advance_crc(registers, level - 1)
    return registers
