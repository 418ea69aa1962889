"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values occupies exactly ``width`` bytes, so values at the same position in each group have the
same bit offset. Packing and unpacking therefore take eight vectorized steps, regardless of the number of values.
"""

from __future__ import annotations

import numpy as np

MAX_WIDTH = 32

_GROUP_SIZE = 8


def min_bit_width(max_value: int) -> int:
    """Return the minimum bit width needed to represent values from 0 to ``max_value``."""
    if not 0 <= max_value < 1 << MAX_WIDTH:
        raise ValueError(f"{max_value} is not an unsigned {MAX_WIDTH}-bit integer")
    return max(1, max_value.bit_length())


def packed_size(count: int, width: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return -(-count * width // 8)


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack the values into ``width`` bits each, zero-padding the last byte."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"{values.max()} does not fit {width} bits")
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").tobytes()
    groups = np.pad(values, (0, -len(values) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), width + 8), np.uint8)
    for position in range(_GROUP_SIZE):
        byte, shift = divmod(position * width, 8)
        packed[:, byte : byte + 8] |= (
            (groups[:, position].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        )
    return packed[:, :width].tobytes()[: packed_size(len(values), width)]


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as little-endian unsigned 32-bit integers."""
    if len(packed) < packed_size(count, width):
        raise ValueError(
            f"{len(packed)} bytes do not hold {count} values of {width} bits"
        )
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count).astype("<u4")
    groups = np.empty((-(-count // _GROUP_SIZE), _GROUP_SIZE), "<u4")
    padded = bytes(packed) + bytes(width + 8)
    for position in range(_GROUP_SIZE):
        byte, shift = divmod(position * width, 8)
        words = np.ndarray(len(groups), "<u8", padded, offset=byte, strides=(width,))
        groups[:, position] = (words >> shift) & ((1 << width) - 1)
    return groups.ravel()[:count]


def locate(index: int, width: int) -> tuple[int, int]:
    """Return the byte offset to unpack from and the number of values to skip to reach the value at ``index``."""
    group_index, skip_count = divmod(index, _GROUP_SIZE)
    return group_index * width, skip_count
