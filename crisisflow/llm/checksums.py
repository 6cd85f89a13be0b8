"""CRC-32C of many byte strings at once, as TFRecord files need it.

The checksum is linear over bits, so equal-length blocks are folded side by
side with numpy, and the blocks of one string are then folded the same way.
"""

from __future__ import annotations

import numpy as np

_FOLD = 64
#: The reversed Castagnoli polynomial, and the constant that TFRecord adds when it masks a checksum.
_POLYNOMIAL, _MASK = 0x82F63B78, 0xA282EAD8


def _tables(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lookup tables for the low and high half of a 32-bit value, from the images of its bits."""
    halves = []
    for half in (images[:16], images[16:]):
        table = np.zeros(1, np.uint32)
        for image in half:
            table = np.concatenate([table, table ^ image])
        halves.append(table)
    return halves[0], halves[1]


def _shift(tables: tuple[np.ndarray, np.ndarray], state: np.ndarray) -> np.ndarray:
    return tables[0][state & np.uint32(0xFFFF)] ^ tables[1][state >> np.uint32(16)]


def _shift_tables(levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, what passing 4 * _FOLD**level zero bytes does to a checksum."""
    images = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(32):
        images = np.where(images & 1, (images >> 1) ^ np.uint32(_POLYNOMIAL), images >> 1).astype(np.uint32)
    found = []
    for _ in range(levels):
        found.append(_tables(images))
        for _ in range(_FOLD.bit_length() - 1):
            images = _shift(_tables(images), images)
    return found


_SHIFTS = _shift_tables(6)


def crc32c(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of every part; each must have at least 4 bytes."""
    if not parts:
        return np.empty(0, np.uint32)
    sizes = np.array([len(p) for p in parts])
    blocks = -(-sizes // (4 * _FOLD))
    padded = np.frombuffer(bytearray(b"".join([x for p in parts for x in (bytes(-len(p) % (4 * _FOLD)), p)])), np.uint8)
    first = np.cumsum(blocks) * 4 * _FOLD - sizes
    padded[first[:, None] + np.arange(4)] ^= 0xFF
    values = _shift(_SHIFTS[0], padded.view("<u4"))
    for tables in _SHIFTS:
        columns = values.reshape(-1, _FOLD)
        values = np.zeros(len(columns), np.uint32)
        for k in range(_FOLD):
            values = _shift(tables, values) ^ columns[:, k]
        if len(values) == len(parts):
            return ~values
        wider = -(-blocks // _FOLD)
        room = np.zeros(int(wider.sum()) * _FOLD, np.uint32)
        shift = np.repeat(np.cumsum(wider) * _FOLD - np.cumsum(blocks), blocks)
        room[np.arange(len(values)) + shift] = values
        values, blocks = room, wider
    raise ValueError("a part is too long for one checksum")


def masked(checksums: np.ndarray) -> np.ndarray:
    """The form in which a checksum is stored next to the data that it covers."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(_MASK)
