"""Vectorized word and shingle hashes of whole texts, for use inside Arrow tasks.

Words are runs of bytes other than the ASCII blanks (0x20, 0x09-0x0D), with
A-Z read as a-z. A shingle is a run of consecutive words; a text with fewer
words than a shingle needs has its whole word sequence as its only shingle,
and a text without words has none. Hashes are 64 bits wide and the same in
every process, so sketches and sets from different runs can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes; one longer text is one slice.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_byte = np.arange(256, dtype=np.uint64)
_BYTE_VALUE = mix(np.where((_byte >= 65) & (_byte <= 90), _byte + np.uint64(32), _byte) * _BASE + _BASE)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_PLACE = mix(np.arange(1, SHINGLE_WORDS + 2, dtype=np.uint64) * _BASE) | np.uint64(1)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (_BASE, _BASE_INVERSE))
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds within them) for slices of a string array; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, and the rows' bounds within the words.

    `is_word` tells for each byte value whether it belongs to words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    start[joined] = end[joined] = True
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end), np.searchsorted(starts, bounds)


def hash_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Hashes of the words' beginnings of the given lengths in bytes, then of the whole words.

    A word that is no longer than a length has the hash of the whole word there.
    A beginning never has the hash of an equal whole word.
    """
    whole = mix(word_hashes(data, starts, ends))
    for length in lengths:
        yield np.where(ends - starts > length, word_hashes(data, starts, np.minimum(ends, starts + length)), whole)
    yield whole


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, from one running polynomial over the bytes."""
    power, inverse = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order."""
    for _, data, bounds in text_slices(texts):
        starts, ends, rows = word_spans(data, bounds)
        words = word_hashes(data, starts, ends)
        whole = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(whole, np.uint64)
        for place in range(SHINGLE_WORDS):
            shingles += words[place : place + whole] * _PLACE[place]
        shingles = mix(shingles)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(shingles[a : b - SHINGLE_WORDS + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif b > a:
                yield mix(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True) + _PLACE[-1])
            else:
                yield np.empty(0, np.uint64)
