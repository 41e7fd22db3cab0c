"""Vectorised words of Arrow text columns: one numpy pass over the UTF-8 bytes.

Words are what stands between the white-space bytes 0x20 and 0x09 to 0x0D. Each
word gets a 64-bit hash of its bytes; n-grams combine the hashes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_known = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown on demand."""
    if len(_known[0]) < count:
        size = max(count, CHUNK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _known[k] = np.multiply.accumulate(steps)
    return _known[0], _known[1]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts, in order."""

    data: np.ndarray    # the bytes of all texts
    starts: np.ndarray  # first byte of each word
    hashes: np.ndarray
    bounds: np.ndarray  # text i holds the words bounds[i] to bounds[i + 1]

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, their offsets); a NULL text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of at most ``limit`` bytes, or of one text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield texts.slice(first, stop - first)
        first = stop


def words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of ``texts``; with ``lower``, A-Z and a-z hash alike."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(data, np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    filled = _BYTES[data] != 0
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = filled[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, np.empty(0, np.uint64), bounds)
    power, inverse = powers(len(data))
    values = (_LOWER if lower else _BYTES)[data]
    values *= power[:len(data)]
    return Words(data, starts, mix(np.add.reduceat(values, starts) * inverse[starts]), bounds)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that start at each word but the last ``size`` - 1."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return mix(total)
