"""Whole columns of texts as flat NumPy arrays, for vectorised work inside Arrow functions.

A batch of texts arrives as one Arrow string array, whose bytes already lie end to end in
memory. The helpers here cut such a batch into chunks of bounded size, find the words in
them and hash words, without a Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

def byte_table(values: bytes | list[int], flag: int = 1, base: bytes = bytes(256)) -> bytes:
    """A table for ``marked`` that adds ``flag`` to the entries of some byte values."""
    return bytes(old | flag * (value in values) for value, old in enumerate(base))


SPACE = byte_table([9, 10, 11, 12, 13, 32])

_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64); a new array."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLACE = mix(np.arange(1, 1 << 12, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def odd_factors(n: int) -> np.ndarray:
    """An odd 64-bit multiplier for each of the first ``n`` positions."""
    global _PLACE
    if n > len(_PLACE):
        steps = np.arange(1, 2 * n, dtype=np.uint64)
        _PLACE = mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _PLACE


def marked(data: np.ndarray, table: bytes) -> np.ndarray:
    """The entry of ``table`` for each byte."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts and the offsets of the texts in them, null as empty.

    A chunk holds about ``size`` bytes, or one text if that is longer, so the working
    arrays of the caller stay bounded by the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each slice that ``offsets`` bounds; empty slices give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def pieces(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside``, cut at the ends of texts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = offsets[(offsets > 0) & (offsets < len(inside))]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    start[edge] = inside[edge]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    end[edge - 1] = inside[edge - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each slice; slices are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low, high = int(starts[0]), int(ends[-1])
    until_next = np.diff(starts, append=high)
    place = np.arange(high - low)
    place -= np.repeat(starts - low, until_next)
    values = _BYTE_VALUE[data[low:high]]
    values *= odd_factors(int(until_next.max()))[place]
    total = np.zeros(high - low + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return mix(total[ends - low] - total[starts - low] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and where the words of each text begin among them.

    A word is a run of characters other than space, tab, newline, vertical tab, form feed
    and carriage return.
    """
    starts, ends = pieces(marked(data, SPACE) == 0, offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def ngrams(ids: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word runs inside each text, and where those of each text begin."""
    count = np.maximum(np.diff(bounds) - n + 1, 0)
    into = np.zeros(len(count) + 1, np.int64)
    np.cumsum(count, out=into[1:])
    at = np.arange(into[-1]) + np.repeat(bounds[:-1] - into[:-1], count)
    value = ids[at]
    for k in range(1, n):
        value = mix(value + np.uint64(k)) + ids[at + k]
    return mix(value), into
