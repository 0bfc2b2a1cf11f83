"""Words of text columns as flat numpy arrays, hashed without a Python loop over words.

A word is a run of bytes other than space and 0x09-0x0D. Hashes are
polynomials over 64-bit integers (Rabin-Karp): with prefix sums of
``value[i] * BASE**i``, the hash of any range is one subtraction and one
multiplication, so every window of a text costs the same whatever its width.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (each input has its own output)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, all in 64-bit arithmetic."""
    power, inverse = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive values."""
    starts = np.arange(max(0, len(values) - width + 1))
    return range_hashes(values, starts, starts + width)


@dataclass
class Words:
    """Words of several texts: document d has those from ``first[d]`` to ``first[d + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split the texts ``data[offsets[d]:offsets[d + 1]]`` and hash each word.

    ``lower`` takes A-Z as a-z. Hashing goes by chunks of 256 KB, so a very
    long text needs a few bytes of memory per byte.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[0] = edge[-1] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= ~word[:-1]
    closes[:-1] |= ~word[1:]
    starts, ends = np.flatnonzero(word & opens), np.flatnonzero(word & closes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    table, at = (_LOWER if lower else _BYTES), 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _CHUNK_BYTES, side="right")))
        hashes[at:to] = range_hashes(table[data[base:ends[to - 1]]], starts[at:to] - base, ends[at:to] - base)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each row starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches where their texts reach ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        data, offsets = flat_text(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to
        pa.default_memory_pool().release_unused()
