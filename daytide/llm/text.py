"""Words and word shingles of whole texts as 64-bit keys.

Words are runs of bytes other than space and tab to carriage return, with A-Z
read as a-z.  The work is done on Arrow's text buffers with numpy, in chunks of
bounded size, so neither a long text nor a large batch becomes Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are taken at a time.  A chunk's arrays take many times as much memory, and a worker keeps much of it.
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    base = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)
    return mix(base * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE = seeds(256, 7)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = -(-n // CHUNK_BYTES) * CHUNK_BYTES
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of consecutive rows; row ``i`` owns ``keys[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """The row of each word, counted from the first row of the chunk."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.bounds))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole rows of about ``size`` bytes."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(column: pa.Array, separators: np.ndarray = SPACE, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, a chunk of rows with about ``size`` bytes at a time."""
    for first, data, offsets in chunks(column, size):
        n = len(data)
        border = np.zeros(n + 1, bool)
        border[offsets] = True
        space = np.ones(n + 2, bool)
        space[1:-1] = separators[data]
        letter = ~space[1:-1]
        starts = np.flatnonzero(letter & (border[:-1] | space[:-2]))
        stops = np.flatnonzero(letter & (border[1:] | space[2:])) + 1
        power, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:n], out=sums[1:])
        keys = mix((sums[stops] - sums[starts]) * inverse[starts])
        yield Words(first, data, offsets, starts, stops, keys, np.searchsorted(starts, offsets))


def shingles(chunk: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and row bounds of all runs of ``size`` words.

    A row with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    n, rows = len(chunk.keys), chunk.rows()
    if not n:
        return chunk.keys, chunk.bounds
    left = chunk.bounds[1:][rows] - np.arange(n)
    keep = (left >= size) | (np.arange(n) == chunk.bounds[:-1][rows])
    padded = np.concatenate([chunk.keys, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(seeds(size, 3)):
        total += np.where(left > k, padded[k : k + n] * factor, np.uint64(k + 1))
    return mix(total[keep]), np.searchsorted(np.flatnonzero(keep), chunk.bounds)


def distinct(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of each row."""
    sets = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    joined = np.concatenate(sets) if sets else keys
    return joined, np.concatenate([[0], np.cumsum(sizes)])
