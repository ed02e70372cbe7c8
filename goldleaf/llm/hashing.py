"""Vectorised hashes of words and windows over batches of texts.

A window's hash is polynomial modulo 2**64, taken from prefix sums, so the hash of any
stretch costs a subtraction and a multiplication whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space, which alone separates words.
SPACES = b" \t\n\r\x0b\x0c"
#: Texts are hashed in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count``, kept for the next call."""
    if len(_powers[base]) <= count:
        factors = np.full(max(count + 1, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base]


class PrefixHashes:
    """Hashes of any stretch of a sequence of 64-bit units."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _power(_BASE, len(units))[: len(units)], out=self.sums[1:])
        self.inverse = _power(_INVERSE, len(units))

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> "PrefixHashes":
        return cls(_BYTE_VALUES[data])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` units, by its start."""
        count = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of each; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = texts.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``limit`` bytes each, or of a single longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of the texts, and where each text's words begin and end.

    ``offsets`` start at 0.  ``lower`` folds the letters A to Z.
    """
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | first[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | first[1:])) + 1
    hashes = mixed(PrefixHashes.of_bytes(data).stretch(starts, ends))
    return hashes, np.searchsorted(starts, offsets)


def lists(offsets: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.ListArray:
    """Rows of lists of records, from flat columns and each row's offset."""
    fields = [pa.array(column) for column in columns.values()]
    records = pa.StructArray.from_arrays(fields, names=list(columns))
    return pa.ListArray.from_arrays(pa.array(np.asarray(offsets, np.int32)), records)
