"""Flat numpy views of Arrow text columns.

Operators that look at every word of a corpus work on the UTF-8 bytes of a
whole batch at once: one array of bytes, one of document bounds, and from them
arrays of word positions and 64-bit word hashes. No Python string is made for
a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_table(separators: bytes) -> np.ndarray:
    """Maps a byte to itself in lower case, or to 0 if it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = word_table(b"\x09\x0a\x0b\x0c\x0d\x20")
#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
PLAIN_WORDS = word_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: A zero byte separates words in the first table too; it is mapped onto another control byte.
SPACED_WORDS[0] = 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the bounds of its values; null counts as empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` text bytes, or of one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        bounds = utf8(batch.column(batch.schema.get_field_index(column)))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    forward, back = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first byte and end of each word, and the bounds of each document in words."""
    lowered = table[data]
    inside = lowered != 0
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return span_hashes(lowered, starts, ends), starts, ends, np.searchsorted(starts, bounds)


def runs_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values, by the first one's position."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the document it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
