"""Hashes of words and word shingles, computed over whole Arrow text columns with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; ASCII capitals
count as their lower-case letters.  Each word gets a polynomial hash modulo
2**64, read off running sums over the column's bytes, so no Python loop ever
touches a word.  Columns are cut into slices of about a megabyte of text to keep
the temporary arrays small; one longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SHINGLE_FACTORS = np.random.default_rng(7).integers(2**62, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers[0][:n], _powers[1][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of rows; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word (one more at the end).

    ``inside`` marks the bytes that belong to words; by default all but white space do.
    """
    if inside is None:
        inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]  # a text's end also ends its last word
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each row's first word."""
    starts, ends, first = word_spans(data, offsets)
    powers, inverse = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), first


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its five-word shingles.

    A text of one to four words has its whole sequence as its one shingle; a text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        whole = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(whole, np.uint64)
        for j, factor in enumerate(_SHINGLE_FACTORS):
            shingles += words[j:j + whole] * factor
        shingles = mixed(shingles)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * _SHINGLE_FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
