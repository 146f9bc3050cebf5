"""Vectorised words and word hashes over Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so tasks scan
text at array speed.  Words are runs of bytes outside a separator set; as
separators are ASCII, cutting bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64
_SLAB = 1 << 16             # words hashed at a time
_CHUNK = 1 << 20            # bytes of short texts handled together


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(31))
    x = x * U64(0x7FB5D329728EA185)
    x = x ^ (x >> U64(27))
    x = x * U64(0x81DADEF4BC2DD44D)
    return x ^ (x >> U64(33))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: White space only; every other character belongs to a word.
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))
#: All ASCII but digits and letters.
ASCII_PUNCTUATION = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

# One random value a byte; upper-case ASCII letters share their lower-case value.
_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xD1B54A32D192ED03))
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


class Words:
    """The words of some texts: bytes ``start``-``end``, ``row`` and hash of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        inside = ~separators[data]
        bounds = np.zeros(len(data) + 1, dtype=bool)
        bounds[offsets] = True
        before = np.empty(len(data), dtype=bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | bounds[:-1]))
        after = np.empty(len(data), dtype=bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | bounds[1:])) + 1
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        #: First word of each text, and one past the last word of the last.
        self.first = np.searchsorted(self.start, offsets)
        self.data, self.offsets = data, offsets
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), dtype=U64)
        for i in range(0, len(out), _SLAB):
            start, end = self.start[i:i + _SLAB], self.end[i:i + _SLAB]
            low, high = int(start[0]), int(end[-1])
            up, down = _tables(high - low + 1)
            total = np.zeros(high - low + 1, dtype=U64)
            np.cumsum(_VALUES[self.data[low:high]] * up[:high - low], out=total[1:])
            out[i:i + _SLAB] = (total[end - low] - total[start - low]) * down[start - low]
        return mix(out)

    def text(self, word: int) -> bytes:
        """A word as in the text, ASCII letters in lower case."""
        return self.data[self.start[word]:self.end[word]].tobytes().lower()


_cached: list[np.ndarray] = [np.ones(1, dtype=U64), np.ones(1, dtype=U64)]


def _tables(n: int) -> list[np.ndarray]:
    if len(_cached[0]) < n:
        size = max(n, 1 << 19)
        _cached[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _cached


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words (across texts too)."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, dtype=U64)
    for i in range(n):
        out = out * U64(0xF1357AEA2E62A9C5) + hashes[i:i + size]
    return mix(out)


def word_chunks(column: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, Words, int]]:
    """(first row, words, number of rows) for successive rows of a text column.

    A chunk holds about a megabyte, or one longer text.  Nulls count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, side="right")) - 1)
        own = offsets[row:upto + 1]
        yield row, Words(data[own[0]:own[-1]], own - own[0], separators), upto - row
        row = upto


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Successive runs of rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = column(batch, key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and column(held[-1], key)[held[-1].num_rows - 1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts, cuts[1:]):
            held.append(batch.slice(low, high - low))
            if high < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
