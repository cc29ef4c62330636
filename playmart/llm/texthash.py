"""Hashes of any piece of many texts at once, for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to n."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Texts:
    """The UTF-8 bytes of a column of texts, null as empty.

    data: all bytes; at: where each text starts, and the end of the last.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        self.at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        first = int(self.at[0])
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[first: int(self.at[-1])] if data else np.zeros(0, np.uint8)
        self.at = self.at - first
        self._sums = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Hash of each data[start:end]; equal for equal bytes wherever they stand."""
        powers, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            table = _BYTE[LOWER] if fold_case else _BYTE
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(table[self.data] * powers[:len(self.data)], out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the first word of each text."""
        inside = ~SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.at[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.at)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` lower-cased words, text by text, and where
        each text's begin.  A text of fewer words has one, of all its words."""
        starts, ends, first = self.words()
        words = self.hashes(starts, ends, fold_case=True)
        count = np.diff(first)
        n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        at = np.concatenate([[0], np.cumsum(n)])
        begin = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], n)
        length = np.repeat(np.minimum(count, size), n)
        out = length.astype(np.uint64)
        for k in range(size):
            there = k < length
            word = words[np.minimum(begin + k, max(len(words) - 1, 0))] if len(words) else words
            out = np.where(there, mixed(out * _BASE + word), out)
        return out, at


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that a column holds about SLICE_BYTES, or one longer text."""
    for batch in batches:
        sizes = np.diff(Texts(batch.column(batch.schema.get_field_index(column))).at)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
