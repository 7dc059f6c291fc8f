"""Word, line and span hashes computed straight from Arrow string buffers.

Texts stay UTF-8 bytes in Arrow's buffers.  One running sum of byte values times
powers of an odd base gives the 64-bit hash of any span by a subtraction, so a
task hashes millions of words or windows without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 256 << 10
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
# Words are runs of anything but blanks: space, tab, line feed, vertical tab, form feed, return.
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64; the longest table is kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Consecutive texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_binary())
        buffers = column.buffers()
        ends = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(buffers[2] or b"", np.uint8)[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers(BASE, len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal bytes give equal hashes, wherever the span lies."""
        raw = (self._sums[ends] - self._sums[starts]) * powers(INVERSE, len(self.data) + 1)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each byte on, also across the ends of texts."""
        n = max(len(self.data) - width + 1, 0)
        raw = (self._sums[width : width + n] - self._sums[:n]) * powers(INVERSE, len(self.data) + 1)[:n]
        return mix(raw + np.uint64(width))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, runs per text) of the maximal runs of flagged bytes within each text."""
        framed = np.zeros(len(inside) + 2, bool)
        framed[1:-1] = inside
        turns = np.flatnonzero(framed[1:] != framed[:-1])
        starts, ends = turns[::2], turns[1::2]
        # A run that goes on across the end of a text is two runs.
        within = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        if len(within := np.unique(within[framed[within] & framed[within + 1]])):
            starts, ends = np.sort(np.append(starts, within)), np.sort(np.append(ends, within))
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~BLANK[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        starts, ends, _ = self.words
        return self.hashes(starts, ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches cut into runs of rows of about SLICE_BYTES of text, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > SLICE_BYTES:
                piece = batch.slice(start, i - start)
                yield piece, Texts(piece[column])
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            piece = batch.slice(start)
            yield piece, Texts(piece[column])


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive items of one text, and where each begins among all items."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.flatnonzero(owner[:n] == owner[width - 1 :])
    found = np.zeros(len(first), np.uint64)
    for j in range(width):
        found = (found + hashes[first + j]) * np.uint64(BASE)
    return mix(found), first


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables holding whole groups of a stream that is sorted by ``keys``.

    A group that a batch's end cuts is held back until its last row has come.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= not held or held[-1][key][-1].as_py() != values[0]
        cuts = np.flatnonzero(change)
        if not len(cuts):
            held.append(batch)
            continue
        held.append(batch.slice(0, int(cuts[-1])))
        if sum(b.num_rows for b in held):
            yield pa.Table.from_batches([b for b in held if b.num_rows])
        held = [batch.slice(int(cuts[-1]))]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which the groups of a sorted table begin, and its length."""
    change = np.ones(table.num_rows + 1, bool)
    change[1:-1] = False
    for key in keys:
        values = table[key].to_numpy()
        change[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(change)
