"""Texts of an Arrow column as flat NumPy arrays, and rolling hashes over them.

Everything works on whole batches of texts at once: one byte array for all
texts plus the offsets where each text begins, so no loop runs per
character or per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in ``column`` and each text's offset; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that the texts of each part fit in ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Table of 256 flags that is true at ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE):
    """Start and end of every word (run of ``in_word`` bytes), and each text's offset among the words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of one odd number modulo 2**64, kept between calls."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known)), self.base)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)
#: Values worked on at a time, few enough to stay in a processor's cache.
CHUNK = 1 << 15


class RollingHash:
    """Polynomial hashes of any span of a sequence of 64-bit values, from prefix sums.

    With a ``table``, the sequence holds places in it instead of values.
    """

    def __init__(self, values: np.ndarray, table: np.ndarray | None = None):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        powers = _POWERS.upto(len(values))
        for at in range(0, len(values), CHUNK):
            part = values[at:at + CHUNK] if table is None else table[values[at:at + CHUNK]]
            part = part * powers[at:at + CHUNK]
            part[:1] += self.sums[at:at + 1]
            np.cumsum(part, out=self.sums[at + 1:at + 1 + len(part)])
        self.inverses = _INVERSES.upto(len(values) + 1)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal spans; good for comparing, not for ordering or dealing out."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(self.raw(starts, ends))

    def windows(self, size: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash of the ``size`` values from each position on, for positions from ``start`` to ``stop``."""
        stop = max(start, len(self.sums) - size) if stop is None else stop
        return mixed((self.sums[start + size:stop + size] - self.sums[start:stop]) * self.inverses[start:stop])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return RollingHash(BYTE_VALUES[data]).of(starts, ends)
