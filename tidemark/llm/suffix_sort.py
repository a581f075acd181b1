"""Sort suffixes eight bytes at a time, going on only where they are still equal."""

from __future__ import annotations

import numpy as np

#: Pairs of strings compared at a time.
PAIRS = 1 << 14
WORD = np.arange(8)


def check_equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> None:
    """Compare each ``sizes`` bytes from a with those from b; raise if a hash collision has made them count as equal."""
    for at in range(0, len(a), PAIRS):
        size = sizes[at:at + PAIRS]
        each = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        if (data[np.repeat(a[at:at + PAIRS], size) + each] != data[np.repeat(b[at:at + PAIRS], size) + each]).any():
            raise ArithmeticError("two different texts have the same hash")


class Suffixes:
    """Byte strings ``data[starts:ends]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, ends - starts

    def _words(self, which: np.ndarray, depth: int) -> np.ndarray:
        """The eight bytes of each string from ``depth`` on as one number; zeros follow its end."""
        at = np.minimum(self.starts[which, None] + depth + WORD, len(self.data) - 1)
        found = np.where(depth + WORD < self.lengths[which, None], self.data[at], 0).astype(np.uint8)
        return found.view(">u8").ravel().astype(np.uint64)

    def order(self) -> np.ndarray:
        """Stable sorted order."""
        # Zeros after an end compare like zero bytes, so a string sorts after its own beginning by length.
        order = np.argsort(self.lengths, kind="stable")
        places, group, depth = np.arange(len(order)), np.zeros(len(order), np.int64), 0
        while len(places):
            words = self._words(order[places], depth)
            by = np.lexsort((words, group))
            order[places], words, group = order[places[by]], words[by], group[by]
            new = np.r_[True, (words[1:] != words[:-1]) | (group[1:] != group[:-1])]
            group = np.cumsum(new) - 1
            depth += 8
            # A group goes on if several of its strings are equal so far and the longest, its last one, has not ended.
            last = np.r_[np.flatnonzero(new)[1:], len(new)] - 1
            more = (np.bincount(group) > 1) & (self.lengths[order[places[last]]] > depth)
            places, group = places[more[group]], group[more[group]]
        return order

    def common_with_previous(self, order: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each suffix with the one before it in ``order``."""
        most = np.minimum(self.lengths[order[1:]], self.lengths[order[:-1]])
        same, live, depth = most.copy(), np.flatnonzero(most), 0
        while len(live):
            differs = self._words(order[live], depth) ^ self._words(order[live + 1], depth)
            found = differs > 0
            equal = sum((differs[found] >> np.uint64(64 - 8 * n) == 0).astype(np.int64) for n in range(1, 8))
            same[live[found]] = np.minimum(most[live[found]], depth + equal)
            depth += 8
            live = live[~found & (most[live] > depth)]
        return np.r_[0, same]
