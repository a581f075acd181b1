"""A searchable index of one block of tokens: suffix order, wavelet matrix and backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    ranks, width = np.unique(tokens, return_inverse=True)[1] + 1, 1
    while len(tokens) and ranks.max() < len(tokens):
        later = np.zeros_like(ranks)
        later[:-width or None] = ranks[width:]
        ranks = np.unique(ranks * (len(tokens) + 1) + later, return_inverse=True)[1] + 1
        width *= 2
    order = np.empty(len(tokens), np.int64)
    order[ranks - 1] = np.arange(len(tokens))
    return order


class WaveletMatrix:
    """Counts of any token before any position, in one step per bit of a token."""

    def __init__(self, tokens: np.ndarray, n_tokens: int):
        self.bits = max(1, (n_tokens - 1).bit_length())
        self.ones, self.n_zeros = [], []
        for bit in reversed(range(self.bits)):
            is_one = (tokens >> bit & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(is_one)])
            self.n_zeros.append(int(len(tokens) - self.ones[-1][-1]))
            tokens = np.r_[tokens[~is_one], tokens[is_one]]

    def counts(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each pair, how often the token occurs before the position."""
        first = np.zeros_like(before)
        for ones, n_zeros, bit in zip(self.ones, self.n_zeros, reversed(range(self.bits))):
            is_one = (tokens >> bit & 1).astype(bool)
            first = np.where(is_one, n_zeros + ones[first], first - ones[first])
            before = np.where(is_one, n_zeros + ones[before], before - ones[before])
        return before - first


class FMIndex:
    """Index over ``tokens`` (0 to ``n_tokens`` - 1); inside, they count from 1 and a 0 ends the text."""

    def __init__(self, tokens: np.ndarray, n_tokens: int, sample_every: int = 8):
        tokens, n_tokens = np.r_[tokens + 1, 0], n_tokens + 1
        order = suffix_order(tokens)
        self.size = len(tokens)
        self.previous = tokens[order - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(tokens, minlength=n_tokens))]
        self.wavelet = WaveletMatrix(self.previous, n_tokens)
        self.positions = np.where(order % sample_every == 0, order, -1)

    def _step(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[tokens] + self.wavelet.counts(tokens, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (one per row, padded with -1 on the left)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            low[live], high[live] = (
                self._step(column[live] + 1, edge[live]) for edge in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, walking back to the next sampled position."""
        found, steps = self.positions[rows], np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(found < 0)):
            rows = rows.copy()
            rows[open_] = self._step(self.previous[rows[open_]], rows[open_])
            steps[open_] += 1
            found[open_] = self.positions[rows[open_]]
        return found + steps
