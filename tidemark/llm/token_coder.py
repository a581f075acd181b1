"""Compress token ids by mixing how often they follow the ids before, in blocks that stand alone.

An arithmetic coder (rANS) codes each id by its share among the ids that came
before in its block.  The share mixes three frequencies: of the id anywhere
(order 0), after the last id (order 1), and after the last two (order 2).
They are counted anew whenever the coded part of the block has grown fourfold,
so the reader counts the same and no table is stored.  Rare ids are left to a
second run of the same coder, over their bytes.  Every block starts without
any counts and has its own checksum.  Its ids are coded in many lanes in step;
all arithmetic is in integers, so any machine reads what another wrote.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK = 1 << 21  # ids in a block
LANES = 2048  # stretches of a block that are coded in step
LISTED = 511  # ids that have a share of their own; the others are coded as bytes
PAIRS = 512  # most pairs of ids whose successors are counted apart
BITS = 13  # shares are out of 2**13
FIRST = 512  # ids coded before the first count
PRIOR = 32  # a lower order counts as much as so many ids seen
RECENT = 1 << 18  # ids that are counted, the latest before a part
LEAST = 1 << 16  # a lane's state stays from here to below 2**32


def _shares(weights: np.ndarray) -> np.ndarray:
    """Each row as whole shares that add up to 2**BITS, none of them 0."""
    spare = (1 << BITS) - weights.shape[1]
    shares = weights * spare // weights.sum(1, keepdims=True) + 1
    shares[np.arange(len(shares)), weights.argmax(1)] += (1 << BITS) - shares.sum(1)
    return shares


class _Frequencies:
    """Shares of the ids after each context, from the ids in ``past``.  Symbol 0 stands for all unlisted ids."""

    def __init__(self, past: np.ndarray, is_bytes: bool):
        if is_bytes:
            self.listed = np.arange(256)
        else:
            counts = np.bincount(past[past < 65536], minlength=1)
            often = np.flatnonzero(counts > 1)
            self.listed = often[np.argsort(-counts[often], kind="stable")[:LISTED]]
        self.codes = np.zeros(65537, np.int32)
        self.codes[self.listed] = np.arange(1, len(self.listed) + 1)
        self.size = size = len(self.listed) + 1
        seen = self.symbols(past)
        pairs = seen[:-1] * size + seen[1:]
        after_one = np.bincount(pairs, minlength=size * size)
        chosen = np.flatnonzero(after_one > max(PRIOR, len(past) // PAIRS))
        self.contexts = np.tile(np.arange(size, dtype=np.int32), size)
        self.contexts[chosen] = np.arange(size, size + len(chosen))
        context = self.contexts[pairs[:-1]]
        apart = np.flatnonzero(context >= size)
        after_two = np.bincount((context[apart] - size) * size + seen[2:][apart], minlength=len(chosen) * size)
        scale = (1 << BITS) // PRIOR
        order_0 = _shares(np.bincount(seen, minlength=size)[None] + 1)
        order_1 = _shares(after_one.reshape(size, size) * scale + order_0)
        order_2 = _shares(after_two.reshape(-1, size) * scale + order_1[chosen % size])
        shares = np.concatenate([order_1, order_2])
        self.shares = shares.reshape(-1)
        self.cells = (shares << 16 | np.cumsum(shares, 1) - shares).astype(np.uint32).reshape(-1)  # share and first place

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        return self.codes.take(np.minimum(ids, 65536))

    def places(self) -> np.ndarray:
        """The symbol at each of the 2**BITS places of every context."""
        symbols = np.tile(np.arange(self.size, dtype=np.int16), len(self.shares) // self.size)
        return np.repeat(symbols, self.shares)


def _parts(n: int) -> list[tuple[int, int]]:
    ends = [0]
    while ends[-1] < n:
        ends.append(min(n, max(FIRST, 4 * ends[-1])))
    return list(zip(ends, ends[1:]))


def _lanes(n: int) -> int:
    return min(LANES, n // 1000 + 1)


def _steps(n: int, lanes: int) -> list[int]:
    """How many lanes have an id at each step, if every lane but the last ones is full."""
    width = -(-n // lanes)
    return [n // width + (step < n % width) for step in range(width)]


def _encode(ids: np.ndarray, id_type: str | None) -> bytes:
    """One block; without ``id_type``, the ids are bytes."""
    lanes, steps, rare = _lanes(len(ids)), [], []
    for start, end in _parts(len(ids)):
        model, part = _Frequencies(ids[max(0, start - RECENT):start], id_type is None), ids[start:end]
        active = _steps(len(part), lanes)
        grid = np.zeros((lanes, len(active)), np.int32)
        symbols = grid.reshape(-1)[:len(part)]
        symbols[:] = model.symbols(part)
        rare.append(part[symbols == 0])
        grid = np.ascontiguousarray(grid.T)
        before = np.zeros((len(active) + 2, lanes), np.int32)
        before[2:] = grid
        cells = model.contexts.take(before[:-2] * model.size + before[1:-1]) * model.size + grid
        steps += zip(active, model.cells.take(cells))
    states, words = np.full(lanes, LEAST, np.uint32), []
    for n, cell in reversed(steps):
        state, cell = states[:n], cell[:n]
        share = cell >> 16
        full = (state >> 32 - BITS >= share).nonzero()[0]
        over = state[full]
        words.append(over.astype("<u2"))
        state[full] = over >> 16
        whole = (state / share).astype(np.uint32)  # exact: both are below 2**32
        state += whole * ((1 << BITS) - share) + (cell & 0xFFFF)
    rest = np.concatenate(rare)
    coded = np.concatenate(words[::-1])
    more = _encode(np.frombuffer(rest.astype(id_type).tobytes(), np.uint8).astype(np.int64), None) if len(rest) else b""
    return np.array([len(coded), len(rest)], "<u4").tobytes() + states.astype("<u4").tobytes() + coded.tobytes() + more


def _decode(data: bytes, n: int, id_type: str | None) -> np.ndarray:
    lanes = _lanes(n)
    n_words, n_rare = np.frombuffer(data, "<u4", 2).tolist()
    states = np.frombuffer(data, "<u4", lanes, 8).astype(np.uint32)
    words, at = np.frombuffer(data, "<u2", n_words, 8 + 4 * lanes), 0
    rare = np.zeros(0, np.int64)
    if n_rare:
        rest = _decode(data[8 + 4 * lanes + 2 * n_words:], n_rare * np.dtype(id_type).itemsize, None)
        rare = np.frombuffer(rest.astype(np.uint8).tobytes(), id_type).astype(np.int64)
    ids = np.zeros(n, np.int64)
    for start, end in _parts(n):
        model = _Frequencies(ids[max(0, start - RECENT):start], id_type is None)
        places, size = model.places(), model.size
        active = _steps(end - start, lanes)
        grid = np.zeros((len(active) + 2, lanes), np.int32)
        for step, count in enumerate(active):
            state = states[:count]
            context = model.contexts.take(grid[step, :count] * size + grid[step + 1, :count])
            place = state & (1 << BITS) - 1
            symbol = grid[step + 2, :count]
            symbol[:] = places.take((context << BITS) + place.view(np.int32))
            cell = model.cells.take(context * size + symbol)
            state >>= BITS
            state *= cell >> 16
            state += place - (cell & 0xFFFF)
            low = (state < LEAST).nonzero()[0]
            state[low] = state[low] << 16 | words[at:at + len(low)]
            at += len(low)
        symbols = grid[2:].T.reshape(-1)[:end - start]
        part = np.r_[0, model.listed][symbols]
        unlisted = np.flatnonzero(symbols == 0)
        part[unlisted], rare = rare[:len(unlisted)], rare[len(unlisted):]
        ids[start:end] = part
    return ids


def compress(tokens: np.ndarray) -> bytes:
    """Ids below 2**32 as bytes: their number, width and block size, the block table, then the blocks."""
    wide = bool(len(tokens)) and int(tokens.max()) > 65535
    texts = [_encode(tokens[at:at + BLOCK], ">u4" if wide else ">u2") for at in range(0, len(tokens), BLOCK)]
    table = np.array([(len(t), crc32(t)) for t in texts], "<u4").tobytes()
    return b"".join([np.array([len(tokens), wide, BLOCK], "<u8").tobytes(), table, *texts])


def expand(data: bytes) -> np.ndarray:
    """The ids that :func:`compress` was given; raises if a block is damaged."""
    n, wide, block = np.frombuffer(data, "<u8", 3).tolist()
    sizes = [min(block, n - at) for at in range(0, n, block)]
    table = np.frombuffer(data, "<u4", 2 * len(sizes), 24).reshape(-1, 2).tolist()
    found, at = [np.zeros(0, np.int64)], 24 + 8 * len(sizes)
    for size, (length, checksum) in zip(sizes, table):
        text = data[at:at + length]
        if crc32(text) != checksum:
            raise ValueError("a block of token ids is damaged")
        found.append(_decode(text, size, ">u4" if wide else ">u2"))
        at += length
    return np.concatenate(found)
