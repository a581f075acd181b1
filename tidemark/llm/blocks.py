"""Find where whole corpora repeat themselves, block by block.

Documents are dealt into blocks of a few megabytes.  A block never sends
its texts to another one: it asks *index blocks*, each of which holds one
share of all hashes, and they answer.  Questions and answers are packed
arrays, so a repeated passage costs one entry per block, however many
copies the block holds.

To find what repeats at all, every window of a text has an *anchor*: the
short gram inside it with the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share one, so it is enough to ask
about the anchors first.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import CHUNK, RollingHash, flat_texts

BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).min


def in_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``documents`` as (doc_id, text, block), and the number of blocks."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("block", block), n_blocks


class Texts(NamedTuple):
    """The texts of one block by ascending id; a null id counts as the smallest."""
    ids: np.ndarray
    column: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def sorted_texts(table: pa.Table) -> Texts:
    ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    column = table.column("text").cast(pa.large_string()).take(pa.array(order)).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return Texts(ids[order], column, *flat_texts(column))


def id_column(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor: first and end window, anchor position and its hash."""
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def anchored_runs(values: RollingHash, offsets: np.ndarray, gram: int, window: int) -> Runs:
    """All windows inside one text each (``offsets``), grouped by anchor."""
    span = window - gram + 1
    n_windows = len(values.sums) - window
    whole = np.diff(offsets) >= window
    firsts, stops = offsets[:-1][whole], offsets[1:][whole] - window + 1
    if not len(firsts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.view(np.uint64))
    turns, anchors, last = [], [], -1
    for at in range(0, n_windows, CHUNK):
        n = min(CHUNK, n_windows - at)
        grams = values.windows(gram, at, at + n + span - 1)
        # The upper half orders by hash, the lower half breaks ties by position.
        keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(at, at + len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        keys = np.minimum(keys[:n], keys[span - width:][:n])
        turn = np.flatnonzero(np.r_[int(keys[0] & np.uint64(0xFFFFFFFF)) != last, keys[1:] != keys[:-1]])
        turns.append(turn + at)
        anchors.append((keys[turn] & np.uint64(0xFFFFFFFF)).astype(np.int64))
        last = int(keys[-1] & np.uint64(0xFFFFFFFF))
    turns, anchors = np.concatenate(turns), np.concatenate(anchors)
    text = np.searchsorted(firsts, turns, "right") - 1
    starts = np.sort(np.r_[firsts, turns[(text >= 0) & (turns > firsts[text]) & (turns < stops[text])]], kind="stable")
    after = np.searchsorted(turns, starts, "right")
    ends = np.minimum(np.r_[turns, n_windows][after], stops[np.searchsorted(firsts, starts, "right") - 1])
    anchors = anchors[after - 1]
    return Runs(starts, ends, anchors, values.of(anchors, anchors + gram))


def dealt(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``hashes`` by index block, the index blocks present, and where each begins."""
    index = (hashes >> np.uint64(16)) % np.uint64(n_blocks)
    order = np.argsort(index, kind="stable")
    present, begins = np.unique(index[order], return_index=True)
    return order, present.astype(np.int32), np.r_[begins, len(hashes)]


def packed(array: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Each part of ``array`` as the bytes of one row."""
    return pa.array([array[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All rows' values one after another, and where each row begins."""
    rows = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate([np.zeros(0, kind), *rows]), np.cumsum([0, *map(len, rows)])


def _repeated(table: pa.Table, crowd: int | None) -> pa.Table:
    """Which of the hashes that blocks sent also came from another block, and which have over ``crowd`` runs."""
    hashes, begins = unpacked(table.column("hashes"), np.uint64)
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    bits = [np.packbits(again[a:b]).tobytes() for a, b in zip(begins, begins[1:])]
    answers = {"block": table.column("block"), "index": table.column("index"), "bits": pa.array(bits, pa.binary())}
    if crowd is not None:
        told = np.bincount(which, unpacked(table.column("counts"), np.uint32)[0])[which] > crowd
        answers["crowded"] = packed(hashes[told], np.r_[0, np.cumsum(told)][begins])
    return pa.table(answers)


def repeated_anchors(documents: DataFrame, n_blocks: int, runs_of: Callable[[Texts], Runs], crowd: int | None = None) -> DataFrame:
    """Answers (block, index, bits) that :func:`is_repeated` reads: which anchors of a block occur elsewhere.

    With ``crowd``, a further column (crowded) holds the hashes of those
    anchors that have more runs than that in all blocks together.
    """

    def ask(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(runs_of(sorted_texts(table)).hashes, return_counts=True)
        order, index, begins = dealt(hashes, n_blocks)
        asked = {"index": pa.array(index), "block": pa.array(np.full(len(index), table.column("block")[0].as_py(), np.int32)),
                 "hashes": packed(hashes[order], begins)}
        if crowd is not None:
            asked["counts"] = packed(counts[order].astype(np.uint32), begins)
        return pa.table(asked)

    counts, crowded = ("", "") if crowd is None else (", counts binary", ", crowded binary")
    asked = documents.groupBy("block").applyInArrow(ask, "index int, block int, hashes binary" + counts)
    return asked.groupBy("index").applyInArrow(lambda table: _repeated(table, crowd), "block int, index int, bits binary" + crowded)


def is_repeated(runs: Runs, answers: pa.Table, n_blocks: int) -> np.ndarray:
    """For each run, whether its anchor occurs more than once in all documents."""
    hashes, which, counts = np.unique(runs.hashes, return_inverse=True, return_counts=True)
    again = counts > 1
    order, index, begins = dealt(hashes, n_blocks)
    bits = dict(zip(answers.column("index").to_pylist(), answers.column("bits").to_pylist()))
    for i, a, b in zip(index.tolist(), begins, begins[1:]):
        again[order[a:b]] |= np.unpackbits(np.frombuffer(bits[i], np.uint8), count=b - a).astype(bool)
    return again[which]
