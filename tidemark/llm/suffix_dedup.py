"""Cut byte strings that other documents hold as well, found by sorting suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import BYTE_VALUES, RollingHash
from tidemark.llm.blocks import (Runs, Texts, anchored_runs, dealt, id_column, in_blocks, is_repeated, packed,
                                 repeated_anchors, sorted_texts, unpacked)
from tidemark.llm.suffix_sort import Suffixes, check_equal
from tidemark.session import read_table

GRAM = 20
#: A run's windows are flagged in one 64-bit value.
MOST_WINDOWS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: An anchor with more distinct passages than this (over half a megabyte) is asked about window by window.
CROWD = 1 << 13


def _runs(texts: Texts, size: int) -> tuple[RollingHash, Runs]:
    values = RollingHash(texts.data, BYTE_VALUES)
    return values, anchored_runs(values, texts.offsets, _gram(size), size)


def _distinct_runs(texts: Texts, size: int) -> Runs:
    values, runs = _runs(texts, size)
    _, first = np.unique(values.of(runs.starts, runs.ends + size - 1), return_index=True)
    return Runs(*(x[first] for x in runs))


def _spread(values: RollingHash, runs: Runs, crowded: np.ndarray, size: int) -> Runs:
    """``runs``, but each window around a crowded anchor is a run of its own, dealt out by its own hash.

    A line that many documents hold among different neighbours has one
    anchor and ever more passages.  Equal windows have equal anchors, so
    all blocks take them apart alike and they still meet.
    """
    if not len(crowded):
        return runs
    apart = np.isin(runs.hashes, crowded)
    sizes = (runs.ends - runs.starts)[apart]
    starts = np.arange(sizes.sum()) + np.repeat(runs.starts[apart] - (np.cumsum(sizes) - sizes), sizes)
    windows = Runs(starts, starts + 1, np.repeat(runs.anchors[apart], sizes), values.of(starts, starts + size))
    return Runs(*(np.r_[run[~apart], window] for run, window in zip(runs, windows)))


def _gram(size: int) -> int:
    return max(min(GRAM, size), size - MOST_WINDOWS + 1)


def _check_copies(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> None:
    """Raise if a passage differs from the ``first`` one with its hash."""
    copies = np.flatnonzero(first != np.arange(len(first)))
    sizes, first = (ends - starts)[copies], first[copies]
    if (sizes != (ends - starts)[first]).any():
        raise ArithmeticError("two different texts have the same hash")
    check_equal(data, starts[copies], starts[first], sizes)


def _owned_windows(data: np.ndarray, values: RollingHash, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray,
                   ids: np.ndarray, size: int) -> np.ndarray:
    """For distinct passages, flags of the windows that a passage with a smaller id holds too.

    Equal windows hold the same anchor at the same place.  So the suffixes
    from the anchors on are sorted; those that share the part of a window
    right of its anchor are neighbours, and among them the part left of it
    tells the windows apart.
    """
    suffixes = Suffixes(data, anchors, ends)
    order = suffixes.order()
    shared = suffixes.common_with_previous(order)
    starts, ends, anchors, ids = starts[order], ends[order], anchors[order], ids[order]
    flags = np.zeros(len(order), np.uint64)
    for left in range(size - _gram(size) + 1):
        new = shared < size - left
        rank = np.cumsum(new)
        alone = new & np.r_[new[1:], True]
        whole = np.flatnonzero(~alone & (anchors - left >= starts) & (anchors - left + size <= ends))
        if len(whole) < 2:
            continue
        at = anchors[whole] - left
        before = values.raw(at, anchors[whole])
        by = np.lexsort((ids[whole], before, rank[whole]))
        new = np.r_[True, (rank[whole][by][1:] != rank[whole][by][:-1]) | (before[by][1:] != before[by][:-1])]
        first = by[np.flatnonzero(new)][np.cumsum(new) - 1]
        copied = ids[whole][first] < ids[whole][by]
        by, first = by[copied], first[copied]
        each = np.arange(left)
        if (data[at[by][:, None] + each] != data[at[first][:, None] + each]).any():
            raise ArithmeticError("two different texts have the same hash")
        flags[whole[by]] |= np.uint64(1) << (at[by] - starts[whole[by]]).astype(np.uint64)
    found = np.empty_like(flags)
    found[order] = flags
    return found


def _copied_windows(table: pa.Table, size: int) -> pa.Table:
    """Answer each block's passages: hash of the passage, and flags of its windows that a smaller id holds too."""
    data, _ = unpacked(table.column("texts"), np.uint8)
    lengths, begins = unpacked(table.column("lengths"), np.uint8)
    anchors, ids = unpacked(table.column("anchors"), np.uint8)[0], unpacked(table.column("ids"), np.int64)[0]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    anchors = starts + anchors
    values = RollingHash(data, BYTE_VALUES)
    hashes = values.of(starts, ends)
    by = np.lexsort((ids, hashes))
    new = np.r_[True, hashes[by][1:] != hashes[by][:-1]][:len(by)]
    which = np.empty(len(by), np.int64)
    which[by] = np.cumsum(new) - 1
    first = by[np.flatnonzero(new)]
    _check_copies(data, starts, ends, first[which])
    grams = values.raw(anchors[first], anchors[first] + _gram(size))
    _, gram, counts = np.unique(grams, return_inverse=True, return_counts=True)
    several = np.flatnonzero(counts[gram] > 1)
    flags = np.zeros(len(first), np.uint64)
    if len(several):
        some = first[several]
        flags[several] = _owned_windows(data, values, starts[some], ends[some], anchors[some], ids[some], size)
    flags = np.where(ids > ids[first][which], ALL, flags[which])
    told = flags > 0
    ends = np.r_[0, np.cumsum(told)][begins]
    return pa.table({"block": table.column("block"), "hashes": packed(hashes[told], ends), "flags": packed(flags[told], ends),
                     "crowded": table.column("crowded")})


def _cut(texts: Texts, answers: pa.Table, size: int) -> pa.Table:
    values, runs = _runs(texts, size)
    runs = _spread(values, runs, unpacked(answers.column("crowded"), np.uint64)[0], size)
    hashes, first, which = np.unique(values.of(runs.starts, runs.ends + size - 1), return_index=True, return_inverse=True)
    _check_copies(texts.data, runs.starts, runs.ends + size - 1, first[which])
    owner = texts.ids[np.searchsorted(texts.offsets, runs.starts, "right") - 1]
    flags = np.zeros(len(hashes), np.uint64)
    flags[np.searchsorted(hashes, unpacked(answers.column("hashes"), np.uint64)[0])] = unpacked(answers.column("flags"), np.uint64)[0]
    flags = np.where(owner > owner[first][which], ALL, flags[which])
    some = np.flatnonzero(flags)
    sizes = (runs.ends - runs.starts)[some]
    each = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    copied = (np.repeat(flags[some], sizes) >> each.astype(np.uint64) & np.uint64(1)).astype(bool)
    windows = (np.repeat(runs.starts[some], sizes) + each)[copied]
    windows.sort()
    text = np.searchsorted(texts.offsets, windows, "right") - 1
    new = np.r_[True, (windows[1:] > windows[:-1] + size) | (text[1:] != text[:-1])][:len(windows)]
    begins, stops, text = windows[new], windows[np.r_[new[1:], True][:len(windows)]] + size, text[new]
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[begins] += 1
    edges[stops] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    n_bytes = np.diff(texts.offsets)
    n_removed = np.diff(np.r_[0, np.cumsum(stops - begins)][np.searchsorted(text, np.arange(len(n_bytes) + 1))])
    spans = pa.StructArray.from_arrays([pa.array(begins - texts.offsets[text]), pa.array(stops - texts.offsets[text])], ["start", "end"])
    ends = np.r_[0, np.cumsum(n_bytes - n_removed)]
    return pa.table({"doc_id": id_column(texts.ids), "n_bytes": pa.array(n_bytes), "n_removed": pa.array(n_removed),
                     "kept": pa.Array.from_buffers(pa.large_binary(), len(n_bytes), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[kept])]).cast(pa.binary()),
                     "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(n_bytes) + 1)), pa.int32()), spans)})


def cut_shared_strings(documents: DataFrame, size: int = 50, crowd: int = CROWD) -> DataFrame:
    """Remove every byte inside ``size`` bytes that a document with a smaller id holds too.

    Texts count as UTF-8 bytes, and a cut may fall inside a character.
    Passages around repeated anchors meet in index blocks, which sort their
    suffixes; the windows around an anchor with over ``crowd`` distinct
    passages are dealt out among all index blocks.  Returns one row per
    document: doc_id, n_bytes, n_removed, kept (the remaining bytes) and
    spans (start and end of each removed run).  Rows with equal ids never
    remove each other's bytes; null ids count as one smallest id, null texts
    as empty; an empty table gives no rows; other columns are ignored.
    """
    if not 2 <= size <= 190:
        raise ValueError("size must lie between 2 and 190")
    documents, n_blocks = in_blocks(documents)
    answers = repeated_anchors(documents, n_blocks, lambda texts: _distinct_runs(texts, size), crowd)

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = sorted_texts(table)
        values, runs = _runs(texts, size)
        repeated = is_repeated(runs, answers, n_blocks)
        crowded = unpacked(answers.column("crowded"), np.uint64)[0]
        runs = _spread(values, Runs(*(x[repeated] for x in runs)), crowded, size)
        _, first = np.unique(values.of(runs.starts, runs.ends + size - 1), return_index=True)
        order, index, begins = dealt(runs.hashes[first], n_blocks)
        starts, ends, anchors, _ = (x[first[order]] for x in runs)
        lengths = ends - starts + size - 1
        stops = np.r_[0, np.cumsum(lengths)]
        passages = texts.data[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], lengths)]
        owner = texts.ids[np.searchsorted(texts.offsets, starts, "right") - 1]
        return pa.table({"index": pa.array(index), "block": pa.array(np.full(len(index), table.column("block")[0].as_py(), np.int32)),
                         "texts": packed(passages, stops[begins]), "lengths": packed(lengths.astype(np.uint8), begins),
                         "anchors": packed((anchors - starts).astype(np.uint8), begins), "ids": packed(owner, begins),
                         "crowded": pa.array([b"" if i else crowded.tobytes() for i in range(len(index))], pa.binary())})

    blocks = documents.groupBy("block")
    asked = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        ask, "index int, block int, texts binary, lengths binary, anchors binary, ids binary, crowded binary")
    copied = asked.groupBy("index").applyInArrow(lambda table: _copied_windows(table, size), "block int, hashes binary, flags binary, crowded binary")
    return blocks.cogroup(copied.groupBy("block")).applyInArrow(
        lambda table, answers: _cut(sorted_texts(table), answers, size),
        "doc_id long, n_bytes long, n_removed long, kept binary, spans array<struct<start: long, end: long>>")


def shared_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    found = cut_shared_strings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "spans")
