"""Cut repeated passages of words, found by a relative Lempel-Ziv parse of every document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import RollingHash, word_hashes, word_spans
from tidemark.llm.blocks import (Texts, anchored_runs, dealt, id_column, in_blocks, is_repeated, packed, repeated_anchors,
                                 sorted_texts, unpacked)
from tidemark.session import read_table

GRAM = 8


class _Words:
    """Words of one block, and the hash of every window of ``size`` words."""

    def __init__(self, texts: Texts, size: int):
        self.starts, self.ends, self.firsts = word_spans(texts.data, texts.offsets)
        self.hash = RollingHash(word_hashes(texts.data, self.starts, self.ends))
        self.runs = anchored_runs(self.hash, self.firsts, min(GRAM, size), size)
        self.ids, self.size = texts.ids, size

    def places(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document id and first word, within the document, of each window."""
        doc = np.searchsorted(self.firsts, windows, "right") - 1
        return self.ids[doc], windows - self.firsts[doc]

    def windows(self, runs: np.ndarray | slice = slice(None)) -> np.ndarray:
        starts, sizes = self.runs.starts[runs], (self.runs.ends - self.runs.starts)[runs]
        return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _first_places(table: pa.Table) -> pa.Table:
    """For each block, the windows that begin earlier in another block, and where first."""
    hashes, begins = unpacked(table.column("hashes"), np.uint64)
    ids, starts = unpacked(table.column("ids"), np.int64)[0], unpacked(table.column("starts"), np.int32)[0]
    order = np.lexsort((starts, ids, hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    moved = (ids[first] != ids) | (starts[first] != starts)
    ends = np.r_[0, np.cumsum(moved)][begins]
    first = first[moved]
    return pa.table({"block": table.column("block"), "hashes": packed(hashes[moved], ends), "ids": packed(ids[first], ends),
                     "starts": packed(starts[first], ends)})


def factors(places: np.ndarray, ids: np.ndarray, starts: np.ndarray, own: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Greedy factors of a parse relative to the first place of each window.

    A factor grows while the next window's first place directly follows in
    the same reference document; it covers ``size`` - 1 words more than it
    has windows.  Where it ends, the next window is looked up anew, so a
    match that crosses two factors is found as well.  Returns each factor's
    first window, words, and reference id and start.
    """
    joined = (np.diff(places) == 1) & (np.diff(own) == 0) & (np.diff(starts) == 1) & (ids[1:] == ids[:-1])
    begins = np.flatnonzero(np.r_[True, ~joined][:len(places)])
    lengths = np.diff(np.r_[begins, len(places)]) + size - 1
    return places[begins], lengths, ids[begins], starts[begins]


def _parsed(texts: Texts, answers: pa.Table, size: int) -> pa.Table:
    words = _Words(texts, size)
    windows = words.windows()
    hashes, first, which = np.unique(words.hash.windows(size)[windows], return_index=True, return_inverse=True)
    ids, starts = words.places(windows[first])
    known = unpacked(answers.column("hashes"), np.uint64)[0]
    at = np.searchsorted(hashes, known)
    ids[at] = unpacked(answers.column("ids"), np.int64)[0]
    starts[at] = unpacked(answers.column("starts"), np.int32)[0]
    own_ids, own_starts = words.places(windows)
    copied = (ids[which] != own_ids) | (starts[which] != own_starts)
    windows, which = windows[copied], which[copied]
    own = np.searchsorted(words.firsts, windows, "right") - 1
    begins, lengths, from_ids, from_starts = factors(windows, ids[which], starts[which], own, size)
    depth = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + lengths, -1)
    kept = np.cumsum(depth)[:-1] == 0
    n_kept = np.diff(np.r_[0, np.cumsum(kept)][words.firsts])
    bounds = np.searchsorted(begins, words.firsts)
    found = pa.StructArray.from_arrays(
        [pa.array(begins - words.firsts[np.searchsorted(words.firsts, begins, "right") - 1]), pa.array(lengths),
         id_column(from_ids), pa.array(from_starts.astype(np.int64))], ["start", "n_words", "source_id", "source_start"])
    cleaned = []
    for doc, text in enumerate(texts.column):
        parts = (text.as_py() or "").encode().split()
        a, b = words.firsts[doc:doc + 2]
        cleaned.append(b" ".join(parts if n_kept[doc] == b - a else [parts[i] for i in np.flatnonzero(kept[a:b])]).decode())
    n_words = np.diff(words.firsts)
    return pa.table({"doc_id": id_column(texts.ids), "n_words": pa.array(n_words), "n_removed": pa.array(n_words - n_kept),
                     "text": pa.array(cleaned, pa.string()), "factors": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)})


def cut_repeated_passages(documents: DataFrame, size: int = 20) -> DataFrame:
    """Remove every word inside ``size`` consecutive words that also begin earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Words are runs of anything but ASCII white space.  All documents
    are the reference: index blocks hold the first place of every window
    that repeats, and each document is parsed greedily into factors copied
    from there.  Returns one row per document: doc_id, n_words, n_removed,
    text (the kept words, joined by single spaces) and factors (start,
    n_words, source_id, source_start).  Rows with equal ids count as one
    document that begins anew; null ids count as one smallest id, null texts
    as empty; an empty table gives no rows; other columns are ignored.
    """
    documents, n_blocks = in_blocks(documents)
    answers = repeated_anchors(documents, n_blocks, lambda texts: _Words(texts, size).runs)

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(sorted_texts(table), size)
        windows = words.windows(is_repeated(words.runs, answers, n_blocks))
        hashes, first = np.unique(words.hash.windows(size)[windows], return_index=True)
        in_text = np.argsort(first)
        hashes, (ids, starts) = hashes[in_text], words.places(windows[first[in_text]])
        order, index, begins = dealt(hashes, n_blocks)
        block = np.full(len(index), table.column("block")[0].as_py(), np.int32)
        return pa.table({"index": pa.array(index), "block": pa.array(block), "hashes": packed(hashes[order], begins),
                         "ids": packed(ids[order], begins), "starts": packed(starts[order].astype(np.int32), begins)})

    blocks = documents.groupBy("block")
    asked = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        ask, "index int, block int, hashes binary, ids binary, starts binary")
    places = asked.groupBy("index").applyInArrow(_first_places, "block int, hashes binary, ids binary, starts binary")
    return blocks.cogroup(places.groupBy("block")).applyInArrow(
        lambda table, answers: _parsed(sorted_texts(table), answers, size),
        "doc_id long, n_words long, n_removed long, text string, "
        "factors array<struct<start: long, n_words: long, source_id: long, source_start: long>>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    found = cut_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")
