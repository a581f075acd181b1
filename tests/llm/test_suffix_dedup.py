"""Shared strings against a search over all windows."""

import os
import random
import uuid

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_relative_parse import made_up_texts
from tidemark.llm import blocks, suffix_dedup
from tidemark.llm.arrays import RollingHash
from tidemark.llm.suffix_dedup import cut_shared_strings
from tidemark.llm.suffix_sort import Suffixes


def brute(rows, size):
    first = {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        for at in range(len(raw) - size + 1):
            first.setdefault(raw[at:at + size], i)
    found = {}
    for i, text in rows:
        raw, gone = (text or "").encode(), set()
        for at in range(len(raw) - size + 1):
            if first[raw[at:at + size]] < i:
                gone.update(range(at, at + size))
        found[i] = len(raw), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(raw) if j not in gone)
    return found


def test_suffixes_are_sorted():
    data = np.random.default_rng(1).integers(97, 99, 600).astype(np.uint8)
    starts = np.r_[np.arange(580), 5, 5]
    ends = np.minimum(starts + 40, 600)
    suffixes = Suffixes(data, starts, ends)
    order = suffixes.order()
    strings = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: strings[i])


def test_suffixes_are_sorted_by_their_bytes_alone(monkeypatch):
    monkeypatch.setattr(RollingHash, "raw", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    data = np.random.default_rng(2).integers(0, 2, 900).astype(np.uint8)
    data[600:] = data[:300]
    starts = np.r_[np.arange(899), 900, 7]
    ends = np.minimum(starts + np.arange(901) % 70, 900)
    suffixes = Suffixes(data, starts, ends)
    order = suffixes.order()
    strings = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: strings[i])
    shared = [len(os.path.commonprefix([strings[a], strings[b]])) for a, b in zip(order, order[1:])]
    assert suffixes.common_with_previous(order).tolist() == [0, *shared]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 22])
def test_removed_bytes_match_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    rows = made_up_texts(random.Random(9), 70)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, block int, spans string")
    found = cut_shared_strings(docs, 50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == brute(rows, 50)


def test_common_line_among_different_neighbours_is_shared_out(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (1500,))
    copied_windows = suffix_dedup._copied_windows

    def counted(table, size):
        n_passages = sum(len(x.as_py()) for x in table.column("lengths"))
        (tmp_path / uuid.uuid4().hex).write_text(str(n_passages))
        return copied_windows(table, size)

    monkeypatch.setattr(suffix_dedup, "_copied_windows", counted)
    dice = random.Random(3)
    line = "this line of a footer stands in every text"
    rows = [(i, "".join(dice.choices("abcdefgh", k=90)) + line + "".join(dice.choices("abcdefgh", k=90))) for i in range(800)]
    rows += [(800 + i, "x" + rows[i][1][60:180]) for i in range(0, 800, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    largest = {}
    for crowd in (100, 10000):
        found = cut_shared_strings(docs, 50, crowd).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == brute(rows, 50)
        largest[crowd] = max(int(p.read_text()) for p in tmp_path.iterdir())
        for p in tmp_path.iterdir():
            p.unlink()
    assert 2 * largest[100] < largest[10000]


def test_different_passages_with_one_hash_are_told_apart(monkeypatch):
    texts = blocks.sorted_texts(pa.table({"doc_id": [1, 2], "text": ["a" * 49 + "b", "a" * 49 + "c"]}))
    monkeypatch.setattr(RollingHash, "of", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    none = pa.table({name: pa.array([], pa.binary()) for name in ("hashes", "flags", "crowded")})
    with pytest.raises(ArithmeticError):
        suffix_dedup._cut(texts, none, 50)
    asked = pa.table({"block": [0, 1], "texts": [texts.data[:50].tobytes(), texts.data[50:].tobytes()], "lengths": [b"2", b"2"],
                      "anchors": [b"\0", b"\0"], "ids": [x.tobytes() for x in texts.ids], "crowded": [b"", b""]})
    with pytest.raises(ArithmeticError):
        suffix_dedup._copied_windows(asked, 50)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert cut_shared_strings(spark.createDataFrame([], schema)).count() == 0
    text = "é" * 40
    found = cut_shared_strings(spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)], schema)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("7", 80), ("7", 80), ("None", 0), ("None", 0)]
