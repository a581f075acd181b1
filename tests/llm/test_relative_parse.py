"""Repeated passages against a search over all windows."""

import random

import pytest

from tidemark.llm import blocks
from tidemark.llm.relative_parse import cut_repeated_passages


def brute(rows, size):
    seen, removed = {}, {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        removed[i] = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                removed[i].update(range(at, at + size))
            seen[window] = True
    return {i: (len((t or "").encode().split()), len(removed[i]),
                b" ".join(w for j, w in enumerate((t or "").encode().split()) if j not in removed[i]).decode()) for i, t in rows}


def made_up_texts(dice, n):
    draw = lambda k: " ".join(dice.choices("a b c d e f g".split(), k=k))
    passages = [draw(40) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "x " * 60), (4, "é x " * 3000)]
    for i in range(5, n):
        parts = [dice.choice([draw(dice.randrange(30)), dice.choice(passages), dice.choice(passages)[dice.randrange(40):]]) for _ in range(4)]
        rows.append((i, dice.choice(["\n", " ", "  "]).join(parts)))
    return rows + [(n, rows[-1][1]), (n + 1, rows[-1][1])]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 22])
def test_removed_words_match_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    rows = made_up_texts(random.Random(4), 60)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, block int, factors string")
    found = cut_repeated_passages(docs, 20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute(rows, 20)
    texts = {i: (t or "").encode().split() for i, t in rows}
    for r in found:
        for f in r.factors:
            assert texts[r.doc_id][f.start:f.start + f.n_words] == texts[f.source_id][f.source_start:f.source_start + f.n_words]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert cut_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(30)))
    found = cut_repeated_passages(spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)], schema)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("7", 30), ("7", 30), ("None", 0), ("None", 0)]
