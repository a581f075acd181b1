"""Benchmark passages against a word-by-word search."""

import random
import re

import numpy as np
import pytest

from tidemark.llm.decontaminate import benchmark_hits, cut_passages
from tidemark.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, size=10):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(size, len(item))
        for at in range(len(item) - n + 1 if item else 0):
            for i in range(len(doc) - n + 1):
                if doc[i:i + n] == item[at:at + n]:
                    hit.update(range(i, i + n))
                    names.add(str(name))
    return len(doc), len(hit), sorted(names)


def test_index_finds_every_occurrence():
    dice = np.random.default_rng(3)
    text = np.r_[dice.integers(0, 4, 400), np.ones(40, int), 0]
    phrases = np.array([[-1, 1, 2], [1, 1, 1], [3, 2, 1], [-1, -1, 3]])
    index = FMIndex(text, 5)
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        phrase = phrase[phrase >= 0]
        expected = [i for i in range(len(text)) if list(text[i:i + len(phrase)]) == list(phrase)]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("part_windows", [7, 500_000])
def test_hits_match_brute_force(spark, part_windows):
    dice = random.Random(2)
    draw = lambda n: " ".join(dice.choices("a B c d Émile 7 x-y q. z".split(), k=n))
    items = [(1, draw(25)), (2, draw(12)), (10, "only three words"), (3, None), (4, ""), (5, draw(30)), (5, draw(11)), (6, "!!")]
    texts = [None, "", "...", "Only, THREE words", draw(3000)]
    for _ in range(60):
        passage = dice.choice(items)[1] or ""
        cut = passage.split()[dice.randrange(3):]
        texts.append(f"{draw(dice.randrange(15))} {' '.join(cut)} {draw(dice.randrange(15))}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, bench, part_windows=part_windows).collect()}
    assert found == {i: brute(t, items) for i, t in enumerate(texts)}
    clean = {r.doc_id: r.text for r in cut_passages(docs, bench, part_windows=part_windows).collect()}
    assert all(clean[i] == texts[i] for i, (_, hit, _) in found.items() if not hit)
    assert all(len(words(clean[i])) == n - hit for i, (n, hit, _) in found.items())
    assert benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), bench).count() == 0


def test_repeated_and_null_ids_keep_their_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "clean"), (None, passage), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(None, passage)], "item_id long, text string")
    for part_windows in (2, 500_000):
        found = benchmark_hits(docs, bench, part_windows=part_windows).select("doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, 12, 12, [""])] * 2 + [(1, 1, 0, []), (None, 12, 12, [""]), (None, 0, 0, [])]))
