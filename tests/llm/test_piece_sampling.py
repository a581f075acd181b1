"""Sampled pieces: exact round trips, reproducible draws and right frequencies."""

from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa

from tidemark.llm.piece_sampling import Pieces, decode, default_model, encode, sample

TEXTS = [None, "", " ", "a", "  two  spaces ", "literal ▁ mark", "tab\t\n line", "Ünïcödé 漢字 𝄞 \U0001f600", "x" * 5000, "the end " * 4000, "\x00\x7f"]


def test_round_trip_and_repeatable(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS * 2)] + [(None, "a b", "x", 1)],
                                 "doc_id long, text string, lang string, pieces int")
    encoded = encode(docs)
    found = {r.doc_id: r for r in decode(encoded).collect()}
    assert all(found[i].text == (t or "") for i, t in enumerate(TEXTS * 2)) and found[None].text == "a b"
    again = {r.doc_id: r.pieces for r in encode(docs.repartition(3)).collect()}
    assert again == {i: r.pieces for i, r in found.items()}
    assert {r.doc_id: r.text for r in encode(docs, decoded=True).collect()} == {i: r.text for i, r in found.items()}
    assert encode(docs.limit(0)).count() == 0


def test_draws_follow_the_probabilities():
    pieces = Pieces(default_model())
    scores = {pieces.bytes[i]: s for _, _, ids, values in pieces.tables for i, s in zip(ids, values)}
    ways = {(): 1.0}
    expected = Counter()
    while ways:
        for way, p in list(ways.items()):
            del ways[way]
            left = b" then"[len(b"".join(way)):]
            if not left:
                expected[way] = p
            for n in range(1, len(left) + 1):
                if left[:n] in scores:
                    ways[(*way, left[:n])] = p * exp(scores[left[:n]])
    n = 40000
    ids, firsts = sample(pieces, pa.array([" then"] * n), np.arange(n))
    found = Counter(tuple(pieces.bytes[i] for i in ids[a:b]) for a, b in zip(firsts, firsts[1:]))
    total = sum(expected.values())
    assert set(found) <= set(expected)
    assert all(abs(found[way] / n - p / total) < 0.01 for way, p in expected.items())
