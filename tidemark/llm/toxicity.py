"""Score texts for toxicity with a weighted lexicon that labelled documents teach."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import written
from tidemark.session import read_table

#: Letters of other alphabets that look like Latin ones, in the order of LATIN.
LOOKALIKES = "аеіјорсухѕԁһԛԝοαινκ"
LATIN = "aeijopcyxsdhqwoaivk"
#: Digits and signs written for letters, in the order of SPELLED.
SIGNS = "0134578@$"
SPELLED = "oieastbas"
INVISIBLE = "­​‌‍⁠﻿"
FULL_WIDTH = {0xFF21 + i: "abcdefghijklmnopqrstuvwxyz"[i % 32] for i in range(58) if i % 32 < 26}
FOLD = str.maketrans(LOOKALIKES + SIGNS, LATIN + SPELLED, INVISIBLE) | FULL_WIDTH
GAPS = re.compile(r"[^\w]+|_+")
STEM_LENGTHS = range(3, 11)


def folded(text: str | None) -> str:
    """Lower-case words with look-alike letters and digits folded, each after one space."""
    return " " + GAPS.sub(" ", (text or "").lower().translate(FOLD)).strip() + " "


def stems(text: str) -> set[str]:
    """Beginnings of the words of a folded text; a whole word ends in a space."""
    return {" " + (word + " ")[:n] for word in set(text.split()) for n in STEM_LENGTHS if n <= len(word) + 1}


class Lexicon(NamedTuple):
    """Weights of word stems, phrases that excuse a stem, and the curve from density to score."""
    weights: dict[str, float]
    exceptions: list[str]
    slope: float
    offset: float

    def automaton(self) -> Automaton:
        found = Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.add_word("\x00", (1, 0.0))  # an automaton must not be empty
        found.make_automaton()
        return found


def density(automaton: Automaton, text: str) -> float:
    """Summed weight of the toxic words in a folded text, by the logarithm of its length.

    Each word counts with its longest stem; a word inside an exception
    phrase does not count.
    """
    words: dict[int, float] = {}
    excused: set[int] = set()
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if weight:
            words[start] = weight  # longer stems of the word come later
        else:
            excused.update(i for i in range(start, end) if text[i] == " ")
    return sum(w for start, w in words.items() if start not in excused) / log(10 + text.count(" "))


def _counted(rows: DataFrame, only: set[str] | None = None, phrases_of: Automaton | None = None) -> DataFrame:
    """In how many toxic and other texts each stem (or each phrase around a known stem) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                text = folded(text)
                if phrases_of:
                    starts = {end - length + 1 for end, (length, _) in phrases_of.iter(text)}
                    second = {s: text.find(" ", s + 1) for s in starts}
                    ends = {s: text.find(" ", at + 1) for s, at in second.items() if at >= 0}
                    found = {text[s:end + 1] for s, end in ends.items() if end >= 0}
                else:
                    found = stems(text)
                counts[toxic].update(found if only is None else found & only)
        terms = sorted(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                                         ["term", "other", "toxic"])

    return rows.mapInArrow(run, "term string, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def learn_lexicon(labelled: DataFrame, max_rows: int = 20000, min_texts: int = 5, min_weight: float = 2.0) -> Lexicon:
    """Learn a lexicon from (doc_id, text, toxic).

    About ``max_rows`` labelled rows, chosen by a hash of their id, are
    read.  A stem's weight is the logarithm of how much more often toxic
    texts hold it; the lexicon keeps every stem of weight ``min_weight`` or
    more that ``min_texts`` toxic texts hold.  Phrases that begin with such a
    stem but only occur in other texts become exceptions.  A logistic curve
    fitted to the same rows turns densities into scores.
    """
    labelled = labelled.where("toxic IS NOT NULL")
    step = max(1, round(labelled.count() / max_rows * 1000))
    rows = written(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) < 1000).select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity")
    n = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon({}, [], 0.0, 10.0 if n.get(1) else -10.0)
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("other") + 0.5) / (n[0] + 1))
    likely = _counted(rows.where("toxic = 1")).where(F.col("toxic") >= min_texts)
    likely = {r.term for r in likely.select("term").collect()}
    terms = _counted(rows, only=likely).withColumn("weight", odds).where(F.col("weight") >= min_weight)
    weights = {r.term: r.weight for r in terms.collect()}
    automaton = Lexicon(weights, [], 0, 0).automaton()
    phrases = _counted(rows, phrases_of=automaton).where((F.col("toxic") == 0) & (F.col("other") >= min_texts))
    exceptions = [r.term for r in phrases.collect()]
    points = scored(rows.withColumn("doc_id", F.col("toxic").cast("long")), Lexicon(weights, exceptions, 0, 0), raw=True).toArrow()
    return Lexicon(weights, exceptions, *_fitted(points.column("score").to_numpy(), points.column("doc_id").to_numpy()))


def _fitted(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty on the slope."""
    design, at = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.1, 1e-6])
        at += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - np.array([0.1, 1e-6]) * at), -2, 2)
    return float(at[0]), float(at[1])


def scored(documents: DataFrame, lexicon: Lexicon, raw: bool = False) -> DataFrame:
    """(doc_id, score) of every document; ``raw`` gives densities instead of scores from 0 to 1.

    Null and empty texts have density 0; repeated rows and null ids are
    scored like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)  # its size is bounded by the rows it was learned from

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, (_, _, slope, offset) = shared.value.automaton(), shared.value
        for batch in batches:
            found = np.array([density(automaton, folded(x.as_py())) for x in batch.column("text")], float)
            found = found if raw else 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids never takes part in learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = learn_lexicon(documents.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id"))
    return scored(documents, lexicon).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
