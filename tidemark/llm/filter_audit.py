"""Show how text filters interact: what each one removes, in every order they can run.

The figures that the filters judge come from one pass of a finite-state
transducer over the UTF-8 bytes of each text: a table gives, for every state
and byte, what to count and where words begin and end.  Word spans go into a
hash table that compares the words' bytes, so distinct words are counted
exactly.  Spark then adds up the documents by the set of filters they fail;
all orders of the filters are worked out from those few sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import WHITE_SPACE, byte_set, mixed, slices
from tidemark.session import read_table

# A document fails a filter where its condition holds.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
COPIES = "E"
STATISTICS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")

BETWEEN, INSIDE = 0, 1  # the transducer's states
WORD_STARTS, WORD_ENDS, CAPITAL, CONTINUATION, SYMBOL = 1, 2, 4, 8, 16  # what it reports
TEXT_END = 0xFF  # a byte that UTF-8 never uses


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the report for each state and byte."""
    after = np.where(byte_set([*WHITE_SPACE, TEXT_END]), BETWEEN, INSIDE).astype(np.uint8)
    report = np.zeros((2, 256), np.uint8)
    report[BETWEEN, after == INSIDE] |= WORD_STARTS
    report[INSIDE, after == BETWEEN] |= WORD_ENDS
    report[:, ord("A"):ord("Z") + 1] |= CAPITAL
    report[:, 0x80:0xC0] |= CONTINUATION
    report[:, list(b"#$%&*|")] |= SYMBOL
    return after, report


AFTER, REPORT = _transducer()


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Words:
    """Words of several texts as runs of 8-byte pieces, the last one filled with zeros."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        self.lengths, self.texts = ends - starts, texts
        self.sizes = (self.lengths + 7) // 8
        self.begins = np.cumsum(self.sizes) - self.sizes
        steps = _steps(self.sizes)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        at_any_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        unused = 8 - np.minimum(np.repeat(self.lengths, self.sizes) - 8 * steps, 8)
        self.pieces = at_any_byte[np.repeat(starts, self.sizes) + 8 * steps] & (np.uint64(2**64 - 1) >> (8 * unused).astype(np.uint64))
        sums = np.add.reduceat(mixed(self.pieces + mixed(steps + 1)), self.begins) if len(starts) else self.pieces
        self.hashes = mixed(sums + mixed(texts))

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` stand in the same text and have the same bytes."""
        same = (self.texts[a] == self.texts[b]) & (self.lengths[a] == self.lengths[b]) & (self.pieces[self.begins[a]] == self.pieces[self.begins[b]])
        longer = np.flatnonzero(same & (self.sizes[a] > 1) & (a != b))
        if len(longer):
            sizes = self.sizes[a[longer]]
            steps = _steps(sizes)
            alike = self.pieces[np.repeat(self.begins[a[longer]], sizes) + steps] == self.pieces[np.repeat(self.begins[b[longer]], sizes) + steps]
            same[longer] = np.logical_and.reduceat(alike, np.cumsum(sizes) - sizes)
        return same

    def first_ones(self) -> np.ndarray:
        """One word of each set of equal words, by inserting all into an open-addressing hash table."""
        size = 1 << (2 * len(self.hashes) + 1).bit_length()
        table = np.full(size, -1)
        slots = (self.hashes & np.uint64(size - 1)).astype(np.int64)
        held, waiting = [], np.arange(len(self.hashes))
        while len(waiting):
            free = waiting[table[slots[waiting]] < 0]
            table[slots[free]] = free
            holders = table[slots[waiting]]
            held.append(waiting[holders == waiting])
            waiting = waiting[~self.equal(waiting, holders)]
            slots[waiting] = (slots[waiting] + 1) & (size - 1)
        return np.concatenate(held) if held else waiting


def count_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures named in ``STATISTICS`` for every text; null counts as empty."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), pa.scalar(b"", pa.large_binary()),
                                         pa.scalar(bytes([TEXT_END]), pa.large_binary()))
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(closed) + 1, closed.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(closed) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    # Every byte leads to one state whatever came before, so all states are known at once.
    states = np.concatenate([np.full(1, BETWEEN, np.uint8), AFTER[data[:-1]]]) if len(data) else data
    reports = REPORT.ravel()[states.astype(np.uint16) * 256 + data]

    def places(report: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(reports & report)
        return found, np.searchsorted(found, offsets)

    starts, first_words = places(WORD_STARTS)
    n_words = np.diff(first_words)
    words = _Words(data, starts, places(WORD_ENDS)[0], np.repeat(np.arange(len(closed)), n_words))
    return {
        "n_words": n_words,
        "n_distinct": np.bincount(words.texts[words.first_ones()], minlength=len(closed)),
        "n_capitals": np.diff(places(CAPITAL)[1]),
        "n_chars": np.diff(offsets) - 1 - np.diff(places(CONTINUATION)[1]),
        "n_symbols": np.diff(places(SYMBOL)[1]),
    }


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, text_key) and the figures in ``STATISTICS`` of every document; equal texts have equal keys.

    Null texts count as empty, null languages as the empty string; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            figures = count_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(figures[n], pa.int64()) for n in STATISTICS]],
                                             ["doc_id", "lang", "text_key", *STATISTICS])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                            F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text")).mapInArrow(
        run, "doc_id long, lang string, text_key binary, " + ", ".join(f"{n} long" for n in STATISTICS))


def failure_counts(documents: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS, copies: str = COPIES) -> DataFrame:
    """Documents of each language by the filters they fail: (lang, failed, documents, good, toxic).

    ``failed`` joins the letters of the failed filters.  ``copies`` is the
    letter of one more filter, failed by a document whose text also stands in
    a document of smaller id.  Rows that share text and id count as one
    document and its copies; a null id counts as the smallest.  Of repeated
    labels, one that is 1 counts.
    """
    letters = F.concat(*[F.when(F.expr(condition), letter).otherwise("") for letter, condition in filters.items()])
    judged = text_statistics(documents).select("doc_id", "lang", "text_key", letters.alias("failed"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kinds = [F.col("lang"), F.col("failed"), *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]]
    # However many copies a text has, it leaves a few rows here.
    of_text = judged.join(marks, "doc_id", "left").groupBy("text_key", *kinds).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit(-2**63))).alias("first"))
    original = (F.col("first") == F.min("first").over(Window.partitionBy("text_key"))).cast("long")
    parts = F.explode(F.array(F.struct(F.col("failed"), F.col("original").alias("n")),
                              F.struct(F.concat("failed", F.lit(copies)).alias("failed"), (F.col("n") - F.col("original")).alias("n"))))
    split = of_text.withColumn("original", original).select("lang", "good", "toxic", parts.alias("part")).where("part.n > 0")
    return split.groupBy("lang", F.col("part.failed").alias("failed")).agg(
        F.sum("part.n").alias("documents"), *[F.sum(F.when(F.col(c), F.col("part.n")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def filter_interactions(failures: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order of ``letters``, from :func:`failure_counts`.

    One row per language, order and step.  The number of orders is the
    factorial of the number of filters, so use it for a handful of them.
    """
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(letters)]))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    placed = failures.withColumn("filter_order", orders).withColumn("step", steps).select(
        "*", F.expr("substring(filter_order, step, 1)").alias("filter"), F.expr("substring(filter_order, 1, step - 1)").alias("earlier"))
    fails = F.col("failed").contains(F.col("filter"))
    gone = F.expr("translate(earlier, failed, '') != earlier")

    def total(condition, value="documents"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.expr(f"documents * {factorial(len(letters))} div length(failed)")
    return placed.groupBy(F.col("lang").alias("part"), "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five common filters interact on each language of the documents, in all 120 orders."""
    failures = failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_interactions(failures, "".join(FILTERS) + COPIES)
