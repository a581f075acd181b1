"""Find and cut passages of benchmark items in training documents."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import BYTE_VALUES, RollingHash, byte_set, flat_texts, slices, word_spans
from tidemark.llm.expressions import written
from tidemark.llm.fm_index import FMIndex
from tidemark.session import read_table

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
IN_WORD = byte_set([*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)])
LOWER_VALUES = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
SHARD_BYTES = 4 << 20
PART_WINDOWS = 500_000  # phrases that every task holds at a time, at about 100 bytes each


class Run(NamedTuple):
    """A run of words to remove: first word, the word after it, and the bytes from start to end."""
    first: int
    last: int
    start: int
    end: int


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
RUNS_SQL = "array<struct<" + ", ".join(f"{name}: bigint" for name in Run._fields) + ">>"


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, firsts = word_spans(data, offsets, IN_WORD)
    return starts, ends, firsts, RollingHash(LOWER_VALUES[data]).of(starts, ends)


class Phrases:
    """Test phrases: every window of ``size`` words of each item; a shorter item is one phrase.

    ``table`` has one row per distinct phrase, padded with -1 on the left.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        _, _, firsts, hashes = _words(*flat_texts(pa.array([text for _, text in items], pa.string())))
        self.vocabulary, tokens = np.unique(hashes, return_inverse=True)
        n_words = np.diff(firsts)
        n_windows = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        owners = np.repeat(np.arange(len(items)), n_windows)
        starts = np.arange(len(owners)) + np.repeat(firsts[:-1] - (np.cumsum(n_windows) - n_windows), n_windows)
        steps = np.arange(size) - size + np.minimum(n_words[owners], size)[:, None]
        windows = np.where(steps < 0, -1, np.r_[tokens + 1, 0][starts[:, None] + np.maximum(steps, 0)])
        self.table, which = np.unique(windows, axis=0, return_inverse=True)
        self.lengths = (self.table >= 0).sum(1)
        self.shortest = int(self.lengths.min(initial=size))
        self.names, order = [name for name, _ in items], np.argsort(which.ravel(), kind="stable")
        self.owners, self.begins = owners[order], np.searchsorted(which.ravel()[order], np.arange(len(self.table) + 1))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary >> np.uint64(48)] = True

    def items(self, phrase: int) -> set[str]:
        """Names of the items that hold a phrase."""
        return {self.names[i] for i in self.owners[self.begins[phrase]:self.begins[phrase + 1]]}

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the phrases' vocabulary, from 1; 0 for other words."""
        found = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        at = np.searchsorted(self.vocabulary, hashes[likely])
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == hashes[likely] if len(self.vocabulary) else at < 0
        found[likely[known]] = at[known] + 1
        return found


def _occurrences(phrases: Phrases, tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every phrase occurrence in a shard.

    Only runs of known words at least as long as the shortest phrase can
    hold one, so the index covers those runs, each closed by a 0.
    """
    known = np.r_[False, tokens > 0, False]
    first = np.zeros(len(known) - 1, bool)
    first[firsts] = True
    starts = np.flatnonzero(known[1:] & (~known[:-1] | first))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | first))
    keep = ends - starts >= phrases.shortest
    starts, sizes = starts[keep], (ends - starts)[keep] + 1
    if not len(starts):
        return starts, starts
    begins = np.cumsum(sizes) - sizes
    words = np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)
    text = np.r_[tokens, 0][words]
    text[begins + sizes - 1] = 0
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.table)
    which = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(which)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
    return which, words[index.locate(rows)]


def find_phrases(batch: pa.RecordBatch, phrases: Phrases) -> list[tuple[int, list[str], list[Run]]]:
    """For each text: its number of words, names of the items found in it, and the runs of words inside a phrase."""
    data, offsets = flat_texts(batch.column("text"))
    starts, ends, firsts, hashes = _words(data, offsets)
    which, at = _occurrences(phrases, phrases.tokens(hashes), firsts)
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + phrases.lengths[which], -1)
    hit = np.cumsum(depth)[:-1] > 0
    names = defaultdict(set)
    for doc, phrase in np.unique(np.stack([np.searchsorted(firsts, at, "right") - 1, which], 1), axis=0):
        names[doc].update(phrases.items(phrase))
    found = []
    for doc, (first, end) in enumerate(zip(firsts, firsts[1:])):
        runs = []
        if doc in names:
            edges = np.flatnonzero(np.diff(np.r_[False, hit[first:end], False]))
            runs = [Run(int(a), int(b), int(starts[first + a] - offsets[doc]), int(ends[first + b - 1] - offsets[doc]))
                    for a, b in zip(edges[::2], edges[1::2])]
        found.append((int(end - first), sorted(names.get(doc, ())), runs))
    return found


def _numbered_parts(benchmark: DataFrame, size: int, part_windows: int) -> tuple[DataFrame, int]:
    """``benchmark`` as (part, item, text), each part with about ``part_windows`` phrases, and the number of parts.

    An item with more phrases is cut into pieces that overlap by all words
    of a phrase but one, so that every phrase lies whole in one of them.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).where(F.size("words") > 0)
    pieces = written(items.select("item", "words", F.explode(F.sequence(
        F.lit(0), F.greatest(F.size("words") - size, F.lit(0)), F.lit(part_windows))).alias("at")).select(
        "item", F.slice("words", F.col("at") + 1, part_windows + size - 1).alias("words")), "phrases")
    n_parts = (pieces.agg(F.sum(F.size("words"))).first()[0] or 0) // part_windows + 1
    return pieces.select(F.pmod(F.xxhash64("item", "words"), F.lit(n_parts)).alias("part"), "item", F.array_join("words", " ").alias("text")), n_parts


def _search(texts: DataFrame, phrases: Broadcast[Phrases]) -> DataFrame:
    """(id, n_words, items, runs) of every row of ``texts`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            columns = list(zip(*find_phrases(part, phrases.value)))
            columns[2] = [[r._asdict() for r in runs] for runs in columns[2]]
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, columns, (pa.int64(), pa.list_(pa.string()), RUNS))],
                                             ["id", "n_words", "items", "runs"])

    return texts.mapInArrow(run, f"id long, n_words long, items array<string>, runs {RUNS_SQL}")


def _joined(runs: list[dict]) -> list[dict]:
    """Runs found in several searches of one text, those that overlap or touch as one."""
    found: list[dict] = []
    for run in sorted(runs, key=lambda r: r["first"]):
        if found and run["first"] <= found[-1]["last"]:
            if run["last"] > found[-1]["last"]:
                found[-1] |= {"last": run["last"], "end": run["end"]}
        else:
            found.append(dict(run))
    return found


def _matches(texts: DataFrame, benchmark: DataFrame, size: int, part_windows: int) -> DataFrame:
    """(id, n_words, items, runs) of every row of ``texts``, whose ids must differ if the benchmark needs several parts."""
    parts, n_parts = _numbered_parts(benchmark, size, part_windows)
    sc, searched = texts.sparkSession.sparkContext, []
    for part in range(n_parts):
        phrases = sc.broadcast(Phrases([tuple(r) for r in parts.where(F.col("part") == part).select("item", "text").collect()], size))
        found = _search(texts, phrases)
        if n_parts == 1:
            return found
        searched.append(written(found if part == 0 else found.where(F.size("runs") > 0), "passages"))
        phrases.destroy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(3, "runs", pa.array(map(_joined, batch.column("runs").to_pylist()), RUNS))

    together = reduce(DataFrame.unionByName, searched).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("runs")).alias("runs"))
    return together.mapInArrow(run, together.schema)


def _numbered(documents: DataFrame) -> DataFrame:
    """``documents`` as (id, document), written so that the ids stay."""
    return written(documents.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("document")), "numbered")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10, part_windows: int = PART_WINDOWS) -> DataFrame:
    """Report the phrases of ``benchmark`` (item_id, text) inside each document.

    Letters A-Z are lower-cased.  Each shard of documents gets an FM-index
    in which all phrases are searched backwards at once.  Every task needs
    the phrases, so a benchmark of more than ``part_windows`` phrases is
    searched for in parts, one pass over the documents each.

    Returns one row per document: doc_id, n_words, n_hit (words inside any
    occurrence), items (sorted names) and spans (byte start and end of each
    passage).  Null and empty texts have no words; rows with null or repeated
    ids are searched like any other; items without words have no phrases, and
    a null item_id counts as an empty name; other columns are ignored.
    """
    several = _numbered_parts(benchmark, size, part_windows)[1] > 1
    rows = _numbered(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")) if several else None
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text") if rows is None else rows.select("id", "document.text")
    found = _matches(texts, benchmark, size, part_windows)
    if rows is not None:
        found = found.join(rows.select("id", "document.doc_id"), "id").drop("id").withColumnRenamed("doc_id", "id")
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])
    spans = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))


def cut_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10, part_windows: int = PART_WINDOWS) -> DataFrame:
    """``documents`` with every benchmark passage cut from its text; all columns stay as they are."""
    parts, n_parts = _numbered_parts(benchmark, size, part_windows)

    def cut(text: str | None, runs: list) -> str | None:
        if not runs:
            return text
        raw, at, kept = text.encode(), 0, []
        for start, end in runs:
            kept.append(raw[at:start])
            at = end
        return b"".join([*kept, raw[at:]]).decode()

    def with_texts(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        where = batch.schema.get_field_index("text")
        return batch.set_column(where, batch.schema.field(where), pa.array(texts, batch.schema.field(where).type))

    if n_parts > 1:
        rows = _numbered(documents)
        found = _matches(rows.select("id", "document.text"), benchmark, size, part_windows).where(F.size("runs") > 0).select("id", "runs")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                runs = batch.column("benchmark runs").to_pylist()
                texts = [cut(t, [(r["start"], r["end"]) for r in x or ()]) for t, x in zip(batch.column("text").to_pylist(), runs)]
                yield with_texts(batch.drop_columns(["benchmark runs"]), texts)

        return rows.join(found, "id", "left").select("document.*", F.col("runs").alias("benchmark runs")).mapInArrow(run, documents.schema)

    phrases = documents.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in parts.select("item", "text").collect()], size))

    def run_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            found = find_phrases(part, phrases.value)
            yield with_texts(part, [cut(t, [(r.start, r.end) for r in runs]) for t, (_, _, runs) in zip(part.column("text").to_pylist(), found)])

    return documents.mapInArrow(run_once, documents.schema)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive benchmark words, and the items concerned."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
