"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.expressions import written
from tidemark.session import checkpointed, read_table

LOWER = bytes(range(256)).lower()
HASH_SEED = 42
HALF = 32
#: Rows of the sorted table that one task compares at a time.
RUN_ROWS = 1 << 18
#: Groups up to this size are compared pair by pair, larger ones by search from seeds.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is 1 in over half of the shingle hashes.

    ASCII letters are lower-cased and words are runs of anything but ASCII
    white space.  A text of fewer words than a shingle is one shingle; a
    text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[size - 1:])], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``keys`` that keep its near fingerprints connected."""
    left, right = [prints[:0]], [prints[:0]]
    edge = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.r_[0, edge], np.r_[edge, len(keys)]
    large = np.repeat(ends - starts > SMALL_GROUP, ends - starts)
    for lag in range(1, SMALL_GROUP):
        near = (keys[lag:] == keys[:-lag]) & ~large[lag:] & (np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= max_bits)
        left.append(prints[lag:][near])
        right.append(prints[:-lag][near])
    for start, end in zip(starts[ends - starts > SMALL_GROUP], ends[ends - starts > SMALL_GROUP]):
        rest, found = prints[start + 1:end], [prints[start]]
        while len(rest):
            seed = found.pop() if found else rest[0]
            near = np.bitwise_count(rest ^ seed) <= max_bits
            hit = rest[near]
            left.append(hit)
            right.append(np.full(len(hit), seed))
            found.extend(hit)
            rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` differing bits.

    Of two fingerprints at most five bits apart, one 32-bit half differs in
    at most two bits.  So each half is entered in a table under every value
    at most one bit away, and fingerprints that share an entry are compared
    in full.  A run of many close fingerprints yields a spanning forest, not
    all its pairs, so groups of near copies cost in proportion to their size.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    value = F.col("fingerprint")
    halves = (value.bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(value, HALF))
    flips = [0, *(1 << bit for bit in range(HALF))]
    entries = F.array(*(half.bitwiseXOR(F.lit(flip)) + F.lit(which << HALF)
                        for which, half in enumerate(halves) for flip in flips))
    table = prints.select("fingerprint", F.explode(entries).alias("entry"))
    table = table.repartition("entry").sortWithinPartitions("entry")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0

        def compare(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _linked(keys, values, max_bits)
            pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys.append(batch.column("entry").to_numpy())
            values.append(batch.column("fingerprint").to_numpy().view(np.uint64))  # signed values count the bits of their size
            held += len(batch)
            if held >= RUN_ROWS and keys[-1][-1] != keys[0][0]:
                k, v = np.concatenate(keys), np.concatenate(values)
                whole = int(np.searchsorted(k, k[-1]))
                yield compare(k[:whole], v[:whole])
                keys, values, held = [k[whole:]], [v[whole:]], 0
        if keys:
            yield compare(np.concatenate(keys), np.concatenate(values))

    return table.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` differing bits.

    Returns one row per document: doc_id, fingerprint (long) and
    component_id, the smallest doc_id reachable over links, itself included.
    Texts without words share fingerprint zero and are linked like any
    other.  Rows with a null doc_id take part; a group of such rows alone
    has a null component_id.  An empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(classes.select("fingerprint"), max_bits))
    classes = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(first, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``documents`` for each near-duplicate group: one with the smallest doc_id.

    Of several rows with that id one stays; a row with a null id stays only
    if no row of its group has an id.
    """
    # Row numbers hold only for a table that is not computed again.
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, max_bits)
    ids = rows.select("row", F.col("document.doc_id").cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = groups.join(ids, groups["doc_id"] == ids["row"]).groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
