"""Tokenize documents and keep their ids in compressed shards, in order of doc_id."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.piece_encoder import piece_encoder
from tidemark.llm.token_coder import compress, expand
from tidemark.session import new_work_dir, read_table

SHARD_TOKENS = 2_000_000
BATCH_BYTES = 5 << 20  # text encoded at once
SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, sizes array<int>, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_shards(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every text, each closed by ``end_id``, as shards in ascending doc_id order.

    A shard is one row of a Parquet table at ``path``: part and shard give
    its place in the order, doc_ids and sizes its documents, and ids their
    compressed ids.  Null texts count as empty; null ids come first; other
    columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary.value)
        part, shard, doc_ids, sizes, found, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([held], pa.int64()), pa.array([list(chain.from_iterable(doc_ids))], pa.list_(pa.int64())),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([compress(np.concatenate(found))], pa.binary())],
                ["part", "shard", "n_tokens", "doc_ids", "sizes", "ids"])

        for batch in slices(batches, "text", BATCH_BYTES):
            ids, counts = encoder.encode(batch.column("text"))
            doc_ids.append(batch.column("doc_id").to_pylist())
            found.append(np.insert(ids, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            held += len(found[-1])
            if held >= SHARD_TOKENS:
                yield packed()
                shard, doc_ids, sizes, found, held = shard + 1, [], [], [], 0
        if found:
            yield packed()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids, n_tokens, ids_crc32) of every document in the shards at ``path``.

    start counts all ids before the document's; ids_crc32 is the checksum of
    its ids as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))  # one small row per shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, sizes = batch.column("start")[row].as_py(), batch.column("doc_ids")[row].values, batch.column("sizes")[row].values.to_numpy()
                tokens, ends = expand(batch.column("ids")[row].as_py()), np.r_[0, np.cumsum(sizes, dtype=np.int64)]
                for at in range(0, len(sizes), 500):
                    bounds = ends[at:at + 501]
                    ids = tokens[bounds[0]:bounds[-1]]
                    bounds, data = bounds - bounds[0], memoryview(ids.astype("<u4").tobytes())
                    checksums = [crc32(data[4 * a:4 * b]) for a, b in pairwise(bounds.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[at:at + 500], pa.array(start + ends[at:at + 501][:-1]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                         pa.array(np.diff(bounds)), pa.array(checksums, pa.int64())], ["doc_id", "start", "ids", "n_tokens", "ids_crc32"])

    return shards.drop("n_tokens").join(starts, ["part", "shard"]).select("start", "doc_ids", "sizes", "ids").mapInArrow(
        run, "doc_id long, start long, ids array<long>, n_tokens long, ids_crc32 long")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read back from shards."""
    return tokens.select("doc_id", "start", "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the shards they were written to."""
    path = f"{new_work_dir(spark, 'tokens')}/shards"
    write_token_shards(read_table(spark, tables_dir, "documents"), path)
    return with_checksums(read_token_shards(spark, path))
