"""Chunked ordered scans give the same answers as one window per key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import next_in_key, previous_in_key, range_chunks, running_last


@pytest.fixture(scope="module")
def rows(spark):
    # Key 7 holds most rows, so it spans several range partitions.
    data = [(7, i, None if i % 3 == 0 else i * 10) for i in range(400)]
    data += [(k, i, None if (k + i) % 2 else k * 100 + i) for k in range(20) for i in range(5)]
    data += [(None, 0, 1), (None, 1, None)]
    return spark.createDataFrame(data, "k int, t int, v int")


def test_scans_match_plain_windows(spark, rows):
    chunks = range_chunks(rows, ["k"], ["t"], partitions=6)
    assert chunks.select("_chunk_part").distinct().count() > 1
    got = next_in_key(chunks, ["k"], ["t"], {"nxt": F.col("v")})
    got = previous_in_key(got, ["k"], ["t"], {"prv": F.col("v")}, exists="has_prev")
    got = running_last(got, ["k"], ["t"], {"last": F.col("v")})
    w = Window.partitionBy("k").orderBy("t")
    want = rows.select(
        "k", "t", "v", F.lead("v").over(w).alias("nxt"), F.lag("v").over(w).alias("prv"),
        (F.row_number().over(w) > 1).alias("has_prev"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
    cols = ["k", "t", "v", "nxt", "prv", "has_prev", "last"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)


def test_sequence_keys_are_dense_and_ordered(spark):
    from tidemark.operators.rules import assign_sequence_keys
    # Made-up rows: a received time with many ties, broken by the id.
    df = spark.range(0, 2000).select(F.col("id").alias("insert_id"),
                                     ((F.col("id") * 7919) % 97).alias("received_at"))
    got = assign_sequence_keys(df, ["received_at", "insert_id"], 1000, partitions=7)
    want = df.select("insert_id", (F.row_number().over(Window.orderBy("received_at", "insert_id")) + 999)
                     .alias("order_id"))
    assert sorted(got.select("insert_id", "order_id").collect()) == sorted(want.collect())
