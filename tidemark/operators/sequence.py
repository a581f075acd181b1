"""Ordered operations within a key that stay balanced when one key is huge.

A window partitioned by key sorts all rows of a key in one task, so a key
holding a third of the data stalls the job.  Here rows are instead range
partitioned on the key *and* the sort order, which splits a hot key into
several chunks in consecutive partitions.  Each chunk is processed with a
window over (partition, key), and the few values that cross a chunk edge
(the next chunk's first row, the previous chunk's last row, or the last
non-NULL value so far) come from a per-chunk summary, which holds one row
per (partition, key) and at most one row per partition for any single key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

PART = "_chunk_part"


def range_chunks(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on (key, order) and fix the partitioning.

    The result carries its partition number in ``_chunk_part``; a reliable
    checkpoint keeps those numbers stable however often it is read.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in [*key, *order]]
    return checkpointed(df.repartitionByRange(n, *cols).withColumn(PART, F.spark_partition_id()))


def _chunk_window(key: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(PART, *key).orderBy(*[F.col(c) for c in order])


def _sort_key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def next_in_key(chunks: DataFrame, key: Sequence[str], order: Sequence[str],
                values: Mapping[str, Column]) -> DataFrame:
    """Add each value of the next row of the same key (NULL on the last row)."""
    w = _chunk_window(key, order)
    local = chunks.select("*", *[F.lead(v).over(w).alias(f"_lead_{n}") for n, v in values.items()],
                          F.lead(F.lit(True)).over(w).alias("_seq_has_next"))
    heads = chunks.groupBy(PART, *key).agg(
        F.min_by(F.struct(*[v.alias(n) for n, v in values.items()]), _sort_key(order)).alias("_head"))
    by_key = Window.partitionBy(*key).orderBy(PART)
    following = heads.select(PART, *key, F.lead("_head").over(by_key).alias("_next_head"))
    joined = local.join(following, [PART, *key], "left")
    out = {n: F.when(F.col("_seq_has_next"), F.col(f"_lead_{n}")).otherwise(F.col(f"_next_head.{n}"))
           for n in values}
    return joined.withColumns(out).drop("_seq_has_next", "_next_head", *[f"_lead_{n}" for n in values])


def previous_in_key(chunks: DataFrame, key: Sequence[str], order: Sequence[str],
                    values: Mapping[str, Column], exists: str | None = None) -> DataFrame:
    """Add each value of the previous row of the same key (NULL on the first).

    With ``exists`` a boolean column of that name tells whether a previous
    row exists at all.
    """
    w = _chunk_window(key, order)
    local = chunks.select("*", *[F.lag(v).over(w).alias(f"_lag_{n}") for n, v in values.items()],
                          F.lag(F.lit(True)).over(w).alias("_seq_has_prev"))
    tails = chunks.groupBy(PART, *key).agg(
        F.max_by(F.struct(*[v.alias(n) for n, v in values.items()]), _sort_key(order)).alias("_tail"))
    by_key = Window.partitionBy(*key).orderBy(PART)
    preceding = tails.select(PART, *key, F.lag("_tail").over(by_key).alias("_prev_tail"))
    joined = local.join(preceding, [PART, *key], "left")
    out = {n: F.when(F.col("_seq_has_prev"), F.col(f"_lag_{n}")).otherwise(F.col(f"_prev_tail.{n}"))
           for n in values}
    if exists:
        out[exists] = F.coalesce(F.col("_seq_has_prev"), F.col("_prev_tail").isNotNull())
    return joined.withColumns(out).drop("_seq_has_prev", "_prev_tail", *[f"_lag_{n}" for n in values])


def running_last(chunks: DataFrame, key: Sequence[str], order: Sequence[str],
                 values: Mapping[str, Column], before: Mapping[str, Column] | None = None) -> DataFrame:
    """Add the last non-NULL value of each column over the key's rows so far.

    ``values`` include the current row; ``before`` (optional) only the rows
    before it, so ``{"seen": F.lit(True)}`` there tells whether a row has a
    predecessor.  Values may be structs, so a wrapped NULL counts as a value
    while a NULL struct means "nothing here".  Both kinds share one chunk
    summary and one join.
    """
    before = dict(before or {})
    w = _chunk_window(key, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    local = chunks.select("*", *[F.last(v, ignorenulls=True).over(upto).alias(f"_run_{n}")
                                 for n, v in values.items()],
                          *[F.last(v, ignorenulls=True).over(prior).alias(f"_run_{n}")
                            for n, v in before.items()])
    every = {**values, **before}
    ends = chunks.groupBy(PART, *key).agg(*[
        F.max_by(v, F.when(v.isNotNull(), _sort_key(order))).alias(f"_end_{n}") for n, v in every.items()])
    earlier = Window.partitionBy(*key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(PART, *key, *[F.last(f"_end_{n}", ignorenulls=True).over(earlier).alias(f"_carry_{n}")
                                      for n in every])
    joined = local.join(carry, [PART, *key], "left")
    out = {n: F.coalesce(F.col(f"_run_{n}"), F.col(f"_carry_{n}")) for n in every}
    return joined.withColumns(out).drop(*[f"_run_{n}" for n in every], *[f"_carry_{n}" for n in every])
