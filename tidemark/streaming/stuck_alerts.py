"""Alerts for rows that stay in one unfinished status too long, raised while the change stream runs.

Each micro-batch joins the events that may still matter from the batches
before with its own, finds where each key enters and leaves a status, and
writes the alerts that have fallen due.  What is due follows the stream's
own time: its newest event less the lateness allowed.  Nothing older is
still to come, so an alert that is written is never taken back.

Between batches only events newer than that time are kept, and for each key
in an unfinished status the event that began it.  All output of a batch goes
to folders named by its id, so a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.sequence import next_in_key, previous_in_key, range_chunks
from tidemark.session import committed_partitions

WEEK_MS = 7 * 86_400_000
FINISHED = ("delivered", "cancelled")
MARK = T.StructType([T.StructField("mark", T.LongType())])


def status_spells(events: DataFrame, key: str = "order_id") -> DataFrame:
    """Events of :func:`~tidemark.operators.state.table_events` with the spell that each begins.

    Adds ``at`` (source time, ms), ``now`` (deleted or not, and the status),
    ``begins`` (the status differs from that of the key's event before, or
    there is none) and, where ``begins`` is true, ``ends``: the time of the
    next event that begins a spell, NULL if there is none yet.  A key with
    very many events is spread over tasks.
    """
    gone = F.col("_order._op") == "d"
    now = F.struct(gone.alias("gone"), F.when(~gone, F.col("_order._row.status")).alias("status"))
    told = events.where(F.col(f"_{key}").isNotNull() & F.col("_order.source_ts_ms").isNotNull())
    chunks = range_chunks(told.select(f"_{key}", "_order", F.col("_order.source_ts_ms").alias("at"), now.alias("now")),
                          [f"_{key}"], ["_order"])
    seen = previous_in_key(chunks, [f"_{key}"], ["_order"], {"before": F.col("now")}).withColumn(
        "begins", ~F.col("now").eqNullSafe(F.col("before"))).drop("before")
    starts = next_in_key(seen.where("begins"), [f"_{key}"], ["_order"], {"ends": F.col("at")})
    return starts.unionByName(seen.where("NOT begins"), allowMissingColumns=True)


def _due(spells: DataFrame, after: int | None, until: int, patience_ms: int, finished: Sequence[str], key: str) -> DataFrame:
    """Spells that lasted longer than ``patience_ms``, if that became true after ``after`` and by ``until``."""
    due = F.col("at") + patience_ms
    stuck = spells.where(F.col("begins") & _open(finished) & (due <= until)
                         & (F.col("ends").isNull() | (F.col("ends") > due)))
    if after is not None:
        stuck = stuck.where(due > after)
    return stuck.select(F.col(f"_{key}").alias(key), F.col("now.status").alias("status"),
                        F.timestamp_millis("at").alias("stuck_since"), F.timestamp_millis(due).alias("alert_at"))


def _open(finished: Sequence[str]):
    return ~F.col("now.gone") & ~F.coalesce(F.col("now.status").isin(*finished), F.lit(False))


def _last_batch(spark: SparkSession, path: str, before: int | None = None) -> tuple[int | None, int | None]:
    """Id and time mark of the newest complete batch, of those before ``before`` if given."""
    ids = [int(i) for i in committed_partitions(spark, f"{path}/marks", "batch_id")]
    last = max([i for i in ids if before is None or i < before], default=None)
    if last is None:
        return None, None
    return last, spark.read.schema(MARK).parquet(f"{path}/marks/batch_id={last}").first().mark


def start_stuck_alerts(events: DataFrame, path: str, checkpoint: str, patience_ms: int = WEEK_MS,
                       lateness_ms: int = WEEK_MS, finished: Sequence[str] = FINISHED, key: str = "order_id",
                       trigger: dict | None = None) -> StreamingQuery:
    """Watch streamed row events and write one alert per spell longer than ``patience_ms``.

    ``lateness_ms`` must cover how far an event can arrive behind newer ones.
    Statuses in ``finished`` raise no alert.  Read the alerts with
    :func:`read_stuck_alerts`.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, mark_before = _last_batch(spark, path, before=batch_id)
        told = batch.select(f"_{key}", "_order")
        if last is not None:
            told = told.unionByName(spark.read.schema(told.schema).parquet(f"{path}/open/batch_id={last}"))
        spells = status_spells(told, key)
        newest = spells.agg(F.max("at")).first()[0]
        marks = [m for m in (mark_before, None if newest is None else newest - lateness_ms) if m is not None]
        if not marks:
            return
        mark = max(marks)
        _due(spells, mark_before, mark, patience_ms, finished, key).write.mode("overwrite").parquet(
            f"{path}/alerts/batch_id={batch_id}")
        lasting = F.col("begins") & _open(finished) & (F.col("ends").isNull() | (F.col("ends") > mark))
        spells.where((F.col("at") > mark) | lasting).select(f"_{key}", "_order").write.mode("overwrite").parquet(
            f"{path}/open/batch_id={batch_id}")
        spark.createDataFrame([(mark,)], MARK).coalesce(1).write.mode("overwrite").parquet(f"{path}/marks/batch_id={batch_id}")

    return (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_stuck_alerts(events: DataFrame, path: str, until_ms: int, patience_ms: int = WEEK_MS,
                      finished: Sequence[str] = FINISHED, key: str = "order_id") -> DataFrame:
    """All alerts due by ``until_ms``: those written, and those that come due if no more events arrive.

    ``events`` are the watched events; only their schema is used.
    """
    spark = events.sparkSession
    last, mark = _last_batch(spark, path)
    kept = events.select(f"_{key}", "_order").schema
    if last is None:
        return _due(status_spells(spark.createDataFrame([], kept), key), None, until_ms, patience_ms, finished, key)
    waiting = _due(status_spells(spark.read.schema(kept).parquet(f"{path}/open/batch_id={last}"), key),
                   mark, until_ms, patience_ms, finished, key)
    folders = [f"{path}/alerts/batch_id={i}" for i in committed_partitions(spark, f"{path}/marks", "batch_id")]
    written = spark.read.schema(waiting.schema).parquet(*folders)
    return written.where(F.unix_millis("alert_at") <= until_ms).unionByName(waiting)
