"""Land topics in the Parquet lake with checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import classify_messages, type_messages
from tidemark.schemas import LAKE_ROW
from tidemark.session import glob_paths


class UsedSinkError(RuntimeError):
    """A new checkpoint was given for a lake folder that already holds output."""


def _has_entries(spark: SparkSession, folder: str) -> bool:
    return bool(glob_paths(spark, f"{folder.rstrip('/')}/*"))


def check_fresh_start(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on a sink folder that already has commits.

    Starting over with a fresh checkpoint would make the file sink skip or
    repeat batches it already committed.
    """
    fresh = not _has_entries(spark, f"{checkpoint.rstrip('/')}/commits")
    used = _has_entries(spark, f"{sink_path.rstrip('/')}/_spark_metadata")
    if fresh and used:
        raise UsedSinkError(
            f"{sink_path} already holds committed output; resume it with its own checkpoint")


def start_parquet_sink(rows: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch of ``rows`` as Parquet, with a checkpoint.

    Readers of ``path`` see only batches listed in its commit log.
    """
    check_fresh_start(rows.sparkSession, path, checkpoint)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def lake_rows(records: DataFrame, schema: T.StructType = LAKE_ROW, metadata: bool = False) -> DataFrame:
    """Typed lake rows of a record stream: one row per message."""
    return type_messages(records, schema, metadata)


def start_lake_ingest(records: DataFrame, lake_path: str, checkpoint: str,
                      schema: T.StructType = LAKE_ROW, metadata: bool = False,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse and type each record and append one lake row per message."""
    return start_parquet_sink(lake_rows(records, schema, metadata), lake_path, checkpoint, trigger)


def start_dead_letter_ingest(records: DataFrame, lake_path: str, dead_path: str, checkpoint: str,
                             schema: T.StructType = LAKE_ROW,
                             trigger: dict | None = None) -> StreamingQuery:
    """Good records to the lake, bad ones with their reason to dead letters.

    One checkpoint covers both outputs: each micro-batch is classified once
    and written to folders named by its batch id, so a replayed batch
    overwrites its own earlier attempt instead of adding to it.  Between the
    two writes only what they need is kept: typed fields as columns of their
    own, which Spark compresses, and the message text of dead letters alone.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch, schema, metadata=True)
        fields = classified.schema["row"].dataType.names
        is_dead = F.col("reason").isNotNull()
        routed = classified.select(
            "topic", "partition", "offset", "reason", F.when(is_dead, F.col("value_text")).alias("value"),
            *[F.when(~is_dead, F.col("row")[name]).alias(f"_row_{name}") for name in fields]).persist()
        try:
            routed.where(~is_dead).select(
                *[F.col(f"_row_{name}").alias(name) for name in fields],
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("kafka_offset")).write.mode("overwrite").parquet(
                f"{lake_path}/batch_id={batch_id}")
            routed.where(is_dead).select(
                "topic", "partition", "offset", "reason", "value").write.mode("overwrite").parquet(
                f"{dead_path}/batch_id={batch_id}")
        finally:
            routed.unpersist()

    return (records.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def resume_lake_ingest(records: DataFrame, lake_path: str, checkpoint: str,
                       schema: T.StructType = LAKE_ROW, metadata: bool = False) -> StreamingQuery:
    """Restart a stopped lake ingest from its checkpoint and run it to the end.

    The checkpoint holds the offsets of every committed micro-batch, so the
    restarted query continues right after them: no message is lost and
    none is landed twice.  A fresh checkpoint on a used lake folder is
    refused by :func:`check_fresh_start`.
    """
    query = start_lake_ingest(records, lake_path, checkpoint, schema, metadata)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
