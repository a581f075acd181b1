"""Stateful streaming queries: windowed counts, first deliveries and a
keyed current-state table.

Update-mode aggregations write the groups each micro-batch changed into a
folder named by its batch id, and the result is the last written value of
every group; a replayed batch overwrites its own folder, so a restart never
counts a batch twice.  Append-mode windowed counts write each window once
the watermark passes it.  The watermark bounds the state kept between
batches in both.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.json import with_json_fields
from tidemark.functions.text import decode_utf8
from tidemark.operators.warehouse import LAKE_ORDER, latest_by
from tidemark.schemas import LAKE_SCHEMA
from tidemark.session import committed_partitions

BATCH_COLUMN = "batch_id"


def start_batch_writer(rows: DataFrame, out_path: str, checkpoint: str, output_mode: str = "update",
                       trigger: dict | None = None,
                       transform: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Write every micro-batch to ``out_path/batch_id=<id>``, replacing retries."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")

    return (rows.writeStream.outputMode(output_mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_batches(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """All batch folders written by :func:`start_batch_writer`."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).option("basePath", out_path).parquet(out_path)


def latest_per_group(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value each group had in the last batch that wrote it."""
    last = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def op_member(records: DataFrame) -> DataFrame:
    """Records with ``op``: the ``__op`` member of the value, NULL if unreadable."""
    parsed = with_json_fields(records, decode_utf8(F.col("value")),
                              T.StructType([T.StructField("__op", T.StringType())]), prefix="_m")
    return parsed.withColumnRenamed("_m__op", "op").drop("_m_corrupt_record")


def windowed_change_counts(records: DataFrame, window: str = "1 hour",
                           watermark: str = "7 days") -> DataFrame:
    """Streaming count of messages per tumbling window and operation."""
    with_op = op_member(records.where(F.col("value").isNotNull()))
    return (with_op.withWatermark("timestamp", watermark)
            .groupBy(F.window("timestamp", window).alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "op", "records"))


def open_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of windows the watermark has not passed yet, read from the state.

    An append-mode query emits a window only once the watermark passes it;
    after a bounded run the newest windows are still in the state store,
    which Spark's state reader exposes at the last committed batch.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"),
                        F.col("key.window.end").alias("window_end"),
                        F.col("key.op").alias("op"), F.col("value.count").alias("records"))


WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("op", T.StringType()), T.StructField("records", T.LongType())])


def first_deliveries(records: DataFrame, watermark: str = "1 day", bucket: str = "1 day") -> DataFrame:
    """Streaming earliest timestamp of each distinct (key, value).

    Grouping adds a tumbling event-time bucket, so the watermark can drop
    finished buckets from the state; merging the per-bucket minima gives
    the earliest delivery of each message.
    """
    return (records.where(F.col("value").isNotNull()).withWatermark("timestamp", watermark)
            .groupBy("key", "value", F.window("timestamp", bucket).alias("w"))
            .agg(F.min("timestamp").alias("first_timestamp"))
            .select("key", "value", F.col("w.start").alias("bucket"), "first_timestamp"))


FIRST_DELIVERIES = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("bucket", T.TimestampType()), T.StructField("first_timestamp", T.TimestampType())])


def merge_first_deliveries(batches: DataFrame) -> DataFrame:
    """One row per distinct (key, value) with its earliest timestamp."""
    return batches.groupBy("key", "value").agg(F.min("first_timestamp").alias("first_timestamp"))


def start_current_state(lake_rows: DataFrame, state_path: str, checkpoint: str,
                        columns: Sequence[str], merge_every: int = 100,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep a keyed current-state table of streamed lake rows.

    Each micro-batch writes its newest row per order to a folder of its own,
    and readers take the newest over all folders (see
    :func:`read_current_state`), so a batch costs what its own rows cost and
    a replayed batch only rewrites its folder.  Deletes stay as markers, so
    an older change never overwrites a newer delete.  Every ``merge_every``
    batches the whole table is written once as a merged version; folders of
    earlier batches and versions are then no longer read and may be deleted.
    """
    spark = lake_rows.sparkSession
    keep = list(columns) + ["__op", "__ts_ms", "__deleted", "kafka_partition", "kafka_offset"]

    def newest(rows: DataFrame) -> DataFrame:
        return latest_by(rows, ["order_id"], LAKE_ORDER, keep)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        newest(batch.where(F.col("order_id").isNotNull())).write.mode("overwrite").parquet(
            f"{state_path}/batches/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            newest(_state_rows(spark, state_path, merged_before=batch_id)).write.mode("overwrite").parquet(
                f"{state_path}/merged/{BATCH_COLUMN}={batch_id}")

    return (lake_rows.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _state_rows(spark: SparkSession, state_path: str, merged_before: int | None = None) -> DataFrame:
    """Rows of the newest merged version and of all batches after it."""
    merged = [int(i) for i in committed_partitions(spark, f"{state_path}/merged", BATCH_COLUMN)]
    last = max([i for i in merged if merged_before is None or i < merged_before], default=-1)
    batches = [int(i) for i in committed_partitions(spark, f"{state_path}/batches", BATCH_COLUMN)]
    paths = [f"{state_path}/batches/{BATCH_COLUMN}={i}" for i in batches if i > last]
    if last >= 0:
        paths.append(f"{state_path}/merged/{BATCH_COLUMN}={last}")
    return spark.read.schema(LAKE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LAKE_SCHEMA)


def read_current_state(spark: SparkSession, state_path: str, columns: Sequence[str]) -> DataFrame:
    """Live rows of the current-state table; no batches yet give no rows."""
    current = latest_by(_state_rows(spark, state_path), ["order_id"], LAKE_ORDER,
                        [*columns, "__op", "__deleted"])
    deleted = (F.col("__deleted") == "true") | (F.col("__op") == "d")
    return current.where(~F.coalesce(deleted, F.lit(False))).select(*columns)
