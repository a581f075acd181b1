"""Topics of change messages as streams.

A topic is read either from a message broker (Spark's Kafka source, when
its connector is on the classpath) or from a folder of Parquet files that
hold records with the broker's columns (key, value, topic, partition,
offset, timestamp, timestampType), which is how captured topics are kept
and replayed offline.  Both give the same streaming DataFrame.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import TOPIC_RECORD
from tidemark.session import glob_paths


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a broker; ``options`` are passed to the Kafka source."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class ParquetTopics:
    """Topic records kept as Parquet: a folder, or a single file."""

    path: str


def _file_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path.removeprefix("file:")):
        # A single file is streamed from its folder, selected by name.
        folder, name = os.path.split(path.removeprefix("file:"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files under ``path`` as they appear."""
    return _file_stream(spark, path, schema, max_files_per_trigger)


def end_offsets(spark: SparkSession, source: ParquetTopics, topic: str) -> DataFrame:
    """Largest offset of each partition of ``topic`` right now."""
    records = spark.read.schema(TOPIC_RECORD).parquet(source.path)
    return (records.where(F.col("topic") == topic).groupBy("partition")
            .agg(F.max("offset").alias("_end")))


def publish(messages: DataFrame, ts_ms: str, path: str, partitions: int = 4) -> None:
    """Append messages (topic, key, value) to a Parquet topic folder, after all that it holds.

    Messages are spread over ``partitions`` by their key.  Offsets follow the
    capture time in column ``ts_ms`` and have gaps: they come from each
    message's task and place in it, so many messages of one time or one key
    still spread over tasks.
    """
    spark = messages.sparkSession
    start = 0
    if glob_paths(spark, f"{path}/*.parquet"):
        start = (spark.read.schema(TOPIC_RECORD).parquet(path).agg(F.max("offset")).first()[0] or 0) + 1
    ordered = messages.repartitionByRange(ts_ms, "key").sortWithinPartitions(ts_ms)
    ordered.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"),
        F.timestamp_millis(ts_ms).alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*[f.name for f in TOPIC_RECORD.fields]).write.mode("append").parquet(path)


def change_stream_source(spark: SparkSession, source: KafkaTopics | ParquetTopics, topic: str,
                         starting_offsets: str = "earliest",
                         max_files_per_trigger: int | None = None,
                         start_path: str | None = None) -> DataFrame:
    """Subscribe to one topic as an unbounded stream of records.

    ``starting_offsets`` is ``earliest`` (every record) or ``latest`` (only
    records that arrive after the query starts).  Records of other topics
    never appear.  For Parquet topics ``latest`` is taken as the current
    end offset of each partition, a table with one row per partition.  Give
    ``start_path``, a folder beside the query's checkpoint, to keep those
    offsets: a restarted query then goes on from its first start instead of
    skipping what arrived while it was stopped.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if isinstance(source, KafkaTopics):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in TOPIC_RECORD.fields])
    stream = _file_stream(spark, source.path, TOPIC_RECORD, max_files_per_trigger)
    stream = stream.where(F.col("topic") == topic)
    if starting_offsets == "latest":
        # One row per topic partition.
        ends = end_offsets(spark, source, topic)
        if start_path:
            if not glob_paths(spark, f"{start_path}/_SUCCESS"):
                ends.write.mode("overwrite").parquet(start_path)
            ends = spark.read.schema(ends.schema).parquet(start_path)
        ends = F.broadcast(ends)
        stream = (stream.join(ends, "partition", "left")
                  .where(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
                  .select(*[f.name for f in TOPIC_RECORD.fields]))
    return stream
