"""Decode jobs: from topic records to typed lake rows and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import decode as dec
from tidemark.operators.repair import judge_again
from tidemark.schemas import LAKE_ROW, LAKE_SCHEMA, SOURCE_COLUMNS
from tidemark.session import new_work_dir, read_table
from tidemark.sources.lake import latest_version, write_version
from tidemark.streaming.recovery import PositionedLake

ORDERS_TOPIC = "retail.storefront.orders"


def topic_records(spark: SparkSession, tables_dir: str, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Records of one topic."""
    return read_table(spark, tables_dir, "change_records").where(F.col("topic") == topic)


def decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's value as UTF-8 text."""
    return dec.decode_value(read_table(spark, tables_dir, "change_records"))


DECODE_VALUE_SQL = "SELECT decode(value) AS json_str FROM change_records"


def parse_json_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders-topic values parsed against the ten-field all-text schema."""
    return dec.parse_json_payload(dec.decode_value(topic_records(spark, tables_dir)))


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The after struct of every envelope lifted to columns."""
    return dec.flatten_struct(read_table(spark, tables_dir, "change_envelopes"), "after")


FLATTEN_STRUCT_SQL = "SELECT " + ", ".join(f"after.{c} AS {c}" for c in SOURCE_COLUMNS) + \
    " FROM change_envelopes"


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed orders-topic text cast to the lake's numeric types."""
    text = parse_json_payload(spark, tables_dir)
    typed = [f for f in LAKE_ROW.fields if f.name not in ("created_at", "updated_at")]
    return dec.cast_to_schema(text, T.StructType(typed))


def epoch_millis_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation and update times of orders-topic messages as timestamps."""
    text = parse_json_payload(spark, tables_dir)
    times = T.StructType([LAKE_ROW["created_at"], LAKE_ROW["updated_at"]])
    return dec.cast_to_schema(text, times)


def route_to_sinks(records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write good records as typed lake rows and bad ones as dead letters.

    Each record is parsed and classified once, in a single write
    partitioned by route: ``route=good`` holds the typed lake rows with
    their change metadata and message position, ``route=dead`` the dead
    letters with topic, partition, offset, reason and the value as text.
    Returns the two committed parts.
    """
    routed = dec.classify_messages(records, LAKE_ROW, metadata=True)
    flat = routed.select("row.*", F.col("partition").alias("kafka_partition"),
                         F.col("offset").alias("kafka_offset"), "topic", "partition", "offset",
                         "reason", F.col("value_text").alias("value"), "route")
    path = write_version(flat, root, partition_by=["route"])
    spark = records.sparkSession
    written = spark.read.schema(flat.schema).parquet(path)  # either part may be missing
    lake = written.where("route = 'good'").select(*[f.name for f in LAKE_SCHEMA.fields])
    dead = written.where("route = 'dead'").select("topic", "partition", "offset", "reason", "value")
    return lake, dead


def split_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of every non-tombstone orders-topic record, with the reason."""
    records = topic_records(spark, tables_dir).where(F.col("value").isNotNull())
    lake, dead = route_to_sinks(records, new_work_dir(spark, "dead-letters"))
    good = lake.select(
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.lit("good").alias("route"), F.lit(None).cast("string").alias("reason"))
    return good.unionByName(dead.select("partition", "offset", F.lit("dead").alias("route"), "reason"))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and dead orders-topic records counted per reason.

    The records are routed once into the lake and the dead letters, and
    the counts are taken from what was written, as a monitor of the ingest
    would; counting from the written parts also keeps the per-record parse
    out of the aggregation stage.
    """
    records = topic_records(spark, tables_dir).where(F.col("value").isNotNull())
    lake, dead = route_to_sinks(records, new_work_dir(spark, "dead-letter-summary"))
    good = lake.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("good").alias("route"), F.lit(None).cast("string").alias("reason"), "records")
    bad = dead.groupBy("reason").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("dead").alias("route"), "reason", "records")
    return good.where(F.col("records") > 0).unionByName(bad)


def replay_dead_letters(dead: DataFrame, lake: PositionedLake, root: str) -> DataFrame:
    """Repair dead letters, land those that can be read now, and keep the verdict on each.

    The verdicts are written under ``root``, one partition per route, with
    the letters as they were; the returned table is read from there.  Each
    message lands once, however often its letter is replayed.
    """
    spark, judged = dead.sparkSession, judge_again(dead)
    path = write_version(judged, root, partition_by=["route"])
    verdicts = spark.read.schema(judged.schema).parquet(path)
    lake.add_missing(verdicts.where("route = 'good'"))
    return verdicts


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dead letter of the orders topic after repair: recovered as a typed row, or the reason why not."""
    work = new_work_dir(spark, "dead-letter-replay")
    records = topic_records(spark, tables_dir).where(F.col("value").isNotNull())
    _, dead = route_to_sinks(records, f"{work}/ingest")
    lake = PositionedLake(spark, f"{latest_version(spark, f'{work}/ingest')}/route=good")
    verdicts = replay_dead_letters(dead, lake, f"{work}/replay")
    good = F.col("route") == "good"
    return verdicts.select("partition", "offset", good.alias("recovered"), "reason",
                           *[F.when(good, F.col(f"row.{c}")).alias(c) for c in SOURCE_COLUMNS])
