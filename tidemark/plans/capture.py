"""Capture jobs: change events from snapshots and envelopes, and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.schemas import SOURCE_COLUMNS, TOPIC_RECORD
from tidemark.session import new_work_dir, read_table
from tidemark.sources.topics import publish

# The two snapshot copies of the orders table, as epoch milliseconds.
FIRST_SNAPSHOT_MS = 1_751_328_000_000   # 2025-07-01 00:00:00 UTC
SECOND_SNAPSHOT_MS = 1_767_225_600_000  # 2026-01-01 00:00:00 UTC

CAPTURED_DB_PATTERNS = ["storefront"]
CAPTURED_TABLE_PATTERNS = [r"storefront\.orders"]
TOPIC_PREFIX = "retail"
ORDERS_TOPIC = "retail.storefront.orders"

_COLS = ", ".join(SOURCE_COLUMNS)


def _row_cols(struct: str) -> str:
    return ", ".join(f"{struct}.{c} AS {c}" for c in SOURCE_COLUMNS)


def snapshot_at(spark: SparkSession, tables_dir: str, taken_ms: int) -> DataFrame:
    """The orders snapshot copy taken at ``taken_ms`` (epoch milliseconds)."""
    snaps = read_table(spark, tables_dir, "order_snapshots")
    taken = F.timestamp_add("MILLISECOND", F.lit(taken_ms),
                            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return snaps.where(F.col("taken_at") == taken)


def snapshot_to_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-read events for every row of the 2025-07-01 snapshot."""
    snap = snapshot_at(spark, tables_dir, FIRST_SNAPSHOT_MS)
    return ch.snapshot_to_changes(snap, "storefront", "orders", FIRST_SNAPSHOT_MS)


def diff_to_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net events turning the 2025-07-01 snapshot into the 2026-01-01 one."""
    old = snapshot_at(spark, tables_dir, FIRST_SNAPSHOT_MS)
    new = snapshot_at(spark, tables_dir, SECOND_SNAPSHOT_MS)
    return ch.diff_to_changes(old, new, ["order_id"], SECOND_SNAPSHOT_MS)


def filter_captured_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of the captured table storefront.orders only."""
    return ch.filter_captured_tables(read_table(spark, tables_dir, "change_envelopes"),
                                     CAPTURED_DB_PATTERNS, CAPTURED_TABLE_PATTERNS)


def route_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination topic of every envelope."""
    routed = ch.route_to_topic(read_table(spark, tables_dir, "change_envelopes"), TOPIC_PREFIX)
    return routed.select(F.col("source.db").alias("source_db"),
                         F.col("source.table").alias("source_table"), "op", "ts_ms", "topic")


ROUTE_TO_TOPIC_SQL = """
SELECT source.db AS source_db, source."table" AS source_table, op, ts_ms,
       'retail.' || source.db || '.' || source."table" AS topic
FROM change_envelopes
"""


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The after row of every envelope that has one."""
    return ch.unwrap_envelope(read_table(spark, tables_dir, "change_envelopes"))


UNWRAP_ENVELOPE_SQL = f"""
SELECT {_row_cols('after')} FROM change_envelopes WHERE after IS NOT NULL
"""


def drop_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records without the NULL-valued tombstones."""
    return ch.drop_tombstones(read_table(spark, tables_dir, "change_records"))


DROP_TOMBSTONES_SQL = "SELECT * FROM change_records WHERE value IS NOT NULL"


def rewrite_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row events as flat rows, deletes flagged and kept as their before row."""
    return ch.rewrite_deletes(read_table(spark, tables_dir, "change_envelopes"))


REWRITE_DELETES_SQL = f"""
SELECT {_row_cols('r')}, deleted AS __deleted FROM (
  SELECT CASE WHEN op = 'd' THEN before ELSE after END AS r,
         CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS deleted
  FROM change_envelopes WHERE op IN ('r', 'c', 'u', 'd'))
"""


def add_change_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row events as flat rows with the operation and capture time beside them."""
    return ch.add_change_metadata(read_table(spark, tables_dir, "change_envelopes"), ["op", "ts_ms"])


ADD_CHANGE_METADATA_SQL = f"""
SELECT {_row_cols('r')}, op AS __op, ts_ms AS __ts_ms FROM (
  SELECT CASE WHEN op = 'd' THEN before ELSE after END AS r, op, ts_ms
  FROM change_envelopes WHERE op IN ('r', 'c', 'u', 'd'))
"""


def encode_wire_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with doubles for decimals and epoch milliseconds for times."""
    return ch.encode_wire_types(read_table(spark, tables_dir, "order_snapshots"))


ENCODE_WIRE_TYPES_SQL = """
SELECT epoch_ms(taken_at) AS taken_at, order_id, user_id, product_id, quantity,
       CAST(price AS DOUBLE) AS price, CAST(total_amount AS DOUBLE) AS total_amount,
       status, payment_method, epoch_ms(created_at) AS created_at,
       epoch_ms(updated_at) AS updated_at
FROM order_snapshots
"""


def serialize_json_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2026-01-01 snapshot as plain JSON key and value records."""
    snap = snapshot_at(spark, tables_dir, SECOND_SNAPSHOT_MS).select(*SOURCE_COLUMNS)
    return ch.serialize_json_record(ch.encode_wire_types(snap), ["order_id"])


def capture_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured orders envelopes as the flat keyed messages of their topic."""
    return ch.capture_to_topic(read_table(spark, tables_dir, "change_envelopes"), TOPIC_PREFIX,
                               CAPTURED_DB_PATTERNS, CAPTURED_TABLE_PATTERNS)


def initial_snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2025-07-01 snapshot published to a new orders topic as snapshot-read messages.

    Changes published to the same topic later get offsets after all of these.
    """
    snap = snapshot_at(spark, tables_dir, FIRST_SNAPSHOT_MS)
    messages = ch.snapshot_messages(snap, ORDERS_TOPIC, FIRST_SNAPSHOT_MS)
    path = new_work_dir(spark, "snapshot-topic")
    publish(messages.withColumn("_ts_ms", F.lit(FIRST_SNAPSHOT_MS)), "_ts_ms", path)
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(
        "topic", F.col("key").cast("string"), F.col("value").cast("string"))
