"""Streaming jobs: each runs a checkpointed query over all available input
(``availableNow``), waits for it, and returns what its sink committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import warehouse as wh
from tidemark.operators.decode import type_messages
from tidemark.operators.state import table_events
from tidemark.plans.load import dimensions_loader, seeded_fact_table
from tidemark.schemas import LAKE_ROW, LAKE_SCHEMA, NOTE_ROW, SOURCE_COLUMNS, TOPIC_RECORD
from tidemark.session import new_work_dir, table_path
from tidemark.sources.fact_store import LOAD_COLUMN, ParquetFactTable
from tidemark.sources.topics import ParquetTopics, change_stream_source as subscribe, parquet_stream
from tidemark.streaming import followups, ingest, stateful, stuck_alerts

ORDERS_TOPIC = "retail.storefront.orders"
NOTES_TOPIC = "retail.storefront.order_notes"


def _topics(tables_dir: str) -> ParquetTopics:
    return ParquetTopics(table_path(tables_dir, "change_records"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def change_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the orders topic, read as a stream from the earliest offsets."""
    work = new_work_dir(spark, "topic-source")
    stream = subscribe(spark, _topics(tables_dir), ORDERS_TOPIC, "earliest")
    _run(ingest.start_parquet_sink(stream, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(TOPIC_RECORD).parquet(f"{work}/out")


def lake_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows streamed into a new Parquet folder, read back after commit."""
    work = new_work_dir(spark, "lake-sink")
    rows = parquet_stream(spark, table_path(tables_dir, "lake_orders"), LAKE_SCHEMA)
    _run(ingest.start_parquet_sink(rows, f"{work}/lake", f"{work}/checkpoint"))
    return spark.read.schema(LAKE_SCHEMA).parquet(f"{work}/lake")


def ingest_orders(spark: SparkSession, tables_dir: str, metadata: bool) -> DataFrame:
    work = new_work_dir(spark, "lake-ingest")
    stream = subscribe(spark, _topics(tables_dir), ORDERS_TOPIC, "earliest")
    _run(ingest.start_lake_ingest(stream, f"{work}/lake", f"{work}/checkpoint", LAKE_ROW, metadata))
    schema = LAKE_SCHEMA if metadata else LAKE_ROW
    return spark.read.schema(schema).parquet(f"{work}/lake")


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders topic landed as typed lake rows, one per message."""
    return ingest_orders(spark, tables_dir, metadata=False)


def stream_ingest_with_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders topic landed with change metadata and message position."""
    return ingest_orders(spark, tables_dir, metadata=True)


def multi_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order-notes topics landed in their own lake folders.

    Each topic has its own schema, folder and checkpoint; the notes lake is
    returned.
    """
    work = new_work_dir(spark, "multi-topic")
    topics = _topics(tables_dir)
    queries = []
    for topic, schema, name in [(ORDERS_TOPIC, LAKE_ROW, "orders"), (NOTES_TOPIC, NOTE_ROW, "order_notes")]:
        stream = subscribe(spark, topics, topic, "earliest")
        queries.append(ingest.start_lake_ingest(stream, f"{work}/{name}", f"{work}/{name}-checkpoint",
                                                schema))
    for q in queries:
        _run(q)
    return spark.read.schema(NOTE_ROW).parquet(f"{work}/order_notes")


DEAD_LETTER = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType())])


def stream_dead_letter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the orders topic written by the streaming ingest."""
    work = new_work_dir(spark, "stream-dead-letters")
    stream = subscribe(spark, _topics(tables_dir), ORDERS_TOPIC, "earliest").where(
        F.col("value").isNotNull())
    _run(ingest.start_dead_letter_ingest(stream, f"{work}/lake", f"{work}/dead", f"{work}/checkpoint"))
    dead = spark.read.schema(DEAD_LETTER).parquet(f"{work}/dead")
    return dead.select("partition", "offset", "reason", "value")


def stream_change_counts_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders-topic messages per hour of publication and operation.

    The query runs in append mode, so each window is written once, when the
    watermark passes it; windows still open when the input ends are read
    from the query's state.
    """
    work = new_work_dir(spark, "windowed-counts")
    stream = subscribe(spark, _topics(tables_dir), ORDERS_TOPIC, "earliest")
    counts = stateful.windowed_change_counts(stream, "1 hour", "7 days")
    _run(ingest.start_parquet_sink(counts, f"{work}/out", f"{work}/checkpoint"))
    closed = spark.read.schema(stateful.WINDOW_COUNTS).parquet(f"{work}/out")
    return closed.unionByName(stateful.open_window_counts(spark, f"{work}/checkpoint"))


def stream_dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct orders-topic message once, with its first delivery time."""
    work = new_work_dir(spark, "dedup")
    stream = subscribe(spark, _topics(tables_dir), ORDERS_TOPIC, "earliest")
    firsts = stateful.first_deliveries(stream, "1 day")
    _run(stateful.start_batch_writer(firsts, f"{work}/out", f"{work}/checkpoint"))
    return stateful.merge_first_deliveries(
        stateful.read_batches(spark, f"{work}/out", stateful.FIRST_DELIVERIES))


LAKE_CURRENT = list(SOURCE_COLUMNS)


def stream_upsert_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed current orders table kept up to date from streamed lake rows."""
    work = new_work_dir(spark, "current-state")
    rows = parquet_stream(spark, table_path(tables_dir, "lake_orders"), LAKE_SCHEMA)
    _run(stateful.start_current_state(rows, f"{work}/state", f"{work}/checkpoint", LAKE_CURRENT))
    return stateful.read_current_state(spark, f"{work}/state", LAKE_CURRENT)


STREAM_END_MS = 1_767_830_400_000  # 2026-01-08 00:00:00 UTC


def _streamed_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "change_envelopes")
    return table_events(parquet_stream(spark, path, spark.read.parquet(path).schema))


def stuck_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each time an order stayed in an unfinished status for over seven days."""
    work = new_work_dir(spark, "stuck-orders")
    events = _streamed_order_events(spark, tables_dir)
    _run(stuck_alerts.start_stuck_alerts(events, f"{work}/alerts", f"{work}/checkpoint"))
    return stuck_alerts.read_stuck_alerts(events, f"{work}/alerts", STREAM_END_MS)


def stream_note_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of an order within 24 hours after each note on it, and the notes that nothing followed."""
    work = new_work_dir(spark, "note-followups")
    records = subscribe(spark, _topics(tables_dir), NOTES_TOPIC, "earliest")
    found = followups.note_followups(type_messages(records, NOTE_ROW, beside=["timestamp"]),
                                     _streamed_order_events(spark, tables_dir))
    _run(ingest.start_parquet_sink(found, f"{work}/out", f"{work}/checkpoint"))
    return followups.read_followups(spark, f"{work}/out", f"{work}/checkpoint")


def start_fact_load_stream(lake_rows: DataFrame, target: ParquetFactTable, load_dimensions,
                           checkpoint: str, trigger: dict | None = None):
    """Run the high-water-mark fact load once per lake micro-batch.

    Each batch's load id is derived from the batch id, and its mark is read
    from the other committed loads, so a replayed batch redoes its own load
    instead of skipping or doubling it.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"S{batch_id:012d}"
        new_rows = wh.filter_after_mark(batch, target.mark_micros(exclude=load_id))
        if wh.skip_if_empty(new_rows):
            return
        target.replace_load(wh.fact_rows(new_rows, load_dimensions()), load_id)

    return (lake_rows.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows the continuous load appended, one load per lake micro-batch."""
    target = seeded_fact_table(spark, tables_dir, "stream-fact-load")
    rows = parquet_stream(spark, table_path(tables_dir, "lake_orders"), LAKE_SCHEMA)
    _run(start_fact_load_stream(rows, target, dimensions_loader(spark, tables_dir),
                                f"{target.root}-checkpoint"))
    return target.read(with_load_id=True).where(F.col(LOAD_COLUMN).isNotNull()).select(*wh.FACT_COLUMNS)



CHANGE_STREAM_SOURCE_SQL = "SELECT * FROM change_records WHERE topic = 'retail.storefront.orders'"

LAKE_STREAM_SINK_SQL = "SELECT * FROM lake_orders"

STREAM_CHANGE_COUNTS_WINDOWED_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_end,
       CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
            THEN json_extract_string(decode(value), '$.__op') END AS op,
       count(*) AS records
FROM change_records WHERE topic = 'retail.storefront.orders' AND value IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_DEDUP_REDELIVERIES_SQL = """
SELECT key, value, min(timestamp) AS first_timestamp
FROM change_records WHERE topic = 'retail.storefront.orders' AND value IS NOT NULL
GROUP BY key, value
"""

STREAM_UPSERT_CURRENT_STATE_SQL = """
SELECT order_id, user_id, product_id, quantity, price, total_amount, status, payment_method,
       created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        updated_at DESC NULLS LAST, __ts_ms DESC NULLS LAST, kafka_partition DESC NULLS LAST,
        kafka_offset DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC NULLS LAST, price DESC NULLS LAST, total_amount DESC NULLS LAST,
        status DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST,
        __op DESC NULLS LAST, __deleted DESC NULLS LAST) AS rn
      FROM lake_orders WHERE order_id IS NOT NULL)
WHERE rn = 1 AND NOT coalesce(__deleted = 'true' OR __op = 'd', false)
"""

STUCK_ORDER_ALERTS_SQL = f"""
WITH ev AS (SELECT DISTINCT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM change_envelopes
            WHERE source.db = 'storefront' AND source."table" = 'orders' AND op IN ('r', 'c', 'u', 'd')),
seen AS (SELECT img.order_id AS order_id, op, img.status AS status, source.ts_ms AS ms,
                struct_pack(a := source.ts_ms, b := source.file, c := source.pos, d := source."row", e := ts_ms, f := op, g := img) AS place
         FROM ev WHERE img.order_id IS NOT NULL AND source.ts_ms IS NOT NULL),
told AS (SELECT *, lag(op) OVER w AS op_before, lag(status) OVER w AS status_before FROM seen
         WINDOW w AS (PARTITION BY order_id ORDER BY place)),
turns AS (SELECT *, lead(ms) OVER (PARTITION BY order_id ORDER BY place) AS left_at FROM told
          WHERE op = 'd' OR op_before IS NULL OR op_before = 'd' OR status IS DISTINCT FROM status_before)
SELECT order_id, status, epoch_ms(ms) AS stuck_since, epoch_ms(ms + 604800000) AS alert_at FROM turns
WHERE op <> 'd' AND coalesce(status NOT IN ('delivered', 'cancelled'), true)
  AND (left_at IS NULL OR left_at > ms + 604800000) AND ms + 604800000 <= {STREAM_END_MS}
"""


def order_notes_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order notes rebuilt from the order-notes topic, honouring deletes.

    Each message is typed with the notes schema; per note the message with
    the latest capture time (then partition and offset) decides, and a
    delete removes the note.
    """
    from tidemark.operators.warehouse import latest_by

    records = (spark.read.schema(TOPIC_RECORD).parquet(table_path(tables_dir, "change_records"))
               .where(F.col("topic") == NOTES_TOPIC))
    typed = type_messages(records, NOTE_ROW, metadata=True).where(F.col("note_id").isNotNull())
    columns = [f.name for f in NOTE_ROW.fields] + ["__op", "__deleted"]
    last = latest_by(typed, ["note_id"], ["__ts_ms", "kafka_partition", "kafka_offset"], columns)
    deleted = (F.col("__deleted") == "true") | (F.col("__op") == "d")
    return last.where(~F.coalesce(deleted, F.lit(False))).select(*[f.name for f in NOTE_ROW.fields])
