"""Lake and warehouse maintenance jobs: partitioning, compaction,
dimension upkeep, load replay, recovery and the end-to-end pipeline."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_to_utc_date
from tidemark.operators import changes as ch
from tidemark.operators import warehouse as wh
from tidemark.plans.capture import CAPTURED_DB_PATTERNS, CAPTURED_TABLE_PATTERNS, TOPIC_PREFIX
from tidemark.plans.load import (
    LoadResult, dimensions_loader, incremental_fact_load, lake, seeded_fact_table,
)
from tidemark.schemas import LAKE_ROW, LAKE_SCHEMA
from tidemark.session import new_work_dir, read_table, table_path
from tidemark.sources.fact_store import ParquetFactTable
from tidemark.sources.lake import read_version, write_version
from tidemark.sources.topics import ParquetTopics, change_stream_source, publish
from tidemark.streaming import ingest

# Target size of compacted lake files.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Hourly loads replayed: 2025-10-01 07:00:00 to 2026-01-09 00:00:00 UTC.
REPLAY_FIRST_HOUR = 1_759_302_000_000_000
REPLAY_LAST_HOUR = 1_767_916_800_000_000


def partition_by_date(lake_rows: DataFrame, root: str) -> str:
    """Write the lake as a new version with one folder per UTC creation date."""
    dated = lake_rows.withColumn("created_date", timestamp_to_utc_date(F.col("created_at")))
    # Range partitioning on the date and then the row's position keeps each date's
    # rows in few tasks (so few files per folder) while a very busy date is
    # still split over several tasks.
    ranged = dated.repartitionByRange("created_date", "order_id", "kafka_partition", "kafka_offset")
    return write_version(ranged, root, partition_by=["created_date"])


def lake_partition_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake rewritten with one partition per creation date, read back."""
    path = partition_by_date(lake(spark, tables_dir), new_work_dir(spark, "lake-by-date"))
    back = read_version(spark, path)
    return back.select(*[f.name for f in LAKE_SCHEMA.fields], F.col("created_date").cast("date"))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file listing only)."""
    sizes = spark.read.format("binaryFile").load(path).select(F.sum("length"))
    return sizes.first()[0] or 0


def compact(spark: SparkSession, source_path: str, root: str,
            target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the committed rows of ``source_path`` into files of about ``target_bytes``.

    The copy is a new version in a new folder; the source, which may be a
    streaming sink's folder, is never touched, and readers move to the copy
    only once it is committed.
    """
    files = max(1, math.ceil(stored_bytes(spark, source_path) / target_bytes))
    rows = spark.read.schema(LAKE_SCHEMA).parquet(source_path)
    return write_version(rows.coalesce(files), root)


def lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake compacted into files of about 128 MB, read back."""
    path = compact(spark, table_path(tables_dir, "lake_orders"), new_work_dir(spark, "lake-compact"))
    return read_version(spark, path, LAKE_SCHEMA)


def build_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, status and payment dimensions extended with the lake's values."""
    dims = dimensions_loader(spark, tables_dir)()
    date, status, payment = wh.extend_dimensions(lake(spark, tables_dir), dims)
    work = new_work_dir(spark, "dimensions")
    paths = {name: write_version(df, f"{work}/{name}")
             for name, df in [("dim_date", date), ("dim_order_status", status),
                              ("dim_payment_method", payment)]}
    return (read_version(spark, paths["dim_date"]).select(
                F.lit("date").alias("dim"), F.col("date_key").alias("key"),
                F.date_format("full_date", "yyyy-MM-dd").alias("name"))
            .unionByName(read_version(spark, paths["dim_order_status"]).select(
                F.lit("status").alias("dim"), F.col("status_key").alias("key"),
                F.col("status_name").alias("name")))
            .unionByName(read_version(spark, paths["dim_payment_method"]).select(
                F.lit("payment").alias("dim"), F.col("payment_method_key").alias("key"),
                F.col("method_name").alias("name"))))


def scheduled_load_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each hourly load appended while the lake filled, by load hour."""
    mark0 = wh.mark_micros(read_table(spark, tables_dir, "fact_orders"))
    return wh.replay_hourly_loads(lake(spark, tables_dir), mark0, dimensions_loader(spark, tables_dir)(),
                                  REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR)


def recover_and_retry(spark: SparkSession, lake_rows: DataFrame, target: ParquetFactTable,
                      tables_dir: str) -> LoadResult:
    """Retry the fact load after an append that failed part-way.

    Loads without a commit marker are never read, so the mark comes from
    committed loads only and the retry appends every row the failed load
    did not commit, without doubling those it did.
    """
    return incremental_fact_load(spark, lake_rows, target, dimensions_loader(spark, tables_dir))


def cdc_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes carried end to end: published, landed, then loaded past the mark."""
    work = new_work_dir(spark, "cdc-to-warehouse")
    envelopes = read_table(spark, tables_dir, "change_envelopes")
    messages = ch.capture_to_topic(envelopes.withColumn("_ts_ms", F.col("ts_ms")), TOPIC_PREFIX,
                                   CAPTURED_DB_PATTERNS, CAPTURED_TABLE_PATTERNS, keep=["_ts_ms"])
    publish(messages, "_ts_ms", f"{work}/topics")
    stream = change_stream_source(spark, ParquetTopics(f"{work}/topics"), "retail.storefront.orders")
    query = ingest.start_lake_ingest(stream, f"{work}/lake", f"{work}/lake-checkpoint", LAKE_ROW, True)
    query.awaitTermination()
    target = seeded_fact_table(spark, tables_dir, "cdc-fact")
    landed = spark.read.schema(LAKE_SCHEMA).parquet(f"{work}/lake")
    return incremental_fact_load(spark, landed, target, dimensions_loader(spark, tables_dir)).appended


LAKE_PARTITION_BY_DATE_SQL = """
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS created_date FROM lake_orders
"""

LAKE_COMPACTION_SQL = "SELECT * FROM lake_orders"

BUILD_DIMENSIONS_SQL = """
WITH l AS (SELECT * FROM lake_orders),
days AS (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', created_at) AS DATE)),
                                            max(CAST(timezone('UTC', created_at) AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS full_date
         FROM l WHERE created_at IS NOT NULL HAVING count(*) > 0),
new_days AS (SELECT full_date FROM days WHERE full_date NOT IN (SELECT full_date FROM dim_date)),
new_status AS (SELECT DISTINCT status AS name FROM l WHERE status IS NOT NULL
               AND status NOT IN (SELECT status_name FROM dim_order_status)),
new_payment AS (SELECT DISTINCT payment_method AS name FROM l WHERE payment_method IS NOT NULL
                AND payment_method NOT IN (SELECT method_name FROM dim_payment_method))
SELECT 'date' AS dim, date_key AS key, strftime(full_date, '%Y-%m-%d') AS name FROM dim_date
UNION ALL
SELECT 'date', CAST(strftime(full_date, '%Y%m%d') AS INTEGER), strftime(full_date, '%Y-%m-%d') FROM new_days
UNION ALL
SELECT 'status', status_key, status_name FROM dim_order_status
UNION ALL
SELECT 'status', CAST((SELECT coalesce(max(status_key), 0) FROM dim_order_status)
                      + row_number() OVER (ORDER BY name) AS INTEGER), name FROM new_status
UNION ALL
SELECT 'payment', payment_method_key, method_name FROM dim_payment_method
UNION ALL
SELECT 'payment', CAST((SELECT coalesce(max(payment_method_key), 0) FROM dim_payment_method)
                       + row_number() OVER (ORDER BY name) AS INTEGER), name FROM new_payment
"""

CDC_TO_WAREHOUSE_SQL = """
WITH e AS (SELECT CASE WHEN op = 'd' THEN before ELSE after END AS r
           FROM change_envelopes
           WHERE source.db = 'storefront' AND source.db || '.' || source."table" = 'storefront.orders'
             AND op IN ('r', 'c', 'u', 'd')),
c AS (SELECT r.order_id, r.user_id, r.product_id, r.quantity,
             CAST(r.price AS DOUBLE) AS price, CAST(r.total_amount AS DOUBLE) AS total_amount,
             r.status, r.payment_method,
             make_timestamp(epoch_ms(r.created_at) * 1000) AS created_at FROM e)
SELECT c.order_id, c.user_id AS user_key, c.product_id AS product_key, d.date_key AS time_key,
       c.quantity, c.price, c.total_amount, s.status_key, p.payment_method_key,
       timezone('UTC', c.created_at) AS created_at
FROM c
LEFT JOIN dim_date d ON CAST(c.created_at AS DATE) = d.full_date
LEFT JOIN dim_order_status s ON c.status = s.status_name
LEFT JOIN dim_payment_method p ON c.payment_method = p.method_name
WHERE (SELECT max(created_at) FROM fact_orders) IS NULL
   OR timezone('UTC', c.created_at) > (SELECT max(created_at) FROM fact_orders)
"""
