"""Warehouse load jobs: the high-water-mark fact load and its parts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import warehouse as wh
from tidemark.operators.decode import normalize_timestamp as normalize_ts
from tidemark.operators.decode import timestamp_to_date as to_date_op
from tidemark.schemas import FACT_SCHEMA, LAKE_SCHEMA
from tidemark.session import new_work_dir, read_table, table_path
from tidemark.sources.fact_store import ParquetFactTable
from tidemark.sources.lake import lake_scan as scan_lake

# The mark used by the stand-alone filter job: 2025-10-01 06:00:00 UTC.
EXAMPLE_MARK_MICROS = 1_759_298_400_000_000


def dimensions_loader(spark: SparkSession, tables_dir: str) -> Callable[[], wh.Dimensions]:
    """A function that reads the three dimensions only when called."""
    def load() -> wh.Dimensions:
        return wh.Dimensions(
            date=read_table(spark, tables_dir, "dim_date"),
            status=read_table(spark, tables_dir, "dim_order_status"),
            payment=read_table(spark, tables_dir, "dim_payment_method"),
        )
    return load


def lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lake(spark, table_path(tables_dir, "lake_orders"), LAKE_SCHEMA)


@dataclass
class LoadResult:
    """What one incremental load did."""

    mark_micros: int | None
    load_id: str | None
    appended: DataFrame


def incremental_fact_load(spark: SparkSession, lake_rows: DataFrame, target: ParquetFactTable,
                          load_dimensions: Callable[[], wh.Dimensions]) -> LoadResult:
    """Append lake rows created after the target's mark, keys looked up.

    Reads the mark from the target, keeps lake rows strictly after it (all
    rows when it is NULL), and when nothing is new returns without reading
    a dimension or writing.  Updates and deletes are appended like inserts,
    so the fact table keeps the load's well-known limits: rows landing late
    at or before the mark are never loaded and every version of an order
    not yet loaded becomes a row.  An immediate rerun appends nothing.
    """
    mark = target.mark_micros()
    new_rows = wh.filter_after_mark(lake_rows, mark)
    if wh.skip_if_empty(new_rows):
        return LoadResult(mark, None, spark.createDataFrame([], FACT_SCHEMA))
    load_id = target.append(wh.fact_rows(new_rows, load_dimensions()))
    return LoadResult(mark, load_id, target.read_load(load_id))


def seeded_fact_table(spark: SparkSession, tables_dir: str, purpose: str) -> ParquetFactTable:
    """The given fact table, with new loads written to the work folder."""
    return ParquetFactTable(spark, new_work_dir(spark, purpose) + "/fact_orders",
                            base=read_table(spark, tables_dir, "fact_orders"))


# ---------------------------------------------------------------- jobs

def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest creation time already loaded into the fact table."""
    return wh.high_water_mark(read_table(spark, tables_dir, "fact_orders"))


HIGH_WATER_MARK_SQL = "SELECT max(created_at) AS mark FROM fact_orders"


def filter_after_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows created strictly after 2025-10-01 06:00:00 UTC."""
    return wh.filter_after_mark(lake(spark, tables_dir), EXAMPLE_MARK_MICROS)


FILTER_AFTER_MARK_SQL = """
SELECT * FROM lake_orders WHERE created_at > TIMESTAMPTZ '2025-10-01 06:00:00+00'
"""


def skip_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the next load has any new lake rows past the fact mark."""
    mark = wh.mark_micros(read_table(spark, tables_dir, "fact_orders"))
    has_new = not wh.skip_if_empty(wh.filter_after_mark(lake(spark, tables_dir), mark))
    return spark.createDataFrame([(has_new,)], "has_new_rows boolean")


SKIP_IF_EMPTY_SQL = """
SELECT count(*) > 0 AS has_new_rows FROM lake_orders
WHERE (SELECT max(created_at) FROM fact_orders) IS NULL
   OR created_at > (SELECT max(created_at) FROM fact_orders)
"""


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time coerced to a timestamp (a no-op on typed lake rows)."""
    return normalize_ts(lake(spark, tables_dir)).select("order_id", "created_at_ts")


NORMALIZE_TIMESTAMP_SQL = "SELECT order_id, created_at AS created_at_ts FROM lake_orders"


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar date of each lake row's creation time."""
    return to_date_op(lake(spark, tables_dir)).select("order_id", "created_at", "order_date")


TIMESTAMP_TO_DATE_SQL = """
SELECT order_id, created_at, CAST(timezone('UTC', created_at) AS DATE) AS order_date
FROM lake_orders
"""


def join_date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows with the date key of their UTC creation date."""
    return wh.join_date_dim(lake(spark, tables_dir), read_table(spark, tables_dir, "dim_date"))


JOIN_DATE_DIM_SQL = """
SELECT l.*, d.date_key AS time_key
FROM lake_orders l LEFT JOIN dim_date d
  ON CAST(timezone('UTC', l.created_at) AS DATE) = d.full_date
"""


def join_status_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows with the status key of their exact status name."""
    out = wh.join_status_dim(lake(spark, tables_dir), read_table(spark, tables_dir, "dim_order_status"))
    return out.select("order_id", "status", "created_at", "kafka_offset", "status_key")


JOIN_STATUS_DIM_SQL = """
SELECT l.order_id, l.status, l.created_at, l.kafka_offset, s.status_key
FROM lake_orders l LEFT JOIN dim_order_status s ON l.status = s.status_name
"""


def join_payment_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows with the payment-method key of their exact method name."""
    out = wh.join_payment_dim(lake(spark, tables_dir), read_table(spark, tables_dir, "dim_payment_method"))
    return out.select("order_id", "payment_method", "created_at", "kafka_offset", "payment_method_key")


JOIN_PAYMENT_DIM_SQL = """
SELECT l.order_id, l.payment_method, l.created_at, l.kafka_offset, p.payment_method_key
FROM lake_orders l LEFT JOIN dim_payment_method p ON l.payment_method = p.method_name
"""

_FACT_OF_LAKE_SQL = """
SELECT l.order_id, l.user_id AS user_key, l.product_id AS product_key, d.date_key AS time_key,
       l.quantity, l.price, l.total_amount, s.status_key, p.payment_method_key, l.created_at
FROM lake_orders l
LEFT JOIN dim_date d ON CAST(timezone('UTC', l.created_at) AS DATE) = d.full_date
LEFT JOIN dim_order_status s ON l.status = s.status_name
LEFT JOIN dim_payment_method p ON l.payment_method = p.method_name
"""


def project_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake row as fact columns, with all three keys looked up."""
    return wh.fact_rows(lake(spark, tables_dir), dimensions_loader(spark, tables_dir)())


PROJECT_FACT_SQL = _FACT_OF_LAKE_SQL


def incremental_fact_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the next hourly load appends to the fact table."""
    target = seeded_fact_table(spark, tables_dir, "incremental-load")
    return incremental_fact_load(spark, lake(spark, tables_dir), target,
                                 dimensions_loader(spark, tables_dir)).appended


INCREMENTAL_FACT_LOAD_SQL = _FACT_OF_LAKE_SQL + """
WHERE (SELECT max(created_at) FROM fact_orders) IS NULL
   OR l.created_at > (SELECT max(created_at) FROM fact_orders)
"""


def initial_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the whole lake into a fact table that does not exist yet."""
    target = ParquetFactTable(spark, new_work_dir(spark, "initial-load") + "/fact_orders")
    return incremental_fact_load(spark, lake(spark, tables_dir), target,
                                 dimensions_loader(spark, tables_dir)).appended


INITIAL_FACT_LOAD_SQL = _FACT_OF_LAKE_SQL


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake read with the fifteen-column lake schema."""
    return lake(spark, tables_dir)


LAKE_SCAN_SQL = "SELECT * FROM lake_orders"


def merge_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table rebuilt by keyed merge: one row per live lake order."""
    from tidemark.sources.lake import read_version, write_version

    merged = wh.merge_fact_rows(lake(spark, tables_dir), read_table(spark, tables_dir, "fact_orders"),
                                dimensions_loader(spark, tables_dir)())
    path = write_version(merged, new_work_dir(spark, "merged-fact"))
    return read_version(spark, path, FACT_SCHEMA)


MERGE_FACT_LOAD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      updated_at DESC NULLS LAST, __ts_ms DESC NULLS LAST,
      kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST,
      -- remaining ties: the row's own values, as the merge breaks them
      user_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      price DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
      payment_method DESC NULLS LAST, created_at DESC NULLS LAST, __op DESC NULLS LAST,
      __deleted DESC NULLS LAST) AS rn
  FROM lake_orders WHERE order_id IS NOT NULL),
cur AS (SELECT * FROM ranked WHERE rn = 1
        AND NOT coalesce(__deleted = 'true' OR __op = 'd', false)),
d AS (SELECT full_date, min(date_key) AS date_key FROM dim_date GROUP BY 1),
s AS (SELECT status_name, min(status_key) AS status_key FROM dim_order_status GROUP BY 1),
p AS (SELECT method_name, min(payment_method_key) AS payment_method_key FROM dim_payment_method GROUP BY 1)
SELECT c.order_id, c.user_id AS user_key, c.product_id AS product_key, d.date_key AS time_key,
       c.quantity, c.price, c.total_amount, s.status_key, p.payment_method_key, c.created_at
FROM cur c
LEFT JOIN d ON CAST(timezone('UTC', c.created_at) AS DATE) = d.full_date
LEFT JOIN s ON c.status = s.status_name
LEFT JOIN p ON c.payment_method = p.method_name
UNION ALL
SELECT DISTINCT * FROM fact_orders f
WHERE f.order_id IS NULL
   OR f.order_id NOT IN (SELECT order_id FROM lake_orders WHERE order_id IS NOT NULL)
"""
