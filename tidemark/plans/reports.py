"""Monitoring and reporting jobs over topics, the lake and the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audits as au
from tidemark.operators import warehouse as wh
from tidemark.plans.load import lake
from tidemark.schemas import SOURCE_COLUMNS
from tidemark.session import new_work_dir, read_table
from tidemark.sources.lake import read_version, write_version

ORDERS_TOPIC = "retail.storefront.orders"
HEARTBEAT_TOPIC = "__heartbeat.retail"
SCHEMA_TOPIC = "retail"
FIRST_DAY, LAST_DAY = date(2025, 1, 1), date(2026, 1, 8)
WINDOW_DAYS = (1, 7, 30, 90)


def daily_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, orders and revenue per day and order status."""
    return au.daily_revenue_by_status(read_table(spark, tables_dir, "fact_orders"),
                                      read_table(spark, tables_dir, "dim_date"),
                                      read_table(spark, tables_dir, "dim_order_status"))


DAILY_REVENUE_BY_STATUS_SQL = """
SELECT d.full_date, s.status_name, count(*) AS fact_rows, count(DISTINCT f.order_id) AS orders,
       sum(f.total_amount) AS revenue
FROM fact_orders f
LEFT JOIN dim_date d ON d.date_key = f.time_key
LEFT JOIN dim_order_status s ON s.status_key = f.status_key
GROUP BY 1, 2
"""


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, revenue and row share per payment method."""
    return au.payment_method_mix(read_table(spark, tables_dir, "fact_orders"),
                                 read_table(spark, tables_dir, "dim_payment_method"))


PAYMENT_METHOD_MIX_SQL = """
SELECT p.method_name, count(*) AS fact_rows, sum(f.total_amount) AS revenue,
       count(*) / (SELECT count(*) FROM fact_orders) AS share
FROM fact_orders f LEFT JOIN dim_payment_method p ON p.payment_method_key = f.payment_method_key
GROUP BY 1
"""


def warehouse_revenue_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, orders, revenue and first and last order time per user."""
    return au.revenue_by_user(read_table(spark, tables_dir, "fact_orders"))


WAREHOUSE_REVENUE_BY_USER_SQL = """
SELECT user_key, count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
       sum(total_amount) AS revenue, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM fact_orders GROUP BY 1
"""


def fact_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the append-only load stored more than once."""
    return au.fact_duplicates(read_table(spark, tables_dir, "fact_orders"))


FACT_DUPLICATE_AUDIT_SQL = """
SELECT order_id, sum(n) AS fact_rows, count(*) AS distinct_rows
FROM (SELECT order_id, user_key, product_key, time_key, quantity, price, total_amount,
             status_key, payment_method_key, created_at, count(*) AS n
      FROM fact_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(n) > 1
"""


def lost_late_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake orders created at or before the mark that the fact table lacks."""
    fact = read_table(spark, tables_dir, "fact_orders")
    return au.lost_late_rows(lake(spark, tables_dir), fact, wh.mark_micros(fact))


LOST_LATE_ROWS_AUDIT_SQL = """
WITH m AS (SELECT max(created_at) AS mark FROM fact_orders)
SELECT l.order_id, max(l.created_at) AS created_at, count(*) AS lake_rows,
       CASE WHEN max(l.created_at) = (SELECT mark FROM m) THEN 'tie' ELSE 'late' END AS reason
FROM lake_orders l
WHERE l.order_id IS NOT NULL AND l.created_at <= (SELECT mark FROM m)
  AND l.order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)
GROUP BY l.order_id
"""


def unmatched_dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake values that the load would turn into NULL dimension keys."""
    return au.unmatched_dimension_values(lake(spark, tables_dir),
                                         read_table(spark, tables_dir, "dim_date"),
                                         read_table(spark, tables_dir, "dim_order_status"),
                                         read_table(spark, tables_dir, "dim_payment_method"))


UNMATCHED_DIMENSION_VALUES_SQL = """
WITH l AS (SELECT * FROM lake_orders WHERE order_id IS NOT NULL)
SELECT 'date' AS dim, strftime(CAST(timezone('UTC', created_at) AS DATE), '%Y-%m-%d') AS value,
       count(*) AS lake_rows
FROM l WHERE created_at IS NOT NULL
  AND CAST(timezone('UTC', created_at) AS DATE) NOT IN (SELECT full_date FROM dim_date)
GROUP BY 2
UNION ALL
SELECT 'status', status, count(*) FROM l
WHERE status IS NOT NULL AND status NOT IN (SELECT status_name FROM dim_order_status) GROUP BY 2
UNION ALL
SELECT 'payment', payment_method, count(*) FROM l
WHERE payment_method IS NOT NULL AND payment_method NOT IN (SELECT method_name FROM dim_payment_method)
GROUP BY 2
"""


def top_changed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten orders with the most change messages."""
    records = read_table(spark, tables_dir, "change_records").where(F.col("topic") == ORDERS_TOPIC)
    return au.top_keys(records, 10)


TOP_CHANGED_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, order_id) AS INTEGER) AS rank, order_id, records
FROM (SELECT CAST(json_extract_string(decode(key), '$.order_id') AS BIGINT) AS order_id,
             count(*) AS records
      FROM change_records
      WHERE topic = 'retail.storefront.orders' AND key IS NOT NULL AND value IS NOT NULL
      GROUP BY 1 HAVING order_id IS NOT NULL)
ORDER BY records DESC, order_id LIMIT 10
"""


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated offsets per topic partition."""
    return au.topic_offset_audit(read_table(spark, tables_dir, "change_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM change_records GROUP BY 1, 2
"""


def schema_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published schema changes as a readable log."""
    records = read_table(spark, tables_dir, "change_records").where(F.col("topic") == SCHEMA_TOPIC)
    return au.schema_change_log(records)


SCHEMA_CHANGE_LOG_SQL = """
SELECT "partition", "offset",
       timezone('UTC', make_timestamp(CAST(json_extract(v, '$.position.ts_sec') AS BIGINT) * 1000000)) AS change_time,
       json_extract_string(v, '$.databaseName') AS database_name,
       json_extract_string(v, '$.ddl') AS ddl,
       CAST(coalesce(len(regexp_extract_all(json_extract_string(v, '$.ddl'), '(?i)ADD COLUMN')), 0)
            AS INTEGER) AS added_columns
FROM (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v
      FROM change_records WHERE topic = 'retail')
"""


def heartbeat_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than six hours without a capture heartbeat."""
    records = read_table(spark, tables_dir, "change_records").where(F.col("topic") == HEARTBEAT_TOPIC)
    return au.heartbeat_gaps(records, 6.0)


HEARTBEAT_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT CAST(json_extract(decode(value), '$.ts_ms') AS BIGINT) AS ts
           FROM change_records WHERE topic = '__heartbeat.retail' AND value IS NOT NULL
             AND json_valid(decode(value))),
n AS (SELECT ts, lead(ts) OVER (ORDER BY ts) AS nxt FROM t WHERE ts IS NOT NULL)
SELECT timezone('UTC', make_timestamp(ts * 1000)) AS gap_start,
       timezone('UTC', make_timestamp(nxt * 1000)) AS gap_end,
       (nxt - ts) / 3600000.0 AS gap_hours
FROM n WHERE nxt - ts > 6 * 3600000
"""


def approx_distinct_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct orders changed per UTC day."""
    return au.approx_distinct_per_day(lake(spark, tables_dir))


DEDUPE_CONTENT = ["order_id", "user_id", "product_id", "quantity", "price", "total_amount",
                  "status", "payment_method", "created_at", "updated_at", "__op", "__ts_ms",
                  "__deleted"]


def dedupe_redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake changes once each, from their earliest delivery."""
    return au.dedupe_redeliveries(lake(spark, tables_dir), DEDUPE_CONTENT)


DEDUPE_REDELIVERED_CHANGES_SQL = f"""
SELECT {", ".join(DEDUPE_CONTENT)}, kafka_partition, kafka_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(DEDUPE_CONTENT)}
                               ORDER BY kafka_partition NULLS FIRST, kafka_offset NULLS FIRST) AS rn
  FROM lake_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
"""


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, lake rows captured more than an hour (the load interval) after the change."""
    return au.late_captures(lake(spark, tables_dir), 3_600_000)


LATE_CAPTURE_REPORT_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS lake_rows,
       count(*) FILTER (WHERE __ts_ms - epoch_ms(updated_at) > 3600000) AS late_rows,
       max(__ts_ms - epoch_ms(updated_at)) AS max_lag_ms
FROM lake_orders WHERE updated_at IS NOT NULL AND __ts_ms IS NOT NULL
GROUP BY 1
"""


def message_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that order messages carry against the ten that the ingest reads."""
    records = read_table(spark, tables_dir, "change_records").where(F.col("topic") == ORDERS_TOPIC)
    return au.field_drift(records, SOURCE_COLUMNS)


MESSAGE_FIELD_DRIFT_SQL = f"""
WITH m AS (SELECT timestamp, list_distinct(json_keys(decode(value))) AS names FROM change_records
           WHERE topic = '{ORDERS_TOPIC}' AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
seen AS (SELECT unnest(names) AS field, timestamp FROM m),
expected AS (SELECT unnest({SOURCE_COLUMNS}) AS field)
SELECT coalesce(e.field, s.field) AS field, e.field IS NOT NULL AS is_read, count(s.field) AS messages,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM expected e FULL JOIN seen s ON e.field = s.field GROUP BY 1, 2
"""


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By month of users' first order, the share that ordered again in each later month."""
    return au.cohort_retention(read_table(spark, tables_dir, "fact_orders"))


USER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_key, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
           FROM fact_orders WHERE user_key IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT user_key, min(month) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM m JOIN c USING (user_key) JOIN n USING (cohort_month) GROUP BY 1, 2
"""


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, how many different users ordered in the 1, 7, 30 and 90 days up to it."""
    path = write_version(au.daily_user_summaries(read_table(spark, tables_dir, "fact_orders")), new_work_dir(spark, "daily-users"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY))).alias("end"))
    ranges = days.select("end", F.explode(F.array(*map(F.lit, WINDOW_DAYS))).alias("window_days")).withColumn(
        "start", F.date_sub("end", F.col("window_days") - 1))
    found = au.active_users(read_version(spark, path), ranges)
    return found.select(F.col("end").alias("day"), "window_days", "fact_rows", "users")
