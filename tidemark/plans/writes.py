"""Write-request jobs: inserts and updates under the table's column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import rules
from tidemark.plans.capture import SECOND_SNAPSHOT_MS, snapshot_at
from tidemark.plans.load import dimensions_loader, incremental_fact_load, lake, seeded_fact_table
from tidemark.schemas import SOURCE_COLUMNS, STATUS_VALUES
from tidemark.session import new_work_dir, read_table
from tidemark.sources.lake import read_version, write_version

_INSERT_COLS = ["insert_id", "order_id", "user_id", "product_id", "quantity", "price",
                "status", "payment_method", "created_at", "updated_at"]


def defaulted_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert requests with defaults filled, ``now`` being their receive time."""
    inserts = read_table(spark, tables_dir, "order_inserts")
    return rules.apply_defaults(inserts, rules.received_wallclock())


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert requests with omitted columns set to the table defaults."""
    return defaulted_inserts(spark, tables_dir).select(*_INSERT_COLS)


_DEFAULTS_CTE = """
d AS (SELECT insert_id, batch_id, order_id, user_id, product_id,
             CASE WHEN list_contains(given, 'quantity') THEN quantity ELSE 1 END AS quantity,
             price,
             CASE WHEN list_contains(given, 'status') THEN status ELSE 'pending' END AS status,
             payment_method,
             CASE WHEN list_contains(given, 'created_at') THEN created_at
                  ELSE timezone('UTC', received_at) END AS created_at,
             timezone('UTC', received_at) AS updated_at, received_at
      FROM order_inserts)"""

APPLY_DEFAULTS_SQL = f"WITH {_DEFAULTS_CTE} SELECT {', '.join(_INSERT_COLS)} FROM d"


def compute_generated_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored total of every insert request, exactly in decimal."""
    return rules.compute_generated_column(defaulted_inserts(spark, tables_dir)).select(
        "insert_id", "quantity", "price", "total_amount")


_TOTAL_CTE = _DEFAULTS_CTE + """,
t AS (SELECT *, CASE WHEN abs(CAST(quantity AS DECIMAL(38,2)) * price) <= 9999999999.99
                     THEN CAST(CAST(quantity AS DECIMAL(38,2)) * price AS DECIMAL(12,2)) END
                  AS total_amount FROM d)"""

COMPUTE_GENERATED_COLUMN_SQL = f"WITH {_TOTAL_CTE} SELECT insert_id, quantity, price, total_amount FROM t"


def validated_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.validate_constraints(rules.compute_generated_column(defaulted_inserts(spark, tables_dir)))


def validate_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every insert request's verdict and the rules it breaks."""
    return validated_inserts(spark, tables_dir).select("insert_id", "valid", "reasons")


_STATUS_LIST = ", ".join(f"'{s}'" for s in STATUS_VALUES)

VALIDATE_CONSTRAINTS_SQL = f"""
WITH {_TOTAL_CTE},
dup AS (SELECT batch_id, order_id FROM t WHERE order_id IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1),
r AS (SELECT t.insert_id, list_filter([
        CASE WHEN user_id IS NULL THEN 'user_id_null' END,
        CASE WHEN product_id IS NULL THEN 'product_id_null' END,
        CASE WHEN price IS NULL THEN 'price_null' END,
        CASE WHEN abs(price) > 99999999.99 THEN 'price_range' END,
        CASE WHEN status IS NOT NULL AND status NOT IN ({_STATUS_LIST}) THEN 'status_value' END,
        CASE WHEN length(payment_method) > 50 THEN 'payment_method_length' END,
        CASE WHEN quantity IS NOT NULL AND price IS NOT NULL AND total_amount IS NULL
             THEN 'total_overflow' END,
        CASE WHEN dup.order_id IS NOT NULL THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS reasons
      FROM t LEFT JOIN dup ON t.batch_id = dup.batch_id AND t.order_id = dup.order_id)
SELECT insert_id, len(reasons) = 0 AS valid, reasons FROM r
"""


def assign_sequence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New order ids for insert requests that gave none."""
    inserts = read_table(spark, tables_dir, "order_inserts").where(F.col("order_id").isNull())
    start = read_table(spark, tables_dir, "order_snapshots").select(
        (F.max("order_id") + 1).alias("s")).scalar()
    return rules.assign_sequence_keys(inserts, ["received_at", "insert_id"], start).select(
        "insert_id", "order_id")


ASSIGN_SEQUENCE_KEYS_SQL = """
SELECT insert_id,
       (SELECT max(order_id) + 1 FROM order_snapshots)
         + row_number() OVER (ORDER BY received_at, insert_id) - 1 AS order_id
FROM order_inserts WHERE order_id IS NULL
"""


def touch_on_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2026-01-01 table after applying every keyed update request."""
    table = snapshot_at(spark, tables_dir, SECOND_SNAPSHOT_MS).select(*SOURCE_COLUMNS)
    return rules.touch_on_update(table, read_table(spark, tables_dir, "order_updates"))


def quarantine_invalid_lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows checked against the table rules; only valid ones go on to the fact load."""
    checked = rules.check_lake_rows(lake(spark, tables_dir))
    path = write_version(checked, new_work_dir(spark, "lake-checked"), partition_by=["valid"])
    # Invalid rows land in valid=false (the quarantine), valid ones in valid=true.
    back = spark.read.schema(checked.schema).parquet(path)
    incremental_fact_load(spark, back.where("valid"), seeded_fact_table(spark, tables_dir, "valid-rows"),
                          dimensions_loader(spark, tables_dir))
    return back.select("order_id", "kafka_partition", "kafka_offset",
                       F.col("valid").cast("boolean").alias("valid"), "reasons")


QUARANTINE_INVALID_LAKE_ROWS_SQL = f"""
SELECT order_id, kafka_partition, kafka_offset, len(reasons) = 0 AS valid, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN user_id IS NULL THEN 'user_id_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN created_at IS NULL THEN 'created_at_null' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ({_STATUS_LIST}) THEN 'status_value' END,
    CASE WHEN length(payment_method) > 50 THEN 'payment_method_length' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM lake_orders)
"""


def apply_order_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2026-01-01 table after all insert and update requests, plus rejections.

    The resulting table is written as a new version and the rejected
    requests, with their reasons, beside it; the output lists the table's
    rows (kind 'row') and every rejected request (kind 'rejected').
    """
    table = snapshot_at(spark, tables_dir, SECOND_SNAPSHOT_MS).select(*SOURCE_COLUMNS)
    final, rejected = rules.apply_writes(table, read_table(spark, tables_dir, "order_inserts"),
                                         read_table(spark, tables_dir, "order_updates"))
    path = write_version(final, new_work_dir(spark, "orders-after-writes"))
    rejected = read_version(spark, write_version(rejected, new_work_dir(spark, "rejected-writes")), rejected.schema)
    rows = read_version(spark, path).select(
        F.lit("row").alias("kind"), F.lit(None).cast("bigint").alias("request_id"), *SOURCE_COLUMNS)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in final.schema.fields
             if f.name != "order_id"]
    rej = rejected.select(F.lit("rejected").alias("kind"), "request_id", "order_id", *nulls)
    return rows.unionByName(rej)
