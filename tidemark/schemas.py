"""Schemas and constants of the orders table and its warehouse.

The orders source table has ten columns keyed by ``order_id``.  It is seen
at several stages: as typed source rows, as change envelopes, as flat JSON
messages on a topic, as typed lake rows and as star-schema fact rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the source table, in table order.
SOURCE_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "price",
    "total_amount", "status", "payment_method", "created_at", "updated_at",
]

# Allowed values of the status column (an ENUM in the source table).
STATUS_VALUES = ["pending", "processing", "shipped", "delivered", "cancelled"]

# Longest payment_method text the source table accepts (VARCHAR(50)).
PAYMENT_METHOD_MAX_CHARS = 50

# Column defaults of the source table for omitted insert columns.
DEFAULT_QUANTITY = 1
DEFAULT_STATUS = "pending"

SOURCE_ROW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# The reader schema of a message value: every field as nullable text.
WIRE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

# Typed columns of a landed lake row (without change metadata).
LAKE_ROW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Change metadata kept beside a lake row.
LAKE_METADATA = T.StructType([
    T.StructField("__op", T.StringType()),
    T.StructField("__ts_ms", T.LongType()),
    T.StructField("__deleted", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

LAKE_SCHEMA = T.StructType(LAKE_ROW.fields + LAKE_METADATA.fields)

# Records as a stream reader of a message broker delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_key", T.IntegerType()),
    T.StructField("product_key", T.IntegerType()),
    T.StructField("time_key", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status_key", T.IntegerType()),
    T.StructField("payment_method_key", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Schema of the order notes table, a second captured table.
NOTE_ROW = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
