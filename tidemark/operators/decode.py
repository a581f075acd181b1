"""Decode topic records into typed rows, and route undecodable ones aside.

These operators are stateless projections and filters, so they run
unchanged on batch and streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import CORRUPT_FIELD, with_json_fields
from tidemark.functions.text import decode_utf8, parse_by_type, parse_integer
from tidemark.functions.time import timestamp_to_utc_date, to_timestamp_utc
from tidemark.schemas import LAKE_ROW, WIRE_TEXT
from tidemark.session import checkpointed


def decode_value(records: DataFrame, column: str = "value",
                 alias: str = "json_str", keep: Sequence[str] = ()) -> DataFrame:
    """Turn message bytes into UTF-8 text, dropping the other columns."""
    return records.select(*keep, decode_utf8(F.col(column)).alias(alias))


def parse_json_payload(df: DataFrame, column: str = "json_str",
                       schema: T.StructType = WIRE_TEXT,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Parse message text against an all-text reader schema.

    Returns ``keep`` plus one text column per schema field.  NULL, empty,
    malformed and non-object text give NULL in every field.
    """
    parsed = with_json_fields(df, F.col(column), schema, keep=list(keep))
    return parsed.select(*keep, *[f.name for f in schema.fields])


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift a struct's fields to columns; a NULL struct gives NULL fields."""
    return df.select(*keep, f"{column}.*")


def cast_columns(schema: T.StructType, prefix: str = "") -> list[Column]:
    """Columns parsing text column ``prefix + name`` into each field's type."""
    return [parse_by_type(F.col(prefix + f.name), f.dataType).alias(f.name)
            for f in schema.fields]


def cast_to_schema(df: DataFrame, schema: T.StructType = LAKE_ROW,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cast text columns to ``schema``; bad values become NULL, never errors.

    The result never depends on the session's strict-cast setting.
    """
    return df.select(*keep, *cast_columns(schema))


def normalize_timestamp(df: DataFrame, column: str = "created_at",
                        alias: str = "created_at_ts") -> DataFrame:
    """Add ``alias``: ``column`` coerced to an instant (no-op on timestamps)."""
    return df.withColumn(alias, to_timestamp_utc(F.col(column), df.schema[column].dataType))


def timestamp_to_date(df: DataFrame, column: str = "created_at",
                      alias: str = "order_date") -> DataFrame:
    """Add ``alias``: the UTC calendar date of ``column``."""
    return df.withColumn(alias, timestamp_to_utc_date(F.col(column)))


def _text_schema(schema: T.StructType, extra: Sequence[str] = ()) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                        + [T.StructField(n, T.StringType()) for n in extra])


METADATA_FIELDS = ("__op", "__ts_ms", "__deleted")


def type_messages(records: DataFrame, schema: T.StructType = LAKE_ROW,
                  metadata: bool = False, beside: Sequence[str] = ()) -> DataFrame:
    """Decode, parse and type each record's value: one row per record.

    With ``metadata`` the change operation, capture time and delete flag
    members and the record's partition and offset are kept beside the row
    as ``__op``, ``__ts_ms``, ``__deleted``, ``kafka_partition`` and
    ``kafka_offset``.  Without it, the record's columns named in ``beside``
    are kept.
    """
    extra = METADATA_FIELDS if metadata else ()
    keep = ["partition", "offset"] if metadata else list(beside)
    text = with_json_fields(records, decode_utf8(F.col("value")), _text_schema(schema, extra),
                            keep=keep, prefix="_t_")
    typed = [parse_by_type(F.col(f"_t_{f.name}"), f.dataType).alias(f.name) for f in schema.fields]
    if not metadata:
        return text.select(*typed, *beside)
    return text.select(
        *typed,
        F.col("_t___op").alias("__op"),
        parse_integer(F.col("_t___ts_ms"), "bigint").alias("__ts_ms"),
        F.col("_t___deleted").alias("__deleted"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )


def classify_messages(records: DataFrame, schema: T.StructType = LAKE_ROW,
                      key_field: str = "order_id", metadata: bool = False) -> DataFrame:
    """Route each record to ``good`` or ``dead`` with the first failing reason.

    Reasons, in order: ``no_key`` (NULL message key), ``empty`` (value empty
    or white space), ``malformed`` (not a JSON object), ``no_order_id`` (the
    key field is missing, null or unreadable) and ``bad_cast`` (a present,
    non-null field turns NULL when typed).  Returns the record columns, the
    typed fields under ``row`` (with the change metadata members when
    ``metadata``), the value text, ``route`` and ``reason``.

    Filter on ``route`` only after materializing the result (a write or a
    cache): a filter pushed below the parse would repeat it per condition.
    """
    extra = METADATA_FIELDS if metadata else ()
    text = with_json_fields(records.select("*", decode_utf8(F.col("value")).alias("_value_text")),
                            F.col("_value_text"), _text_schema(schema, extra), prefix="_t_")
    typed = text.select("*", *[parse_by_type(F.col(f"_t_{f.name}"), f.dataType).alias(f"_v_{f.name}")
                               for f in schema.fields])
    bad_cast = F.lit(False)
    for f in schema.fields:
        if f.name != key_field:
            bad_cast = bad_cast | (F.col(f"_t_{f.name}").isNotNull() & F.col(f"_v_{f.name}").isNull())
    reason = (F.when(F.col("key").isNull(), "no_key")
              .when(F.col("_value_text").rlike(r"^\s*$"), "empty")
              .when(F.col(f"_t_{CORRUPT_FIELD}").isNotNull(), "malformed")
              .when(F.col(f"_v_{key_field}").isNull(), f"no_{key_field}")
              .when(bad_cast, "bad_cast"))
    meta = []
    if metadata:
        meta = [F.col("_t___op").alias("__op"),
                parse_integer(F.col("_t___ts_ms"), "bigint").alias("__ts_ms"),
                F.col("_t___deleted").alias("__deleted")]
    out = typed.select(
        *records.columns,
        F.struct(*[F.col(f"_v_{f.name}").alias(f.name) for f in schema.fields], *meta).alias("row"),
        F.col("_value_text").alias("value_text"),
        reason.alias("reason"))
    return out.select(*records.columns, "row", "value_text",
                      F.when(F.col("reason").isNull(), "good").otherwise("dead").alias("route"),
                      "reason")


def split_dead_letters(records: DataFrame, schema: T.StructType = LAKE_ROW,
                       key_field: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Split records into typed good rows and dead letters with a reason.

    Good plus dead rows equal the input.  Dead letters keep topic,
    partition, offset, reason and the value as text.  The classification is
    checkpointed once (in the session's checkpoint folder), so both parts
    read it instead of parsing every record again.
    """
    routed = checkpointed(classify_messages(records, schema, key_field))
    good = routed.where(F.col("route") == "good").select("row.*")
    dead = routed.where(F.col("route") == "dead").select(
        "topic", "partition", "offset", "reason", F.col("value_text").alias("value"))
    return good, dead
