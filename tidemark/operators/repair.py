"""Repair messages that are wrong only in form, and judge them again."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_members
from tidemark.functions.time import to_timestamp_utc
from tidemark.operators.decode import METADATA_FIELDS, classify_messages
from tidemark.schemas import LAKE_ROW

UTC_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def _member(name: str) -> Column:
    """Text of the member ``name``, or else of the first one spelled so in other letter cases."""
    members = F.col("_members")
    exact = F.filter(members, lambda m: m.key == name)
    alike = F.filter(members, lambda m: F.translate(m.key, string.ascii_uppercase, string.ascii_lowercase) == name.lower())
    return F.when(F.size(exact) > 0, F.element_at(exact, -1)).otherwise(F.get(alike, F.lit(0))).value


def _epoch_millis(text: Column) -> Column:
    """A UTC time such as 2025-03-01T10:00:00Z as epoch milliseconds; any other text unchanged."""
    millis = F.unix_millis(to_timestamp_utc(F.when(text.rlike(UTC_TIME), text), T.StringType())).cast("string")
    return F.coalesce(millis, text)


def repair_values(records: DataFrame, schema: T.StructType = LAKE_ROW) -> DataFrame:
    """``records`` with each ``value`` (bytes or text) rewritten as a flat JSON object of the expected members.

    An object in the member ``payload`` stands for the whole message, names
    may differ in the case of A-Z, and times may be ISO text in UTC.  Values
    are not changed otherwise.  A value that is no JSON object stays as it is.
    """
    text = F.col("value").cast("string")
    opened = records.withColumn("_members", F.coalesce(json_members(text, "payload"), json_members(text)))
    fields = [(_epoch_millis(_member(f.name)) if isinstance(f.dataType, T.TimestampType) else _member(f.name)).alias(f.name)
              for f in schema.fields]
    whole = F.to_json(F.struct(*fields, *[_member(name).alias(name) for name in METADATA_FIELDS]))
    value = F.when(F.col("_members").isNotNull(), whole).otherwise(text).cast("binary")
    return opened.withColumn("value", value).select(*records.columns)


def judge_again(dead: DataFrame, schema: T.StructType = LAKE_ROW) -> DataFrame:
    """Dead letters (topic, partition, offset, value) after repair, with ``route``, ``reason`` and the typed ``row``.

    The rules are those of :func:`classify_messages`, but a missing key is no
    fault.  ``value`` is the repaired message and ``original`` the dead letter.
    """
    letters = dead.select("topic", "partition", "offset", F.col("value").alias("original"), "value", F.lit(b"").alias("key"))
    return classify_messages(repair_values(letters, schema), schema).drop("key", "value_text")
