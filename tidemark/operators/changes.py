"""Change-event operators: from table snapshots to keyed JSON messages.

Change envelopes carry ``before`` and ``after`` row images, an operation
(``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete, ``t``
truncate), a ``source`` struct naming the database and table, and the
capture time ``ts_ms``.  These operators build envelopes from snapshots,
keep the captured tables, unwrap them into flat rows and encode those as
messages.  All but :func:`diff_to_changes` are per-row projections and run
on streams as well as batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_object
from tidemark.functions.time import ntz_to_epoch_millis
from tidemark.schemas import SOURCE_COLUMNS

ROW_OPS = ["r", "c", "u", "d"]


def _row_struct(df: DataFrame, columns: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in columns])


def snapshot_to_changes(table: DataFrame, db: str, table_name: str, ts_ms: int,
                        columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """One snapshot-read (``op='r'``) event per row of ``table``."""
    after = _row_struct(table, columns)
    row_type = table.select(after.alias("a")).schema["a"].dataType
    return table.select(
        F.lit(None).cast(row_type).alias("before"),
        after.alias("after"),
        F.lit(db).alias("db"),
        F.lit(table_name).alias("tbl"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )


def rows_differ(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any column differs between two row prefixes, NULL = NULL."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return ~same


def diff_to_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ts_ms: int,
                    columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Net insert, update and delete events turning ``old`` into ``new``.

    Both sides are keyed by ``keys`` (unique per side).  One full outer
    join on the keys gives ``c`` for keys only in ``new``, ``d`` for keys
    only in ``old`` and ``u`` where some column differs (NULL equals NULL);
    equal rows give no event.  Applying the events to ``old`` gives ``new``.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_in_new"))
    cond = [o[f"o_{k}"] == n[f"n_{k}"] for k in keys]
    joined = o.join(n, cond, "full")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    op = (F.when(in_old & in_new, F.when(rows_differ("o_", "n_", columns), "u"))
          .when(in_new, "c").when(in_old, "d"))
    before = F.when(in_old, _row_struct(joined, columns, "o_"))
    after = F.when(in_new, _row_struct(joined, columns, "n_"))
    key_cols = [F.coalesce(F.col(f"o_{k}"), F.col(f"n_{k}")).alias(k) for k in keys]
    return (joined.select(*key_cols, op.alias("op"), before.alias("before"), after.alias("after"),
                          F.lit(ts_ms).cast("bigint").alias("ts_ms"))
            .where(F.col("op").isNotNull()))


def full_match_any(value: Column, patterns: Sequence[str]) -> Column:
    """True when ``value`` matches one of the regular expressions in full."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | value.rlike(rf"\A(?:{p})\z")
    return value.isNotNull() & cond


def filter_captured_tables(events: DataFrame, db_patterns: Sequence[str],
                           table_patterns: Sequence[str]) -> DataFrame:
    """Keep events whose ``db`` and ``db.table`` fully match the patterns."""
    db = F.col("source.db")
    qualified = F.concat(db, F.lit("."), F.col("source.table"))
    return events.where(full_match_any(db, db_patterns) & full_match_any(qualified, table_patterns))


def topic_name(prefix: str, db: Column, table: Column) -> Column:
    """Destination topic ``prefix.db.table``, names kept as they are."""
    return F.concat(F.lit(prefix), F.lit("."), db, F.lit("."), table)


def route_to_topic(events: DataFrame, prefix: str) -> DataFrame:
    """Add ``topic``: ``prefix.db.table`` from the event's source."""
    return events.withColumn("topic", topic_name(prefix, F.col("source.db"), F.col("source.table")))


def unwrap_envelope(events: DataFrame) -> DataFrame:
    """Replace each envelope by its after row; events without one vanish."""
    return events.where(F.col("after").isNotNull()).select("after.*")


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Remove the NULL-valued records that follow deletes."""
    return records.where(F.col("value").isNotNull())


def change_row(op: Column | None = None) -> Column:
    """The row an event stands for: ``before`` for deletes, else ``after``."""
    op = F.col("op") if op is None else op
    return F.when(op == "d", F.col("before")).otherwise(F.col("after"))


def rewrite_deletes(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deletes become their before row with ``__deleted='true'``.

    Other row events give their after row with ``__deleted='false'``;
    truncates carry no row and give nothing.
    """
    rows = events.where(F.col("op").isin(ROW_OPS))
    return rows.select(*keep, change_row().alias("_row"),
                       F.when(F.col("op") == "d", "true").otherwise("false").alias("__deleted")
                       ).select(*keep, "_row.*", "__deleted")


def add_change_metadata(events: DataFrame, fields: Sequence[str] = ("op", "ts_ms"),
                        prefix: str = "__") -> DataFrame:
    """Unwrap row events and copy envelope ``fields`` as prefixed columns."""
    rows = events.where(F.col("op").isin(ROW_OPS))
    return rows.select(change_row().alias("_row"),
                       *[F.col(f).alias(prefix + f) for f in fields]
                       ).select("_row.*", *[prefix + f for f in fields])


def _wire_columns(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = ntz_to_epoch_millis(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        out.append(c.alias(f.name))
    return out


def encode_wire_types(df: DataFrame) -> DataFrame:
    """Convert columns to the types messages carry, driven by the schema.

    Decimals become the nearest double; zone-less times become epoch
    milliseconds reading the wall-clock time as UTC (rounded down), and
    instants their epoch milliseconds.  Other columns pass unchanged.
    """
    return df.select(*_wire_columns(df))


def serialize_json_record(rows: DataFrame, keys: Sequence[str],
                          keep: Sequence[str] = ()) -> DataFrame:
    """Plain JSON ``key`` of the key columns and ``value`` of all columns.

    No schema wrapper is added and NULLs are written as ``null``.
    """
    value_cols = [c for c in rows.columns if c not in keep]
    return rows.select(*keep, json_object(*keys).alias("key"),
                       json_object(*value_cols).alias("value"))


def capture_to_topic(events: DataFrame, prefix: str, db_patterns: Sequence[str],
                     table_patterns: Sequence[str], keys: Sequence[str] = ("order_id",),
                     columns: Sequence[str] = SOURCE_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Turn captured envelopes into flat keyed JSON messages per topic.

    Keeps the captured tables, unwraps each row event (deletes as their
    before row), adds ``__op``, ``__ts_ms`` and ``__deleted``, encodes
    decimals and times as messages carry them and serializes key and value.
    Truncates are dropped and no NULL-valued record is produced.  Columns
    in ``keep`` are carried beside the message unchanged.
    """
    kept = route_to_topic(filter_captured_tables(events, db_patterns, table_patterns), prefix)
    rows = kept.where(F.col("op").isin(ROW_OPS)).select(
        *keep, "topic", change_row().alias("_row"),
        F.col("op").alias("__op"), F.col("ts_ms").alias("__ts_ms"),
        F.when(F.col("op") == "d", "true").otherwise("false").alias("__deleted"))
    flat = rows.select(*keep, "topic", *[F.col(f"_row.{c}").alias(c) for c in columns],
                       "__op", "__ts_ms", "__deleted")
    body = flat.drop(*keep, "topic")
    encoded = flat.select(*keep, "topic", *_wire_columns(body))
    return serialize_json_record(encoded, keys, keep=[*keep, "topic"])


def snapshot_messages(table: DataFrame, topic: str, ts_ms: int,
                      keys: Sequence[str] = ("order_id",),
                      columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Snapshot-read messages (``__op='r'``) for every row of ``table``."""
    flat = table.select(*columns, F.lit("r").alias("__op"),
                        F.lit(ts_ms).cast("bigint").alias("__ts_ms"),
                        F.lit("false").alias("__deleted"))
    out = serialize_json_record(encode_wire_types(flat), keys)
    return out.select(F.lit(topic).alias("topic"), "key", "value")
