"""Audits and reports over topics, the lake and the warehouse.

All of these are grouped aggregates with map-side partial aggregation, so a
hot key (one order holding a large share of the rows) is reduced in every
task before the shuffle.  Spark decides from their size whether to broadcast lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_members, with_json_fields
from tidemark.functions.text import decode_utf8, parse_integer
from tidemark.functions.time import MAX_MICROS, MIN_MICROS, epoch_millis_to_timestamp, timestamp_to_utc_date

MICROS_PER_HOUR = 3_600_000_000
MILLIS_PER_DAY = 86_400_000


def daily_revenue_by_status(fact: DataFrame, dim_date: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Fact rows, distinct orders and revenue per calendar day and status."""
    d = dim_date.select(F.col("date_key").alias("_dk"), "full_date")
    s = dim_status.select(F.col("status_key").alias("_sk"), "status_name")
    j = (fact.join(d, fact["time_key"] == d["_dk"], "left")
         .join(s, fact["status_key"] == s["_sk"], "left"))
    return j.groupBy("full_date", "status_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"))


def payment_method_mix(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Fact rows, revenue and share of all rows per payment method name."""
    p = dim_payment.select(F.col("payment_method_key").alias("_pk"), "method_name")
    j = fact.join(p, fact["payment_method_key"] == p["_pk"], "left")
    total = fact.select(F.count(F.lit(1))).scalar()
    return j.groupBy("method_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").alias("revenue"),
    ).withColumn("share", F.col("fact_rows") / total)


def revenue_by_user(fact: DataFrame) -> DataFrame:
    """Fact rows, distinct orders, revenue and first and last creation per user."""
    return fact.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"))


def fact_duplicates(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys stored more than once, with their row and distinct-row counts.

    Rows are first counted per distinct row (all columns, NULL = NULL), then
    per key, so both steps combine partial counts before shuffling.
    """
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key).agg(F.sum("_n").alias("fact_rows"),
                                     F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("fact_rows") > 1))


def lost_late_rows(lake: DataFrame, fact: DataFrame, mark_micros: int | None,
                   key: str = "order_id") -> DataFrame:
    """Lake keys the mark-based load can never load.

    Rows at or before the mark whose key has no fact row; per key the
    latest such creation time, the row count and ``tie`` or ``late``.
    """
    if mark_micros is None:
        return lake.sparkSession.createDataFrame(
            [], "order_id bigint, created_at timestamp, lake_rows bigint, reason string")
    mark = F.timestamp_micros(F.lit(mark_micros).cast("bigint"))
    loaded = fact.where(F.col(key).isNotNull()).select(key).distinct()
    late = (lake.where(F.col(key).isNotNull() & (F.col("created_at") <= mark))
            .groupBy(key).agg(F.max("created_at").alias("created_at"),
                              F.count(F.lit(1)).alias("lake_rows"))
            .join(loaded, key, "left_anti"))
    return late.select(key, "created_at", "lake_rows",
                       F.when(F.col("created_at") == mark, "tie").otherwise("late").alias("reason"))


def unmatched_dimension_values(lake: DataFrame, dim_date: DataFrame, dim_status: DataFrame,
                               dim_payment: DataFrame) -> DataFrame:
    """Lake values that no dimension row matches, with their row counts."""
    rows = lake.where(F.col("order_id").isNotNull())

    def unmatched(dim: str, value: Column, names: DataFrame) -> DataFrame:
        counts = (rows.select(value.alias("value")).where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count(F.lit(1)).alias("lake_rows")))
        return counts.join(names.select(F.col("_name").alias("value")).distinct(),
                           "value", "left_anti").select(F.lit(dim).alias("dim"), "value", "lake_rows")

    day = F.date_format(timestamp_to_utc_date(F.col("created_at")), "yyyy-MM-dd")
    dates = dim_date.select(F.date_format("full_date", "yyyy-MM-dd").alias("_name"))
    return (unmatched("date", day, dates)
            .unionByName(unmatched("status", F.col("status"),
                                   dim_status.select(F.col("status_name").alias("_name"))))
            .unionByName(unmatched("payment", F.col("payment_method"),
                                   dim_payment.select(F.col("method_name").alias("_name")))))


def top_keys(records: DataFrame, n: int = 10, key_field: str = "order_id") -> DataFrame:
    """The ``n`` message keys with most records, ties to the smaller key.

    Counting is a partial aggregate; only each task's top ``n`` reach the
    final ordering.
    """
    keyed = with_json_fields(records.where(F.col("key").isNotNull() & F.col("value").isNotNull()),
                             decode_utf8(F.col("key")),
                             T.StructType([T.StructField(key_field, T.StringType())]), keep=[])
    ids = keyed.select(parse_integer(F.col(key_field), "bigint").alias(key_field))
    counts = (ids.where(F.col(key_field).isNotNull()).groupBy(key_field)
              .agg(F.count(F.lit(1)).alias("records")))
    top = counts.orderBy(F.col("records").desc(), F.col(key_field).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col(key_field).asc()))
    return top.select(rank.cast("int").alias("rank"), key_field, "records")


def topic_offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, missing and repeated offsets."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum("_n").alias("records"), F.count("offset").alias("distinct_offsets"))
    return agg.select(
        "topic", "partition", "first_offset", "last_offset", "records", "distinct_offsets",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("records") - F.col("distinct_offsets")).alias("repeated_rows"))


SCHEMA_CHANGE = T.StructType([
    T.StructField("databaseName", T.StringType()),
    T.StructField("ddl", T.StringType()),
    T.StructField("position", T.StringType()),
])


def schema_change_log(records: DataFrame) -> DataFrame:
    """Readable log of schema-change records, one row per message position."""
    once = records.dropDuplicates(["partition", "offset"])
    parsed = with_json_fields(once, decode_utf8(F.col("value")), SCHEMA_CHANGE,
                              keep=["partition", "offset"], prefix="_")
    position = with_json_fields(parsed, F.col("_position"),
                                T.StructType([T.StructField("ts_sec", T.StringType())]),
                                keep=["partition", "offset", "_databaseName", "_ddl"], prefix="_p_")
    ddl = F.col("_ddl")
    return position.select(
        "partition", "offset",
        epoch_millis_to_timestamp(parse_integer(F.col("_p_ts_sec"), "bigint").cast("decimal(38,0)") * 1000).alias("change_time"),
        F.col("_databaseName").alias("database_name"),
        ddl.alias("ddl"),
        F.coalesce(F.regexp_count(ddl, F.lit("(?i)ADD COLUMN")), F.lit(0)).cast("int").alias("added_columns"))


def consecutive_gaps(times: DataFrame, column: str, min_gap_ms: int) -> DataFrame:
    """Pairs of consecutive distinct times more than ``min_gap_ms`` apart.

    Times are epoch milliseconds.  Each day's times find their successor
    within the day; the last time of a day takes the first time of the next
    non-empty day from a per-day summary, whose size is bounded by the
    calendar.  No step sorts all times in one task.
    """
    t = times.select(F.col(column).alias("t")).where(F.col("t").between(MIN_MICROS // 1000, MAX_MICROS // 1000)).distinct()
    t = t.withColumn("_day", F.floor(F.col("t") / MILLIS_PER_DAY))
    within = t.withColumn("_next", F.lead("t").over(Window.partitionBy("_day").orderBy("t")))
    days = t.groupBy("_day").agg(F.min("t").alias("_first"))
    following = days.select("_day", F.lead("_first").over(Window.orderBy("_day")).alias("_next_day_first"))
    joined = within.join(following, "_day", "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    gaps = joined.select(F.col("t").alias("start"), nxt.alias("end")).where(
        F.col("end").isNotNull() & ((F.col("end") - F.col("start")) > min_gap_ms))
    return gaps.select(
        F.timestamp_millis("start").alias("gap_start"), F.timestamp_millis("end").alias("gap_end"),
        ((F.col("end") - F.col("start")) / 3_600_000.0).alias("gap_hours"))


def heartbeat_gaps(records: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Periods with no heartbeat for more than ``min_gap_hours``."""
    parsed = with_json_fields(records, decode_utf8(F.col("value")),
                              T.StructType([T.StructField("ts_ms", T.StringType())]), keep=[])
    times = parsed.select(parse_integer(F.col("ts_ms"), "bigint").alias("ts_ms"))
    return consecutive_gaps(times, "ts_ms", int(min_gap_hours * 3_600_000))


def approx_distinct_per_day(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct orders per UTC day of update (HyperLogLog++)."""
    rows = lake.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    return rows.groupBy(timestamp_to_utc_date(F.col("updated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lake_rows"),
        F.approx_count_distinct("order_id", rsd).alias("orders"))


def dedupe_redeliveries(lake: DataFrame, content: Sequence[str],
                        position: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """One row per distinct change content, from its earliest delivery.

    Rows equal in ``content`` (NULL = NULL) are one change; the one with
    the smallest position (NULL first) is kept.  Grouping by the content
    spreads a hot key's distinct changes over many tasks.
    """
    pos = F.struct(*[F.col(p) for p in position])
    first = (lake.where(F.col("order_id").isNotNull())
             .groupBy(*content).agg(F.min(pos).alias("_pos")))
    return first.select(*content, *[F.col(f"_pos.{p}").alias(p) for p in position])


def late_captures(lake: DataFrame, threshold_ms: int) -> DataFrame:
    """Per UTC day of change: rows, rows captured more than ``threshold_ms``
    after the change, and the largest capture lag.

    A change captured later than the load interval may land after the
    hourly load has moved the mark past its creation time, which is how
    rows get lost; this report shows how often that risk arises.
    """
    rows = lake.where(F.col("updated_at").isNotNull() & F.col("__ts_ms").isNotNull())
    lag = F.col("__ts_ms") - F.unix_millis("updated_at")
    return rows.groupBy(timestamp_to_utc_date(F.col("updated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lake_rows"),
        F.count(F.when(lag > threshold_ms, True)).alias("late_rows"),
        F.max(lag).alias("max_lag_ms"))


def field_drift(records: DataFrame, read: Sequence[str]) -> DataFrame:
    """Every top-level member name that messages carry, against the names the ingest reads.

    Returns field, is_read, messages, first_seen and last_seen.  A name that
    a message repeats counts once for it; names in ``read`` that no message
    carries have 0 messages.  Values that are no JSON object are ignored.
    """
    names = F.array_distinct(F.transform(json_members(decode_utf8(F.col("value"))), lambda m: m.key))
    seen = records.select(F.explode(names).alias("field"), F.lit(1).alias("n"), "timestamp")
    expected = records.sparkSession.createDataFrame([(name, 0, None) for name in read], seen.schema)
    return seen.unionByName(expected).groupBy("field").agg(
        F.sum("n").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).select(
        "field", F.col("field").isin(list(read)).alias("is_read"), "messages", "first_seen", "last_seen")


def cohort_retention(facts: DataFrame, user: str = "user_key", at: str = "created_at") -> DataFrame:
    """Of the users whose first order fell into a month, the share that ordered again in each later month.

    Each task reduces its rows to one small set of months per user before the
    shuffle, so neither very busy users nor repeated rows matter and the fact
    table is never joined to itself.  Months are in UTC; rows without a user
    or a time don't count.
    """
    day = timestamp_to_utc_date(F.col(at))
    months = facts.where(F.col(user).isNotNull() & F.col(at).isNotNull()).groupBy(user).agg(
        F.collect_set((F.year(day) * 12 + F.month(day) - 1).cast("int")).alias("months"))
    seen = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = seen.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first month: one row for each pair of months is left here.
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_users", cohort).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"), "months_after",
        "active_users", "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def daily_user_summaries(facts: DataFrame, user: str = "user_key", at: str = "created_at", lg_size: int = 14) -> DataFrame:
    """One row per UTC day with orders: day, fact_rows and ``users``, a sketch of who ordered.

    Sketches can be merged, so these rows answer questions about any range
    of days (see :func:`active_users`).  A sketch has at most about
    2 ** ``lg_size`` bytes; with 14 the estimate is within 1 % or so.
    """
    rows = facts.where(F.col(user).isNotNull() & F.col(at).isNotNull())
    return rows.groupBy(timestamp_to_utc_date(F.col(at)).alias("day")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.hll_sketch_agg(user, lg_size).alias("users"))


def active_users(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (start, end: dates, both included) with fact_rows and the estimated number of different users.

    Each range merges the sketches of its days; ranges without orders give 0.
    """
    asked = ranges.select("start", "end").distinct()
    days = asked.select("start", "end", F.explode(F.sequence("start", "end")).alias("day"))
    merged = days.join(summaries, "day").groupBy("start", "end").agg(
        F.sum("fact_rows").alias("fact_rows"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    return ranges.join(merged, ["start", "end"], "left").fillna(0, ["fact_rows", "users"])
