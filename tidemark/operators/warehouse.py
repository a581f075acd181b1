"""Warehouse loading: high-water mark, dimension lookups and fact rows.

The fact table is append-only and loaded incrementally: each load takes the
lake rows created strictly after the largest ``created_at`` already loaded
(the mark), looks up the date, status and payment-method keys and appends
the projected rows.  Lookups are left joins that never drop a row; a name
held by several dimension rows multiplies the row, as a plain join does.
Spark decides from their size whether to broadcast the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_to_utc_date
from tidemark.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class Dimensions:
    """The three lookup dimensions of the orders fact table."""

    date: DataFrame
    status: DataFrame
    payment: DataFrame


def high_water_mark(fact: DataFrame, column: str = "created_at") -> DataFrame:
    """One row, ``mark``: the largest non-NULL ``column`` (NULL if none)."""
    return fact.agg(F.max(column).alias("mark"))


def mark_micros(fact: DataFrame, column: str = "created_at") -> int | None:
    """The mark as epoch microseconds, the only value sent to the driver.

    Microseconds avoid any time-zone conversion of a Python ``datetime``.
    """
    return fact.agg(F.max(F.unix_micros(F.col(column)))).first()[0]


def micros_to_datetime(micros: int | None) -> datetime | None:
    """UTC ``datetime`` of epoch microseconds, for messages and logs."""
    if micros is None:
        return None
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)


def mark_literal(micros: int) -> Column:
    """The mark as a timestamp literal that Spark can push into scans."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


DATE_PARTITION = "created_date"


def filter_after_mark(df: DataFrame, mark: int | None, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` is strictly after ``mark`` (epoch micros).

    Ties and NULL times are dropped.  A NULL mark keeps every row, NULL
    times included.  The comparison is against a literal, so the filter
    reaches the Parquet scan and skips row groups; on a lake partitioned by
    ``created_date`` (UTC) older date folders are not even listed.
    """
    if mark is None:
        return df
    kept = df.where(F.col(column) > mark_literal(mark))
    if DATE_PARTITION in df.columns:
        # A lake partitioned by creation date only lists the dates from the mark's on.
        mark_date = datetime.fromtimestamp(mark // 1_000_000, tz=timezone.utc).date()
        kept = kept.where(F.col(DATE_PARTITION) >= F.lit(mark_date))
    return kept


def skip_if_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row; reads at most one row to decide."""
    return df.isEmpty()


def join_date_dim(df: DataFrame, dim_date: DataFrame, column: str = "created_at",
                  key: str = "time_key") -> DataFrame:
    """Add ``key``: the date key of the UTC calendar date of ``column``."""
    dim = dim_date.select(F.col("date_key").alias(key), F.col("full_date").alias("_full_date"))
    with_day = df.withColumn("_day", timestamp_to_utc_date(F.col(column)))
    return with_day.join(dim, with_day["_day"] == dim["_full_date"], "left").drop("_day", "_full_date")


def _lookup(df: DataFrame, dim: DataFrame, value: str, name: str, key: str) -> DataFrame:
    side = dim.select(F.col(key), F.col(name).alias("_name"))
    return df.join(side, df[value] == side["_name"], "left").drop("_name")


def join_status_dim(df: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Add ``status_key`` where ``status`` equals ``status_name`` exactly."""
    return _lookup(df, dim_status, "status", "status_name", "status_key")


def join_payment_dim(df: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Add ``payment_method_key`` where ``payment_method`` equals ``method_name``."""
    return _lookup(df, dim_payment, "payment_method", "method_name", "payment_method_key")


def project_fact(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Rename and cast looked-up lake rows to the ten fact columns."""
    return df.select(
        *keep,
        F.col("order_id").cast("bigint"),
        F.col("user_id").cast("int").alias("user_key"),
        F.col("product_id").cast("int").alias("product_key"),
        F.col("time_key").cast("int"),
        F.col("quantity").cast("int"),
        F.col("price").cast("double"),
        F.col("total_amount").cast("double"),
        F.col("status_key").cast("int"),
        F.col("payment_method_key").cast("int"),
        F.col("created_at"),
    )


def fact_rows(lake: DataFrame, dims: Dimensions, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Fact rows of lake rows: the three lookups, then the projection."""
    looked_up = join_payment_dim(join_status_dim(join_date_dim(lake, dims.date), dims.status),
                                 dims.payment)
    return project_fact(looked_up, keep)


def unique_name_dims(dims: Dimensions) -> Dimensions:
    """Dimensions where a name held by several rows keeps only its smallest key."""
    def smallest(dim: DataFrame, name: str, key: str) -> DataFrame:
        return dim.groupBy(name).agg(F.min(key).alias(key))

    return Dimensions(
        date=dims.date.groupBy("full_date").agg(F.min("date_key").alias("date_key")),
        status=smallest(dims.status, "status_name", "status_key"),
        payment=smallest(dims.payment, "method_name", "payment_method_key"),
    )


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row that sorts last by ``order``.

    NULLs sort first.  Remaining ties are broken by the row's own values so
    the result is repeatable.  This is an aggregate with map-side partial
    aggregation, so a hot key is reduced before it is shuffled.
    """
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order],
                        *[F.col(c) for c in columns])
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_last"))
            .select(*[F.col(k) for k in key],
                    *[F.col(f"_last.{c}").alias(c) for c in columns if c not in key]))


LAKE_ORDER = ["updated_at", "__ts_ms", "kafka_partition", "kafka_offset"]


def current_lake_rows(lake: DataFrame) -> DataFrame:
    """The current row of each live order in the lake.

    Per ``order_id`` the row that sorts last by updated_at, __ts_ms,
    kafka_partition and kafka_offset (NULL first) decides; the order is gone
    when that row is a delete.
    """
    cols = [c for c in lake.columns if c != "order_id"]
    last = latest_by(lake.where(F.col("order_id").isNotNull()), ["order_id"], LAKE_ORDER,
                     ["order_id"] + cols)
    deleted = (F.col("__deleted") == "true") | (F.col("__op") == "d")
    return last.where(~F.coalesce(deleted, F.lit(False)))


def merge_fact_rows(lake: DataFrame, fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact table holding one row per live lake order, safe to recompute.

    Live lake orders get one fact row from their current row, with a name
    held by several dimension rows taking its smallest key.  Orders of the
    old fact table with no lake row keep their rows, exact repeats removed.
    """
    current = current_lake_rows(lake)
    merged = fact_rows(current, unique_name_dims(dims))
    lake_keys = lake.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    old = fact.select(*FACT_COLUMNS)
    # Rows without an order id match no lake order; keep them out of the shuffle.
    kept = (old.where(F.col("order_id").isNotNull()).join(lake_keys, "order_id", "left_anti")
            .unionByName(old.where(F.col("order_id").isNull())).distinct())
    return merged.unionByName(kept)


HOUR_MICROS = 3_600_000_000


def replay_hourly_loads(lake: DataFrame, mark0: int | None, dims: Dimensions,
                        first_hour: int, last_hour: int) -> DataFrame:
    """Rows each hourly load would have appended as the lake filled.

    Loads run at every hour boundary from ``first_hour`` to ``last_hour``
    (epoch microseconds, inclusive); the load at H sees lake rows that
    arrived before H (``__ts_ms``, else ``updated_at``; rows with neither
    are always visible).  Because the mark only grows, the mark a load
    reads is the largest of ``mark0`` and every creation time that arrived
    before the previous boundary, so each row is appended at most once, by
    the first load that sees it, and only if it was created after that
    load's mark.  While the mark is still NULL every load appends every
    visible row.  The per-hour summary has one row per boundary, a size set
    by the parameters, not by the data.
    """
    spark = lake.sparkSession
    arrival = F.coalesce(F.col("__ts_ms") * 1000, F.unix_micros("updated_at"))
    first_run = F.greatest(F.lit(first_hour),
                           (F.floor(arrival / HOUR_MICROS) + 1) * HOUR_MICROS).cast("bigint")
    rows = (lake.withColumn("_run", F.coalesce(first_run, F.lit(first_hour)))
            .where(F.col("_run") <= last_hour)
            .withColumn("_created", F.unix_micros("created_at")))
    hours = spark.range(0, (last_hour - first_hour) // HOUR_MICROS + 1).select(
        (F.lit(first_hour) + F.col("id") * HOUR_MICROS).alias("_run"))
    latest = rows.groupBy("_run").agg(F.max("_created").alias("_latest"))
    seen = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    marks = (hours.join(latest, "_run", "left")
             .select("_run", F.max("_latest").over(seen).alias("_seen")))
    mark = F.greatest(F.lit(mark0).cast("bigint"), F.col("_seen")) if mark0 is not None else F.col("_seen")
    # One row per hour boundary of the replay: bounded by the parameters.
    marks = F.broadcast(marks.select("_run", mark.alias("_mark")))
    with_mark = rows.join(marks, "_run")
    appended = with_mark.where(F.col("_mark").isNotNull() & (F.col("_created") > F.col("_mark")))
    unmarked_runs = marks.where(F.col("_mark").isNull()).select(F.col("_run").alias("_load"))
    reloads = rows.join(F.broadcast(unmarked_runs), F.col("_run") <= F.col("_load"))
    loaded = (appended.withColumn("_load", F.col("_run")).drop("_mark")
              .unionByName(reloads))
    return fact_rows(loaded, dims, keep=[F.timestamp_micros("_load").alias("load_hour")])


def extend_dimensions(lake: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dimensions extended with the values the lake needs; keys kept.

    Dates: every day from the earliest to the latest UTC creation date that
    the date dimension lacks, keyed ``yyyymmdd``.  Status and payment: each
    distinct lake text with no row of exactly that name, keyed from the
    current largest key on, in ascending binary order of the text.
    """
    from tidemark.functions.time import date_key
    from tidemark.operators.rules import assign_sequence_keys

    days = lake.select(timestamp_to_utc_date(F.col("created_at")).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = days.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    new_days = calendar.join(dims.date.select("full_date"), "full_date", "left_anti")
    date = dims.date.select("date_key", "full_date").unionByName(
        new_days.select(date_key(F.col("full_date")).alias("date_key"), "full_date"))

    def extend(dim: DataFrame, value: str, name: str, key: str) -> DataFrame:
        texts = lake.select(F.col(value).alias(name)).where(F.col(name).isNotNull()).distinct()
        new = texts.join(dim.select(name), name, "left_anti")
        start = dim.select(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()
        keyed = assign_sequence_keys(new, [name], start, id_column=key)
        return dim.select(key, name).unionByName(keyed.select(F.col(key).cast("int").alias(key), name))

    return (date, extend(dims.status, "status", "status_name", "status_key"),
            extend(dims.payment, "payment_method", "method_name", "payment_method_key"))
