"""Table state along time: what a row looked like at a moment, and how many rows stood where on each day.

Both work on keyed row events as :func:`tidemark.operators.state.table_events` gives them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_to_utc_date
from tidemark.operators.sequence import range_chunks, running_last


def with_state_at(rows: DataFrame, events: DataFrame, columns: Sequence[str], at: str = "created_at",
                  key: str = "order_id", state: str = "order_state") -> DataFrame:
    """Each of ``rows`` beside the state that its ``key`` had in the table at the instant ``at``.

    The last event at or before that instant decides: ``state`` is ``live``,
    ``deleted`` (``columns`` then come from the deleted row) or ``unknown``
    if there is none, or if the key or the instant is NULL.  Every row comes
    back exactly once.

    Rows and events are sorted together by key and time and the last event
    is carried forward, so nothing is joined per key and a key with very
    many events is spread over tasks.
    """
    inner = [f"_c{i}" for i in range(len(rows.columns))]
    asked = rows.select(F.col(key).alias("_key"), F.unix_micros(at).alias("_at"), F.struct(
        *[F.col(f"`{c}`").alias(i) for c, i in zip(rows.columns, inner)]).alias("_row"))
    change = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    told = events.where(F.col(f"_{key}").isNotNull()).select(
        F.col(f"_{key}").alias("_key"), (F.col("source.ts_ms") * 1000).alias("_at"), F.col("_order"),
        F.struct("op", *[change[c].alias(c) for c in columns]).alias("_event"))
    # At one instant events come first, so a row sees what happened in its own millisecond.
    both = told.withColumn("_asks", F.lit(0)).unionByName(
        asked.where("_key IS NOT NULL AND _at IS NOT NULL").withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    order = ["_at", "_asks", "_order"]
    found = running_last(range_chunks(both, ["_key"], order), ["_key"], order, {"_last": F.col("_event")})
    unplaced = asked.where("_key IS NULL OR _at IS NULL").select("_row", F.lit(None).cast(found.schema["_last"].dataType).alias("_last"))
    name = F.when(F.col("_last").isNull(), "unknown").when(F.col("_last.op") == "d", "deleted").otherwise("live")
    return found.where("_asks = 1").select("_row", "_last").unionByName(unplaced).select(
        *[F.col(f"_row.{i}").alias(c) for c, i in zip(rows.columns, inner)], name.alias(state), *[F.col(f"_last.{c}") for c in columns])


def daily_backlog(events: DataFrame, first_day: date, last_day: date, group: str = "status",
                  amount: str = "total_amount", key: str = "order_id") -> DataFrame:
    """For each UTC day and ``group``, the rows in the table at the day's end and the sum of their ``amount``.

    Each key keeps the last event of each day.  It adds to its group on that
    day and takes itself away on the day of its next event; running sums of
    these few changes give all days, so no row is copied to every day.
    Returns day, ``group``, orders and ``amount``, for days and groups with rows.
    """
    day = timestamp_to_utc_date(F.timestamp_millis("source.ts_ms"))
    daily = events.where(F.col(f"_{key}").isNotNull()).select(f"_{key}", day.alias("day"), "op", "after", "_order").where(
        F.col("day") <= F.lit(last_day)).groupBy(f"_{key}", "day").agg(
        F.max_by(F.struct("op", F.col(f"after.{group}").alias("group"), F.col(f"after.{amount}").alias("amount")), "_order").alias("last"))
    until = F.lead("day").over(Window.partitionBy(f"_{key}").orderBy("day"))  # one row a day, however many events
    stays = daily.withColumn("until", until).where("last.op != 'd'")
    known = F.col("last.amount").isNotNull().cast("long")
    money = F.coalesce(F.col("last.amount"), F.lit(0)).cast("decimal(22,2)")
    ends = F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
    changes = stays.select(F.col("last.group").alias(group), money.alias("money"), known.alias("known"), ends.alias("end")).where(
        "end.day IS NOT NULL").groupBy(group, F.greatest("end.day", F.lit(first_day)).alias("day")).agg(
        F.sum("end.sign").alias("rows"), F.sum(F.col("known") * F.col("end.sign")).alias("known"),
        F.sum(F.when(F.col("end.sign") > 0, F.col("money")).otherwise(-F.col("money"))).alias("money"))
    in_order = Window.partitionBy(group).orderBy("day")
    levels = changes.select(group, "day", *[F.sum(c).over(in_order).alias(c) for c in ("rows", "known", "money")],
                            F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last_day)).alias("through"))
    return levels.where("rows > 0").select(
        F.explode(F.sequence("day", "through")).alias("day"), group, F.col("rows").alias("orders"),
        F.when(F.col("known") > 0, F.col("money")).cast("decimal(22,2)").alias(amount))
