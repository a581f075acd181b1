"""Join a stream of notes to the stream of changes that followed them.

Both sides carry a watermark and the join is bounded in time, so Spark
forgets a note once no change within reach can still arrive, and a change
once no note before it can.  A note that nothing followed is written then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import change_row

NOTE_KEY = ["note_id", "order_id", "body", "created_at"]
FOLLOWUPS = T.StructType([
    T.StructField("note_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("body", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("op", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("status", T.StringType())])


def note_followups(notes: DataFrame, events: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Streaming rows of each distinct note and each change of its order in the 24 hours after it.

    ``notes`` have the columns of the notes table and ``timestamp``, the time
    of their message, which bounds how long a note without ``created_at`` is
    kept.  ``events`` are those of
    :func:`~tidemark.operators.state.table_events`; snapshot reads are no
    changes.  A note without any change gives one row with NULL ``op``.
    ``lateness`` must cover how far rows can arrive behind newer ones.

    Notes and changes meet by order and day, so an order with very many
    changes is spread over tasks.  Each change is offered to its own day and
    the day before, which holds every note up to 24 hours older.
    """
    written = (notes.where("note_id IS NOT NULL")
               .select(*NOTE_KEY, F.coalesce("created_at", "timestamp").alias("_noted"))
               .withWatermark("_noted", lateness).dropDuplicatesWithinWatermark(NOTE_KEY)
               .withColumn("_note_day", _day("_noted")))
    made = (events.where(F.col("op").isin("c", "u", "d") & F.col("_order_id").isNotNull())
            .withColumn("changed_at", F.timestamp_millis("source.ts_ms")).where("changed_at IS NOT NULL")
            .withWatermark("changed_at", lateness)
            .dropDuplicatesWithinWatermark(["op", "before", "after", "source", "ts_ms"])
            .select("_order_id", "op", "changed_at", change_row()["status"].alias("status"),
                    F.explode(F.array(_day("changed_at"), _day("changed_at") - 1)).alias("_day")))
    follows = ((F.col("order_id") == F.col("_order_id")) & (F.col("_note_day") == F.col("_day"))
               & F.col("created_at").isNotNull() & (F.col("changed_at") > F.col("_noted"))
               & (F.col("changed_at") <= F.col("_noted") + F.expr("INTERVAL 24 HOURS")))
    return written.join(made, follows, "left").select(*[f.name for f in FOLLOWUPS.fields])


def _day(at: str):
    """Days since 1970-01-01, UTC."""
    return F.floor(F.unix_millis(at) / 86_400_000)


def waiting_notes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Notes that the join still holds because a change may yet follow them, read from its state."""
    joins = (spark.read.format("state-metadata").load(checkpoint)
             .where("operatorName = 'symmetricHashJoin'").select("operatorId").distinct().collect())
    if not joins:
        return spark.createDataFrame([], T.StructType(FOLLOWUPS.fields[:4]))
    state = (spark.read.format("statestore").option("operatorId", joins[0].operatorId)
             .option("joinSide", "left").load(checkpoint))
    return state.select(*[F.col(f"value.{c}").alias(c) for c in NOTE_KEY])


def read_followups(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Everything written so far, and a row for each waiting note that nothing has followed yet."""
    written = spark.read.schema(FOLLOWUPS).parquet(path)
    same = F.lit(True)
    for c in NOTE_KEY:
        same = same & F.col(f"w.{c}").eqNullSafe(F.col(f"f.{c}"))
    alone = waiting_notes(spark, checkpoint).alias("w").join(written.alias("f"), same, "left_anti")
    return written.unionByName(alone, allowMissingColumns=True).select(
        "note_id", "order_id", F.col("created_at").alias("noted_at"), "op", "changed_at", "status")
