"""Stuck-order alerts and note follow-ups: the streams give what a plain reading of all rows gives."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.operators.state import table_events
from tidemark.plans import streams as s
from tidemark.plans.timeline import written_notes
from tidemark.session import new_work_dir
from tidemark.sources.topics import parquet_stream
from tidemark.streaming import followups, ingest, stuck_alerts

ROW = "struct<order_id: bigint, status: string>"
SOURCE = "struct<db: string, `table`: string, ts_ms: bigint, file: string, pos: bigint, `row`: int>"
EVENTS = f"before {ROW}, after {ROW}, source {SOURCE}, op string, ts_ms long"
DAY = 86_400_000


def envelope(order_id, ms, op, status, pos=0):
    image = (order_id, status)
    return image if op == "d" else None, None if op == "d" else image, ("storefront", "orders", ms, "log", pos, 0), op, ms


def run_in_batches(spark, batches, start):
    """Write the batches one after another and let a newly started query take each: a restart every time."""
    work = new_work_dir(spark, "watch-test")
    schema = spark.createDataFrame([], EVENTS).schema
    for rows in batches:
        spark.createDataFrame(rows, EVENTS).write.mode("append").parquet(f"{work}/in")
        events = table_events(parquet_stream(spark, f"{work}/in", schema))
        start(events, work).awaitTermination()
    return events, work


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts_equal_sql(spark, request, which):
    found = s.stuck_order_alerts(spark, request.getfixturevalue(which))
    assert_same_rows(found, request.getfixturevalue(f"duck_{which}"), s.STUCK_ORDER_ALERTS_SQL,
                     ["order_id", "status", "stuck_since", "alert_at"])


def plain_alerts(rows, until):
    found, orders = [], {}
    for before, after, source, op, _ in rows:
        order_id, status = before or after
        orders.setdefault(order_id, set()).add((source[2], source[4], op, status))
    for order_id, events in orders.items():
        spells = []
        for ms, _, op, status in sorted(events, key=lambda e: e[:2]):
            now = ("d",) if op == "d" else ("live", status)
            if not spells or spells[-1][1] != now:
                spells.append((ms, now))
        for (ms, now), after in zip(spells, [*spells[1:], None]):
            if now[0] == "live" and now[1] not in ("delivered", "cancelled") and ms + 7 * DAY <= until:
                if after is None or after[0] > ms + 7 * DAY:
                    found.append((order_id, now[1], ms))
    return sorted(found, key=str)


def test_alerts_do_not_depend_on_batches(spark):
    dice = random.Random(5)
    rows = [envelope(1, 0, "c", "pending"), envelope(1, 7 * DAY, "u", "shipped"),  # exactly seven days is not stuck
            envelope(2, 0, "c", "pending"), envelope(2, 7 * DAY + 1, "u", "shipped"), envelope(3, 0, "r", None),
            envelope(4, 0, "c", "pending"), envelope(4, 3 * DAY, "u", "pending"), envelope(4, 9 * DAY, "d", "pending"),
            envelope(4, 10 * DAY, "c", "pending")]
    rows += [envelope(dice.choice([5, 6, 7, 8, 8, 8]), dice.randrange(60 * DAY), dice.choice("ccuuuud"),
                      dice.choice(["pending", "shipped", "delivered", None]), pos=i) for i in range(150)]
    rows += rows[:20]
    until = 62 * DAY
    in_time = sorted(rows, key=lambda r: r[2][2] + dice.randrange(5 * DAY))  # up to five days late
    for batches in ([rows], [in_time[i:i + 35] for i in range(0, len(rows), 35)]):
        events, work = run_in_batches(spark, batches, lambda e, w: stuck_alerts.start_stuck_alerts(
            e, f"{w}/out", f"{w}/cp", lateness_ms=5 * DAY))
        found = stuck_alerts.read_stuck_alerts(events, f"{work}/out", until)
        got = [(r.order_id, r.status, r.ms) for r in found.withColumn("ms", F.unix_millis("stuck_since")).collect()]
        assert sorted(got, key=str) == plain_alerts(rows, until)


def test_no_events_give_no_alerts(spark):
    events, work = run_in_batches(spark, [[]], lambda e, w: stuck_alerts.start_stuck_alerts(e, f"{w}/out", f"{w}/cp"))
    assert stuck_alerts.read_stuck_alerts(events, f"{work}/out", 99 * DAY).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_followups_equal_sql(spark, request, which):
    tables_dir, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    notes = written_notes(spark, tables_dir)
    con.register("notes", notes.select("note_id", "order_id", "body", F.unix_micros("created_at").alias("us")).toArrow())
    sql = """
    WITH ev AS (SELECT DISTINCT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM change_envelopes
                WHERE source.db = 'storefront' AND source."table" = 'orders' AND op IN ('c', 'u', 'd'))
    SELECT note_id, order_id, make_timestamp(us) AS noted_at, op, epoch_ms(source.ts_ms) AS changed_at, img.status AS status
    FROM notes LEFT JOIN ev ON img.order_id = order_id AND source.ts_ms * 1000 > us AND source.ts_ms * 1000 <= us + 86400000000"""
    found = s.stream_note_followups(spark, tables_dir)
    assert_same_rows(found, con, sql, ["note_id", "order_id", "noted_at", "op", "changed_at", "status"])


def test_followups_do_not_depend_on_batches(spark):
    start = 20_000 * DAY  # a stream's time begins at 1970-01-01, and what is not after that is late
    notes = [(1, 5, "a", 0), (2, 5, "b", DAY - 1), (3, 6, "c", 30 * DAY), (4, None, "d", DAY), (5, 5, "e", None), (1, 5, "a", 0),
             (6, 7, "f", 31 * DAY)]
    changes = [envelope(5, start + 0, "u", "x"), envelope(5, start + 1, "u", "x"), envelope(5, start + DAY, "d", "y"), envelope(5, start + DAY + 1, "u", "z"),
               envelope(6, start + 30 * DAY - 1, "u", "x"), envelope(7, start + 32 * DAY, "u", "late"), envelope(9, start + 60 * DAY, "c", "x")]
    notes = [(*n[:3], None if n[3] is None else n[3] + start) for n in notes]
    want = [(1, 5, "u", "x"), (1, 5, "d", "y"), (2, 5, "d", "y"), (2, 5, "u", "z"), (3, 6, None, None), (4, None, None, None),
            (5, 5, None, None), (6, 7, "u", "late")]
    kind = spark.createDataFrame([], "note_id long, order_id long, body string, created_at timestamp, timestamp timestamp").schema
    for size in (10, 3):
        work = new_work_dir(spark, "followups-test")
        schema = spark.createDataFrame([], EVENTS).schema
        for i in range(0, 10, size):
            made = spark.createDataFrame(notes[i:i + size], "note_id long, order_id long, body string, ms long")
            at = F.timestamp_millis("ms")
            made.select("note_id", "order_id", "body", at.alias("created_at"), F.coalesce(at, F.timestamp_millis(F.lit(start))).alias(
                "timestamp")).write.mode("append").parquet(f"{work}/notes")
            spark.createDataFrame(changes[i:i + size], EVENTS).write.mode("append").parquet(f"{work}/changes")
            rows = followups.note_followups(parquet_stream(spark, f"{work}/notes", kind),
                                            table_events(parquet_stream(spark, f"{work}/changes", schema)), "40 days")
            ingest.start_parquet_sink(rows, f"{work}/out", f"{work}/cp").awaitTermination()
        found = followups.read_followups(spark, f"{work}/out", f"{work}/cp")
        assert sorted(((r.note_id, r.order_id, r.op, r.status) for r in found.collect()), key=str) == sorted(want, key=str)
