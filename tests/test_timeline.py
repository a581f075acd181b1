"""Notes in context and the daily backlog, against rules stated on their own."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.state import state_as_of, table_events
from tidemark.operators.timeline import daily_backlog, with_state_at
from tidemark.plans import timeline as tl
from tidemark.plans.history import order_events


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backlog_equals_a_count_of_every_day(spark, request, which):
    found = tl.daily_order_backlog(spark, request.getfixturevalue(which))
    assert_same_rows(found, request.getfixturevalue(f"duck_{which}"), tl.DAILY_ORDER_BACKLOG_SQL, ["day", "status", "orders", "total_amount"])


def test_backlog_sums_to_the_table_of_that_day(spark, odd):
    totals = {r.day: r.n for r in tl.daily_order_backlog(spark, odd).groupBy("day").agg(F.sum("orders").alias("n")).collect()}
    for day in (dt.date(2025, 3, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 8)):
        end = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() * 1000) + 86_399_999
        assert totals[day] == state_as_of(order_events(spark, odd), end).count()


ROW = "struct<order_id: bigint, status: string, total_amount: decimal(12,2)>"
SOURCE = "struct<db: string, `table`: string, ts_ms: bigint, file: string, pos: bigint, `row`: int>"
EVENTS = f"before {ROW}, after {ROW}, source {SOURCE}, op string, ts_ms long"
DAY = 86_400_000


def made_up_events(spark, changes):
    """Events of (order_id, time in ms, op, status, amount), in that order."""
    rows = []
    for i, (order_id, ms, op, status, amount) in enumerate(changes):
        image = (order_id, status, None if amount is None else Decimal(amount))
        rows.append((image if op == "d" else None, None if op == "d" else image, ("storefront", "orders", ms, "log", i, 0), op, ms))
    return table_events(spark.createDataFrame(rows, EVENTS))


def test_backlog_of_a_few_orders(spark):
    events = made_up_events(spark, [
        (1, -5 * DAY, "c", "new", None), (1, 2 * DAY - 1, "u", "sent", None), (2, DAY, "c", "new", 3), (2, DAY + 5, "d", "new", 3),
        (3, DAY, "c", "new", 5), (3, 2 * DAY, "u", "new", 7), (3, 9 * DAY, "d", "new", 7), (4, 8 * DAY, "c", None, 1), (5, -9 * DAY, "c", "old", 1),
        (5, -8 * DAY, "d", "old", 1)])
    found = daily_backlog(events, dt.date(1970, 1, 1), dt.date(1970, 1, 4))
    day = [dt.date(1970, 1, d) for d in range(1, 5)]
    assert sorted(tuple(r) for r in found.collect()) == [
        (day[0], "new", 1, None), (day[1], "new", 1, 5), (day[1], "sent", 1, None), (day[2], "new", 1, 7), (day[2], "sent", 1, None),
        (day[3], "new", 1, 7), (day[3], "sent", 1, None)]


def test_state_at_a_moment(spark):
    changes = [(1, 10, "c", "new", 1), (1, 20, "u", "sent", 2), (1, 30, "d", "sent", 2), (7, 5, "c", "x", 1)]
    changes += [(9, 100 + i, "u", f"s{i}", i) for i in range(500)]  # a hot order
    asked = [(1, 9), (1, 10), (1, 19), (1, 20), (1, 20), (1, 29), (1, 30), (1, 99), (2, 50), (None, 50), (1, None), (7, 4)]
    asked += [(9, 100 + i) for i in range(0, 500, 7)]
    rows = spark.createDataFrame([(k, ms, "mine") for k, ms in asked], "order_id long, ms long, status_before string").select(
        "order_id", F.timestamp_millis("ms").alias("created_at"), "ms", F.col("status_before").alias("_last"))

    def plain(key, ms):
        earlier = [c for c in changes if None not in (key, ms) and c[0] == key and c[1] <= ms]
        if not earlier:
            return key, ms, "mine", "unknown", None
        return key, ms, "mine", "deleted" if earlier[-1][2] == "d" else "live", earlier[-1][3]

    found = with_state_at(rows, made_up_events(spark, changes), ["status"]).drop("created_at").collect()
    assert sorted(map(tuple, found), key=str) == sorted((plain(*a) for a in asked), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_notes_keep_their_rows_and_see_their_order(spark, request, which):
    tables_dir, con = request.getfixturevalue(which), request.getfixturevalue(f"duck_{which}")
    notes = tl.written_notes(spark, tables_dir)
    con.register("notes", notes.select("note_id", "order_id", "body", F.unix_micros("created_at").alias("us")).toArrow())
    found = tl.note_order_context(spark, tables_dir)
    sql = """
    WITH ev AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM change_envelopes
                WHERE source.db = 'storefront' AND source."table" = 'orders' AND op IN ('r', 'c', 'u', 'd')),
    seen AS (SELECT n.note_id, n.order_id, n.body, n.us,
                    max(struct_pack(a := source.ts_ms, b := source.file, c := source.pos, d := source."row", e := ts_ms, f := op, g := img)) AS last
             FROM notes n LEFT JOIN ev ON img.order_id = n.order_id AND source.ts_ms * 1000 <= n.us GROUP BY ALL)
    SELECT note_id, order_id, body, make_timestamp(us) AS created_at,
           CASE WHEN last.f IS NULL THEN 'unknown' WHEN last.f = 'd' THEN 'deleted' ELSE 'live' END AS order_state,
           last.g.user_id AS user_id, last.g.status AS status, last.g.total_amount AS total_amount FROM seen"""
    assert_same_rows(found, con, sql)
    assert len(spark_rows(found)) == notes.count() > 0
