"""Capture jobs: change events and messages from snapshots and envelopes."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows
from tidemark.plans import capture as cap
from tidemark.schemas import SOURCE_COLUMNS

SQL_CASES = [
    (cap.route_to_topic, cap.ROUTE_TO_TOPIC_SQL),
    (cap.unwrap_envelope, cap.UNWRAP_ENVELOPE_SQL),
    (cap.drop_tombstones, cap.DROP_TOMBSTONES_SQL),
    (cap.rewrite_deletes, cap.REWRITE_DELETES_SQL),
    (cap.add_change_metadata, cap.ADD_CHANGE_METADATA_SQL),
    (cap.encode_wire_types, cap.ENCODE_WIRE_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capture_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


def test_snapshot_to_changes(spark, odd, duck_odd):
    df = cap.snapshot_to_changes(spark, odd)
    assert [f.name for f in df.schema.fields] == ["before", "after", "db", "tbl", "op", "ts_ms"]
    flat = df.select(F.col("before").isNull().alias("no_before"),
                     *[F.col(f"after.{c}").alias(c) for c in SOURCE_COLUMNS], "db", "tbl", "op", "ts_ms")
    assert_same_rows(flat, duck_odd, f"""
        SELECT true, {", ".join(SOURCE_COLUMNS)}, 'storefront', 'orders', 'r', 1751328000000
        FROM order_snapshots WHERE taken_at = TIMESTAMP '2025-07-01 00:00:00'""")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_diff_applied_to_old_gives_new(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    old = cap.snapshot_at(spark, tables_dir, cap.FIRST_SNAPSHOT_MS).select(*SOURCE_COLUMNS)
    new = cap.snapshot_at(spark, tables_dir, cap.SECOND_SNAPSHOT_MS).select(*SOURCE_COLUMNS)
    events = cap.diff_to_changes(spark, tables_dir)
    assert events.groupBy("order_id").count().where("count > 1").count() == 0
    gone = events.where(F.col("op").isin("u", "d")).select("order_id")
    applied = old.join(gone, "order_id", "left_anti").unionByName(
        events.where(F.col("op").isin("c", "u")).select("after.*"))
    assert applied.exceptAll(new).count() == 0 and new.exceptAll(applied).count() == 0
    # Equal rows give no event.
    same = old.intersect(new).select("order_id")
    assert events.join(same, "order_id").count() == 0


def _parsed(rows):
    return sorted((r[0], json.dumps(json.loads(r[1]), sort_keys=True),
                   json.dumps(json.loads(r[2]), sort_keys=True)) for r in rows)


def _expected_messages(con, where, op_expr, deleted_expr, ts_expr, topic_expr, row_expr):
    cols = ", ".join(f"{row_expr}.{c}" for c in SOURCE_COLUMNS)
    rows = duck_rows(con, f"SELECT {topic_expr}, {cols}, {op_expr}, {ts_expr}, {deleted_expr} FROM {where}")
    out = []
    for r in rows:
        vals = list(r[1:11])
        for i in (8, 9):  # times as epoch milliseconds
            vals[i] = None if vals[i] is None else vals[i] // 1000
        value = dict(zip(SOURCE_COLUMNS, vals))
        value.update({"__op": r[11], "__ts_ms": r[12], "__deleted": r[13]})
        out.append((r[0], json.dumps({"order_id": vals[0]}, sort_keys=True),
                    json.dumps(json.loads(json.dumps(value)), sort_keys=True)))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capture_to_topic(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    got = _parsed(cap.capture_to_topic(spark, tables_dir).collect())
    want = _expected_messages(
        con, """(SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS r FROM change_envelopes
                 WHERE source.db = 'storefront' AND source.db || '.' || source."table" = 'storefront.orders'
                   AND op IN ('r', 'c', 'u', 'd'))""",
        "op", "CASE WHEN op = 'd' THEN 'true' ELSE 'false' END", "ts_ms",
        "'retail.' || source.db || '.' || source.\"table\"", "r")
    assert got == want


def test_initial_snapshot_publish(spark, odd, duck_odd):
    got = _parsed(cap.initial_snapshot_publish(spark, odd).collect())
    want = _expected_messages(
        duck_odd, "(SELECT *, struct_pack(" + ", ".join(f"{c} := {c}" for c in SOURCE_COLUMNS)
        + ") AS r FROM order_snapshots WHERE taken_at = TIMESTAMP '2025-07-01 00:00:00')",
        "'r'", "'false'", "1751328000000", "'retail.storefront.orders'", "r")
    assert got == want


def test_serialize_json_record(spark, odd):
    rows = cap.serialize_json_record(spark, odd).collect()
    snap = cap.snapshot_at(spark, odd, cap.SECOND_SNAPSHOT_MS).count()
    assert len(rows) == snap
    for key, value in rows[:500]:
        v = json.loads(value)
        assert list(v) == SOURCE_COLUMNS
        assert json.loads(key) == {"order_id": v["order_id"]}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filter_captured_tables(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    df = cap.filter_captured_tables(spark, tables_dir)
    assert df.columns == ["before", "after", "source", "op", "ts_ms"]
    flat = df.select("op", "ts_ms", F.col("source.db").alias("db"), F.col("source.table").alias("tbl"),
                     F.col("source.pos").alias("pos"), F.col("after.order_id").alias("a"),
                     F.col("before.order_id").alias("b"))
    assert_same_rows(flat, con, """
        SELECT op, ts_ms, source.db, source."table", source.pos, after.order_id, before.order_id
        FROM change_envelopes
        WHERE regexp_full_match(source.db, 'storefront')
          AND regexp_full_match(source.db || '.' || source."table", 'storefront\\.orders')""")
