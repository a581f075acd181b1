"""Report and audit jobs against SQL stating what they return."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.operators.audits import cohort_retention, field_drift
from tidemark.plans import reports as rp

CASES = [
    (rp.daily_revenue_by_status, rp.DAILY_REVENUE_BY_STATUS_SQL),
    (rp.payment_method_mix, rp.PAYMENT_METHOD_MIX_SQL),
    (rp.warehouse_revenue_by_user, rp.WAREHOUSE_REVENUE_BY_USER_SQL),
    (rp.fact_duplicate_audit, rp.FACT_DUPLICATE_AUDIT_SQL),
    (rp.lost_late_rows_audit, rp.LOST_LATE_ROWS_AUDIT_SQL),
    (rp.unmatched_dimension_values, rp.UNMATCHED_DIMENSION_VALUES_SQL),
    (rp.top_changed_orders, rp.TOP_CHANGED_ORDERS_SQL),
    (rp.topic_offset_audit, rp.TOPIC_OFFSET_AUDIT_SQL),
    (rp.schema_change_log, rp.SCHEMA_CHANGE_LOG_SQL),
    (rp.heartbeat_gap_report, rp.HEARTBEAT_GAP_REPORT_SQL),
    (rp.dedupe_redelivered_changes, rp.DEDUPE_REDELIVERED_CHANGES_SQL),
    (rp.late_capture_report, rp.LATE_CAPTURE_REPORT_SQL),
    (rp.message_field_drift, rp.MESSAGE_FIELD_DRIFT_SQL),
    (rp.user_cohort_retention, rp.USER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    got = {r.day: (r.lake_rows, r.orders) for r in rp.approx_distinct_orders_per_day(spark, tables_dir).collect()}
    want = {d: (n, k) for d, n, k in con.execute(
        "SELECT CAST(timezone('UTC', updated_at) AS DATE), count(*), count(DISTINCT order_id) "
        "FROM lake_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(want)
    for d, (n, k) in want.items():
        assert got[d][0] == n
        assert abs(got[d][1] - k) <= 0.05 * k + 2


def test_field_drift_counts_messages_not_members(spark):
    at = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    values = ['{"a": 1, "a": null, "b": {"c": 1}}', '{"a": "x"}', '{"A": [1], "": 2}', "[1]", '{"a": 1', None, '{"\\u0061": 0}']  # made up
    records = spark.createDataFrame([(None if v is None else v.encode(), t) for v, t in zip(values, at)], "value binary, timestamp timestamp")
    found = field_drift(records, ["a", "missing"]).withColumns({c: F.dayofmonth(F.to_utc_timestamp(c, F.current_timezone())) for c in ("first_seen", "last_seen")})
    assert sorted(map(tuple, found.collect())) == [
        ("", False, 1, 3, 3), ("A", False, 1, 3, 3), ("a", True, 3, 1, 7), ("b", False, 1, 1, 1), ("missing", True, 0, None, None)]


def test_retention_of_a_few_users(spark):
    def order(user, year, month, day=1):
        return user, None if year is None else dt.datetime(year, month, day, tzinfo=dt.timezone.utc)

    facts = [order(1, 2024, 12, 31), order(1, 2024, 12, 31), order(1, 2025, 2), order(2, 2024, 12), order(3, 2025, 1), order(3, 2025, 2, 28),
             order(3, 2025, 2), order(None, 2025, 1), order(4, None, None)]
    found = cohort_retention(spark.createDataFrame(facts, "user_key int, created_at timestamp"))
    december, january = dt.date(2024, 12, 1), dt.date(2025, 1, 1)
    assert sorted(map(tuple, found.collect())) == [(december, 0, 2, 2, 1.0), (december, 2, 1, 2, 0.5), (january, 0, 1, 1, 1.0), (january, 1, 1, 1, 1.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_users_within_error(spark, request, which):
    con = request.getfixturevalue(f"duck_{which}")
    exact = {(d, w): (n, u) for d, w, n, u in con.execute("""
        WITH f AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, user_key FROM fact_orders WHERE user_key IS NOT NULL AND created_at IS NOT NULL),
        d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-01-08', INTERVAL 1 DAY)) AS DATE) AS last),
        w AS (SELECT unnest([1, 7, 30, 90]) AS n)
        SELECT last, n, count(user_key), count(DISTINCT user_key)
        FROM d CROSS JOIN w LEFT JOIN f ON day BETWEEN last - (n - 1) AND last GROUP BY 1, 2""").fetchall()}
    found = {(r.day, r.window_days): (r.fact_rows, r.users) for r in rp.rolling_active_users(spark, request.getfixturevalue(which)).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == n and abs(found[k][1] - u) <= 0.05 * u + 2 * (n > 0) for k, (n, u) in exact.items())
