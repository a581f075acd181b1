"""Change-history jobs against SQL stating what they return."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import history as h
from tidemark.schemas import SOURCE_COLUMNS

CASES = [
    (h.latest_order_state, h.LATEST_ORDER_STATE_SQL),
    (h.order_state_as_of, h.ORDER_STATE_AS_OF_SQL),
    (h.order_history_scd2, h.ORDER_HISTORY_SCD2_SQL),
    (h.upsert_changes_into_table, h.UPSERT_CHANGES_INTO_TABLE_SQL),
    (h.replica_consistency_check, h.REPLICA_CONSISTENCY_CHECK_SQL),
    (h.fact_reconciliation, h.FACT_RECONCILIATION_SQL),
    (h.status_transition_counts, h.STATUS_TRANSITION_COUNTS_SQL),
    (h.stale_pending_orders, h.STALE_PENDING_ORDERS_SQL),
    (h.order_lifecycle_durations, h.ORDER_LIFECYCLE_DURATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


def _flat(df):
    return df.select("order_id", "op", "ts_ms",
                     *[F.col(f"before.{c}").alias(f"b_{c}") for c in SOURCE_COLUMNS],
                     *[F.col(f"after.{c}").alias(f"a_{c}") for c in SOURCE_COLUMNS])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_net_changes_are_the_diff_of_two_states(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    a = f"({h._latest_sql('source.ts_ms <= 1751328000000')})"
    b = f"({h._latest_sql('source.ts_ms <= 1767225600000')})"
    cols_a = ", ".join(f"a.{c} AS b_{c}" for c in SOURCE_COLUMNS)
    cols_b = ", ".join(f"b.{c} AS a_{c}" for c in SOURCE_COLUMNS)
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in SOURCE_COLUMNS)
    sql = f"""
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN a.order_id IS NULL THEN 'c' WHEN b.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
           1767225600000 AS ts_ms, {cols_a}, {cols_b}
    FROM {a} a FULL JOIN {b} b ON a.order_id = b.order_id
    WHERE a.order_id IS NULL OR b.order_id IS NULL OR {differs}
    """
    assert_same_rows(_flat(h.net_changes_between(spark, tables_dir)), con, sql)


def test_capture_lag_within_error(spark, sf001):
    got = {r.op: r for r in h.capture_lag_percentiles(spark, sf001).collect()}
    ev = (h.order_events(spark, sf001).where(F.col("op").isin("c", "u", "d"))
          .select("op", (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag")).collect())
    by_op = {}
    for r in ev:
        by_op.setdefault(r.op, []).append(r.lag)
    assert set(got) == set(by_op)
    for op, lags in by_op.items():
        lags.sort()
        n = len(lags)
        assert got[op].events == n
        for q, v in [(0.5, got[op].p50), (0.9, got[op].p90), (0.99, got[op].p99)]:
            assert v in lags
            assert sum(1 for x in lags if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in lags if x < v) <= (q + 0.01) * n
