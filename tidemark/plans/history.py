"""Change-history jobs: table state, versions and net changes from envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state as st
from tidemark.plans.capture import FIRST_SNAPSHOT_MS, SECOND_SNAPSHOT_MS, snapshot_at
from tidemark.schemas import SOURCE_COLUMNS
from tidemark.session import new_work_dir, read_table
from tidemark.sources.lake import read_version, write_version

AS_OF_MS = 1_759_276_800_000  # 2025-10-01 00:00:00 UTC


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row events of storefront.orders, keyed by order_id and sortable."""
    return st.table_events(read_table(spark, tables_dir, "change_envelopes"), "storefront", "orders")


# Events of storefront.orders, exact repeats once, keyed, in the order the
# state operators use (source position, capture time, then op and row).
_EVENTS_SQL = """
ev AS (SELECT DISTINCT * FROM change_envelopes
       WHERE source.db = 'storefront' AND source."table" = 'orders'
         AND op IN ('r', 'c', 'u', 'd')),
k AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS row_img,
             CASE WHEN op = 'd' THEN before.order_id ELSE after.order_id END AS oid
      FROM ev)"""

_ORDER_DESC = ("source.ts_ms DESC NULLS LAST, source.file DESC NULLS LAST, "
               "source.pos DESC NULLS LAST, source.\"row\" DESC NULLS LAST, ts_ms DESC NULLS LAST, "
               "op DESC NULLS LAST, "
               + ", ".join(f"row_img.{c} DESC NULLS LAST" for c in SOURCE_COLUMNS))
_ORDER_ASC = _ORDER_DESC.replace("DESC NULLS LAST", "ASC NULLS FIRST")
_AFTER_COLS = ", ".join(f"after.{c} AS {c}" for c in SOURCE_COLUMNS)


def _latest_sql(where: str = "TRUE") -> str:
    return f"""
WITH {_EVENTS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY {_ORDER_DESC}) AS rn
      FROM k WHERE oid IS NOT NULL AND ({where}))
SELECT {_AFTER_COLS} FROM r WHERE rn = 1 AND op <> 'd'
"""


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders table rebuilt from the change log, honouring deletes."""
    return st.latest_state(order_events(spark, tables_dir))


LATEST_ORDER_STATE_SQL = _latest_sql()


def order_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders table as it stood at 2025-10-01 00:00:00 UTC."""
    return st.state_as_of(order_events(spark, tables_dir), AS_OF_MS)


ORDER_STATE_AS_OF_SQL = _latest_sql(f"source.ts_ms <= {AS_OF_MS}")


def order_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with its validity interval."""
    return st.history_versions(order_events(spark, tables_dir))


ORDER_HISTORY_SCD2_SQL = f"""
WITH {_EVENTS_SQL},
v AS (SELECT oid, op, after, timezone('UTC', make_timestamp(source.ts_ms * 1000)) AS valid_from,
             lead(timezone('UTC', make_timestamp(source.ts_ms * 1000))) OVER (PARTITION BY oid ORDER BY {_ORDER_ASC})
               AS valid_to
      FROM k WHERE oid IS NOT NULL)
SELECT oid AS order_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       {", ".join(f"after.{c} AS {c}" for c in SOURCE_COLUMNS[1:])}
FROM v WHERE op <> 'd'
"""


def net_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per order between 2025-07-01 and 2026-01-01."""
    return st.net_changes(order_events(spark, tables_dir), FIRST_SNAPSHOT_MS, SECOND_SNAPSHOT_MS)


def upserted_table(spark: SparkSession, tables_dir: str, until_ms: int | None = None) -> DataFrame:
    """The 2025-07-01 snapshot with the later change log merged in."""
    base = snapshot_at(spark, tables_dir, FIRST_SNAPSHOT_MS)
    events = order_events(spark, tables_dir).where(F.col("source.ts_ms") > FIRST_SNAPSHOT_MS)
    if until_ms is not None:
        events = events.where(F.col("source.ts_ms") <= until_ms)
    return st.upsert_changes(base, events)


def upsert_changes_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders table: snapshot plus later changes, written as a new version."""
    path = write_version(upserted_table(spark, tables_dir), new_work_dir(spark, "orders-upsert"))
    return read_version(spark, path)


def _upsert_sql(extra_where: str = "TRUE") -> str:
    return f"""
WITH {_EVENTS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY {_ORDER_DESC}) AS rn
      FROM k WHERE oid IS NOT NULL AND source.ts_ms > {FIRST_SNAPSHOT_MS} AND ({extra_where})),
last AS (SELECT * FROM r WHERE rn = 1)
SELECT {", ".join(SOURCE_COLUMNS)} FROM order_snapshots
WHERE taken_at = TIMESTAMP '2025-07-01 00:00:00'
  AND order_id NOT IN (SELECT oid FROM last)
UNION ALL
SELECT {_AFTER_COLS} FROM last WHERE op <> 'd'
"""


UPSERT_CHANGES_INTO_TABLE_SQL = _upsert_sql()


def replica_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders where replaying the log on the old snapshot misses the new one."""
    replayed = upserted_table(spark, tables_dir, SECOND_SNAPSHOT_MS)
    newer = snapshot_at(spark, tables_dir, SECOND_SNAPSHOT_MS)
    return st.compare_tables(replayed, newer)


REPLICA_CONSISTENCY_CHECK_SQL = f"""
WITH rep AS ({_upsert_sql(f"source.ts_ms <= {SECOND_SNAPSHOT_MS}")}),
s AS (SELECT * FROM order_snapshots WHERE taken_at = TIMESTAMP '2026-01-01 00:00:00'),
j AS (SELECT r.order_id AS r_id, s.order_id AS s_id,
             list_filter([{", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in SOURCE_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM rep r FULL JOIN s ON r.order_id = s.order_id)
SELECT coalesce(r_id, s_id) AS order_id,
       CASE WHEN r_id IS NULL THEN 'missing' WHEN s_id IS NULL THEN 'extra' ELSE 'different' END AS issue,
       CASE WHEN r_id IS NOT NULL AND s_id IS NOT NULL THEN diffs ELSE [] END AS columns
FROM j WHERE r_id IS NULL OR s_id IS NULL OR len(diffs) > 0
"""


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: fact rows, whether it is live, and whether its status is loaded."""
    fact = read_table(spark, tables_dir, "fact_orders")
    live = st.latest_state(order_events(spark, tables_dir)).select("order_id", "status")
    dim = read_table(spark, tables_dir, "dim_order_status")
    return st.reconcile_fact(fact, live, dim)


FACT_RECONCILIATION_SQL = f"""
WITH live AS ({_latest_sql()}),
cur AS (SELECT l.order_id, s.status_key AS current_status_key
        FROM live l LEFT JOIN dim_order_status s ON l.status = s.status_name),
f AS (SELECT order_id, count(*) AS fact_rows FROM fact_orders WHERE order_id IS NOT NULL GROUP BY 1),
ids AS (SELECT order_id FROM f UNION SELECT order_id FROM live)
SELECT i.order_id, coalesce(f.fact_rows, 0) AS fact_rows, cur.order_id IS NOT NULL AS is_live,
       cur.current_status_key,
       coalesce(EXISTS (SELECT 1 FROM fact_orders x WHERE x.order_id = i.order_id
                        AND x.status_key = cur.current_status_key), false) AS has_current
FROM ids i LEFT JOIN f ON f.order_id = i.order_id LEFT JOIN cur ON cur.order_id = i.order_id
"""


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status changed into each other in update events."""
    return st.status_transitions(order_events(spark, tables_dir))


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {_EVENTS_SQL}
SELECT before.status AS from_status, after.status AS to_status, count(*) AS transitions
FROM k WHERE op = 'u' GROUP BY 1, 2
"""

STALE_AS_OF = "2026-01-01 00:00:00"


def stale_pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders still pending a week or more after their last change."""
    return st.stale_pending(st.latest_state(order_events(spark, tables_dir)), STALE_AS_OF, 7)


STALE_PENDING_ORDERS_SQL = f"""
WITH live AS ({_latest_sql()})
SELECT order_id, user_id, created_at, updated_at,
       CAST(floor(epoch_us(TIMESTAMP '{STALE_AS_OF}' - updated_at) / 86400000000) AS INTEGER)
         AS days_pending
FROM live
WHERE status = 'pending' AND updated_at <= TIMESTAMP '{STALE_AS_OF}' - INTERVAL 7 DAY
"""


def order_lifecycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to the first delivered state, per delivered order."""
    return st.first_reaching(order_events(spark, tables_dir), "delivered")


ORDER_LIFECYCLE_DURATIONS_SQL = f"""
WITH {_EVENTS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY {_ORDER_ASC}) AS rn
      FROM k WHERE op IN ('r', 'c', 'u') AND after.status = 'delivered' AND oid IS NOT NULL)
SELECT oid AS order_id, after.created_at AS created_at, after.updated_at AS delivered_at,
       epoch_us(after.updated_at - after.created_at) / 3600000000.0 AS hours_to_deliver
FROM r WHERE rn = 1
"""


def capture_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate capture-lag percentiles per operation."""
    return st.capture_lag_percentiles(order_events(spark, tables_dir), ["c", "u", "d"])

