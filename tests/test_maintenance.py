"""Maintenance jobs: partitioned and compacted copies, dimensions, replays."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import maintenance as m

CASES = [
    (m.lake_partition_by_date, m.LAKE_PARTITION_BY_DATE_SQL),
    (m.lake_compaction, m.LAKE_COMPACTION_SQL),
    (m.build_dimensions, m.BUILD_DIMENSIONS_SQL),
    (m.cdc_to_warehouse, m.CDC_TO_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_maintenance_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


def _utc_us(t):
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return round((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_scheduled_load_replay_matches_hour_by_hour_loads(spark, request, which):
    """Run every hourly load one after another in plain Python."""
    tables_dir = request.getfixturevalue(which)
    lake = pq.read_table(f"{tables_dir}/lake_orders.parquet").to_pylist()
    fact = pq.read_table(f"{tables_dir}/fact_orders.parquet").to_pylist()
    marks = [_utc_us(r["created_at"]) for r in fact if r["created_at"] is not None]
    mark = max(marks) if marks else None
    import numpy as np
    hour = 3_600_000_000
    arrival = np.array([r["__ts_ms"] * 1000 if r["__ts_ms"] is not None
                        else (_utc_us(r["updated_at"]) if r["updated_at"] is not None else -2**62)
                        for r in lake], dtype=np.int64)
    has_created = np.array([r["created_at"] is not None for r in lake])
    created = np.array([_utc_us(r["created_at"]) if r["created_at"] is not None else 0 for r in lake],
                       dtype=np.int64)
    want = []
    for h in range(m.REPLAY_FIRST_HOUR, m.REPLAY_LAST_HOUR + 1, hour):
        visible = arrival < h
        if mark is None:
            appended = visible
        else:
            appended = visible & has_created & (created > mark)
        for i in np.nonzero(appended)[0]:
            want.append((h, lake[i]["order_id"], _utc_us(lake[i]["created_at"])))
        loaded_times = created[appended & has_created]
        if loaded_times.size:
            top = int(loaded_times.max())
            mark = top if mark is None else max(mark, top)
    got = m.scheduled_load_replay(spark, tables_dir).select("load_hour", "order_id", "created_at")
    # Lookups may multiply rows; compare the distinct appended (hour, order, time) triples.
    assert sorted(set(spark_rows(got)), key=repr) == sorted(set(want), key=repr)


def test_compaction_writes_few_files(spark, sf001):
    import glob
    import os
    from tidemark.session import new_work_dir
    out = m.compact(spark, f"{sf001}/lake_orders.parquet", new_work_dir(spark, "compact-test"))
    files = glob.glob(os.path.join(out.removeprefix("file:"), "*.parquet"))
    assert len(files) == 1
