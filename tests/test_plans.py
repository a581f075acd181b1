"""Physical-plan checks: pushdown, broadcast lookups, no Python in the hot path."""

import contextlib
import io

from pyspark.sql import functions as F

from tidemark.operators import warehouse as wh
from tidemark.plans import decode, history, load


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mark_filter_reaches_the_scan(spark, sf001):
    p = plan(load.filter_after_mark(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in p


def test_lookups_are_broadcast(spark, sf001):
    p = plan(load.project_fact(spark, sf001))
    import re
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", p, re.M)) == 3
    assert "SortMergeJoin" not in p


def test_fact_projection_reads_only_needed_columns(spark, sf001):
    p = plan(load.project_fact(spark, sf001))
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "order_id" in line][0]
    assert "kafka_offset" not in scan and "__op" not in scan


def test_no_python_udfs(spark, sf001):
    for df in [decode.cast_to_schema(spark, sf001), history.latest_order_state(spark, sf001),
               load.project_fact(spark, sf001)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_latest_state_aggregates_partially_before_the_shuffle(spark, sf001):
    p = plan(history.latest_order_state(spark, sf001))
    assert "partial_max_by" in p


def test_date_partitioned_lake_prunes_old_dates(spark, sf001):
    from tidemark.plans import maintenance
    from tidemark.session import new_work_dir
    path = maintenance.partition_by_date(load.lake(spark, sf001), new_work_dir(spark, "pruning"))
    lake = spark.read.parquet(path)
    kept = wh.filter_after_mark(lake, load.EXAMPLE_MARK_MICROS)
    p = plan(kept)
    assert "PartitionFilters: [isnotnull(created_date" in p and "created_date#" in p
    assert kept.count() == load.filter_after_mark(spark, sf001).count()
