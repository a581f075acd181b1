"""Properties: encode-then-parse keeps rows, good plus dead is the input,
applying a diff gives the new table, and a second load appends nothing."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.operators import decode as dec
from tidemark.plans import load
from tidemark.schemas import LAKE_ROW, SOURCE_ROW
from tidemark.session import new_work_dir
from tidemark.sources.fact_store import ParquetFactTable

TEXT = st.one_of(st.none(), st.text(max_size=12))
ROWS = st.lists(st.tuples(
    st.integers(1, 2**62), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.integers(0, 10**6)), st.one_of(st.none(), st.integers(-5, 1000)),
    st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"),
                                     places=2, allow_nan=False)),
    TEXT, TEXT,
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)))),
    min_size=1, max_size=12, unique_by=lambda r: r[0])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_encode_then_parse_keeps_rows(spark, rows):
    data = [(oid, uid, pid, q, p, None if q is None or p is None else None, s, pm,
             None if t is None else t.replace(microsecond=t.microsecond // 1000 * 1000),
             None if t is None else t.replace(microsecond=0))
            for oid, uid, pid, q, p, s, pm, t in rows]
    df = spark.createDataFrame(data, SOURCE_ROW)
    msgs = ch.serialize_json_record(ch.encode_wire_types(df), ["order_id"])
    records = msgs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"))
    back = dec.type_messages(records, LAKE_ROW).collect()
    want = df.select("order_id", "user_id", "product_id", "quantity", F.col("price").cast("double"),
                     F.col("total_amount").cast("double"), "status", "payment_method",
                     F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "created_at")),
                     F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "updated_at"))).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, want), key=repr)
    # Every encoded record is good, and good plus dead is the input.
    routed = dec.classify_messages(records, LAKE_ROW)
    assert routed.where("route = 'dead'").count() == 0
    assert routed.count() == len(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, ROWS)
def test_diff_then_apply_gives_new(spark, old_rows, new_rows):
    def frame(rows):
        return spark.createDataFrame([(oid, uid, pid, q, p, None, s, pm, t, t)
                                      for oid, uid, pid, q, p, s, pm, t in rows], SOURCE_ROW)
    old, new = frame(old_rows), frame(new_rows[:6] + [(old_rows[0][0],) + new_rows[0][1:]])
    new = new.dropDuplicates(["order_id"])
    events = ch.diff_to_changes(old, new, ["order_id"], 0)
    gone = events.where(F.col("op").isin("u", "d")).select("order_id")
    applied = old.join(gone, "order_id", "left_anti").unionByName(
        events.where(F.col("op").isin("c", "u")).select("after.*"))
    assert sorted(map(tuple, applied.collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)


def test_second_load_appends_nothing(spark, odd):
    target = load.seeded_fact_table(spark, odd, "rerun")
    first = load.incremental_fact_load(spark, load.lake(spark, odd), target, load.dimensions_loader(spark, odd))
    assert first.appended.count() > 0
    second = load.incremental_fact_load(spark, load.lake(spark, odd), target, load.dimensions_loader(spark, odd))
    assert second.load_id is None and second.appended.count() == 0


def test_empty_load_reads_no_dimensions(spark, odd):
    target = ParquetFactTable(spark, new_work_dir(spark, "future") + "/fact")
    target.append(spark.createDataFrame([(1, None, None, None, None, None, None, None, None,
                                          dt.datetime(2100, 1, 1))], load.FACT_SCHEMA))

    def no_reads():
        raise AssertionError("dimensions were read for an empty load")

    result = load.incremental_fact_load(spark, load.lake(spark, odd), target, no_reads)
    assert result.load_id is None
    assert target.read().count() == 1
