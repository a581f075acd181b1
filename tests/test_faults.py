"""Values at the edges of dates, JSON text and topics, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import with_json_fields
from tidemark.functions.time import timestamp_to_utc_date, to_timestamp_utc
from tidemark.operators import audits
from tidemark.operators.changes import full_match_any
from tidemark.plans.decode import route_to_sinks
from tidemark.plans.streams import ORDERS_TOPIC
from tidemark.schemas import TOPIC_RECORD
from tidemark.session import new_work_dir
from tidemark.sources.topics import ParquetTopics, change_stream_source
from tidemark.streaming.ingest import start_parquet_sink

NOON = dt.datetime(2025, 7, 18, 12, tzinfo=dt.timezone.utc)


def message(offset, value, topic=ORDERS_TOPIC):
    return (b"k", value.encode(), topic, 0, offset, NOON, 0)


@pytest.mark.parametrize("micros, day", [(86_399_999_999, 0), (86_400_000_000, 1), (0, 0), (-1, -1), (-86_400_000_000, -1), (-86_400_000_001, -2),
                                         (1_752_883_199_960_000, 20287)])
def test_dates_hold_to_the_last_microsecond(spark, micros, day):
    row = spark.range(1).select(timestamp_to_utc_date(F.timestamp_micros(F.lit(micros)))).first()
    assert (row[0] - dt.date(1970, 1, 1)).days == day


def test_only_one_whole_object_is_json(spark):
    texts = ['{"a":2}', ' {"a":2} ', '{"a":2} junk', '{"a":3}{"a":4}', '{"a":3},{"a":4}', "{'a':1}", '{"a":NaN}', "[1]", "5", "null", '{"a":']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = with_json_fields(rows, F.col("t"), T.StructType([T.StructField("a", T.StringType())]), keep=["i"]).orderBy("i").collect()
    assert [r.a for r in found] == ["2", "2"] + [None] * 9
    assert [r._corrupt_record for r in found] == [None, None, *texts[2:]]


def test_time_text_with_short_zones_and_without_dates(spark):
    row = spark.range(1).select(*(F.unix_micros(to_timestamp_utc(F.lit(t), T.StringType())) for t in (
        "2025-07-18T10:00:00+02", "2025-07-18T10:00:00+02:00", "2025-07-18 08:00:00", "2025-07-18", "10:00:00Z"))).first()
    assert row[0] == row[1] == row[2] and row[3] is not None and row[4] is None


def test_names_match_in_full(spark):
    row = spark.range(1).select(full_match_any(F.lit("shop"), ["shop"]), full_match_any(F.lit("shop\n"), ["shop"])).first()
    assert tuple(row) == (True, False)


@pytest.mark.parametrize("values, good, dead", [(['{"order_id":1}'], 1, 0), (["x"], 0, 1), ([], 0, 0)])
def test_either_route_may_be_empty(spark, values, good, dead):
    records = spark.createDataFrame([message(i, v) for i, v in enumerate(values)], TOPIC_RECORD)
    lake, letters = route_to_sinks(records, new_work_dir(spark, "routes"))
    assert (lake.count(), letters.count()) == (good, dead)


def test_times_out_of_range_do_not_stop_reports(spark):
    far = str(2**62)
    log = audits.schema_change_log(spark.createDataFrame([message(0, '{"ddl":"x","position":{"ts_sec":%s}}' % far)], TOPIC_RECORD)).collect()
    assert [r.change_time for r in log] == [None]
    beats = [message(i, '{"ts_ms":%s}' % t) for i, t in enumerate([0, 36_000_000, far])]
    assert audits.heartbeat_gaps(spark.createDataFrame(beats, TOPIC_RECORD)).count() == 1


def test_latest_keeps_what_arrives_during_a_stop(spark):
    work = new_work_dir(spark, "latest")
    add = lambda *offsets: spark.createDataFrame([message(i, "{}") for i in offsets], TOPIC_RECORD).write.mode("append").parquet(f"{work}/topic")

    def run():
        stream = change_stream_source(spark, ParquetTopics(f"{work}/topic"), ORDERS_TOPIC, "latest", start_path=f"{work}/start")
        start_parquet_sink(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()

    add(1, 2)
    run()
    add(3, 4)
    run()
    assert sorted(r.offset for r in spark.read.schema(TOPIC_RECORD).parquet(f"{work}/out").collect()) == [3, 4]


def test_numbers_keep_their_text(spark):
    # Made-up messages with numbers that a double would change.
    texts = ['{"a":12345678.0}', '{"a":1752800400000.0}', '{"a": 1e3 , "b":-1.50}', '{"a":12345678.90}',
             r'{"b":"x: 1.50, \"2.5\"","a":7}', '{"a":{"c":[1.50,2]},"b":-3}', '{"a":01.5}', '{"a":1.5 2}', '{1.5:1}']
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    rows = with_json_fields(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), schema).collect()
    assert [(r.a, r.b) for r in rows] == [
        ("12345678.0", None), ("1752800400000.0", None), ("1e3", "-1.50"), ("12345678.90", None),
        ("7", 'x: 1.50, "2.5"'), ('{"c":[1.50,2]}', "-3"), (None, None), (None, None), (None, None)]
    assert [r._corrupt_record is not None for r in rows] == [False] * 6 + [True] * 3


def test_long_strings_in_messages(spark):
    text = '{"a":"' + 'x\\"1.5' * 200_000 + '","b":2.50}'
    schema = T.StructType([T.StructField("b", T.StringType())])
    assert with_json_fields(spark.createDataFrame([(text,)], "t string"), F.col("t"), schema).first().b == "2.50"
