"""Message decoding jobs against a plain-Python statement of the rules."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import message_rules as R
from tests.compare import assert_same_rows, spark_rows
from tidemark.functions.text import parse_double, parse_integer
from tidemark.functions.time import epoch_millis_text_to_timestamp
from tidemark.plans import decode

ORDERS = "retail.storefront.orders"


def _records(tables_dir):
    t = pq.read_table(f"{tables_dir}/change_records.parquet").to_pylist()
    return [r for r in t if r["topic"] == ORDERS]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_and_cast(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    recs = _records(tables_dir)
    want_text = sorted((tuple((R.parse_object(None if r["value"] is None else r["value"].decode()) or {}).get(f)
                              for f in R.FIELDS) for r in recs), key=repr)
    got_text = sorted((tuple(r) for r in decode.parse_json_payload(spark, tables_dir).collect()), key=repr)
    assert got_text == want_text

    want = sorted((tuple(R.typed(R.parse_object(None if r["value"] is None else r["value"].decode())).values())
                   for r in recs), key=repr)
    typed = decode.cast_to_schema(spark, tables_dir)
    times = decode.epoch_millis_to_timestamp(spark, tables_dir)
    got_typed = spark_rows(typed)
    got_times = spark_rows(times)
    assert sorted(got_typed, key=repr) == sorted([w[:8] for w in want], key=repr)
    assert sorted(got_times, key=repr) == sorted([w[8:] for w in want], key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dead_letters(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    recs = [r for r in _records(tables_dir) if r["value"] is not None]
    want = sorted(((r["partition"], r["offset"], "dead" if R.dead_reason(r["key"], r["value"]) else "good",
                    R.dead_reason(r["key"], r["value"])) for r in recs), key=repr)
    got = sorted((tuple(r) for r in decode.split_dead_letters(spark, tables_dir).collect()), key=repr)
    assert got == want
    summary = {(r.route, r.reason): r.records for r in decode.dead_letter_summary(spark, tables_dir).collect()}
    counts = {}
    for _, _, route, reason in want:
        counts[(route, reason)] = counts.get((route, reason), 0) + 1
    assert summary == counts


def test_decode_value(spark, sf001, duck_sf001):
    assert_same_rows(decode.decode_value(spark, sf001), duck_sf001, decode.DECODE_VALUE_SQL)


def test_flatten_struct(spark, odd, duck_odd):
    assert_same_rows(decode.flatten_struct(spark, odd), duck_odd, decode.FLATTEN_STRUCT_SQL)


# Awkward message texts, made up for the test.
AWKWARD = [
    ('{"order_id":1,"extra":true}', 1, None),
    ('{"order_id":"2","quantity":" 7 "}', 2, 7),
    ('{"order_id":3,"quantity":1.5}', 3, 1),
    ('{"order_id":4,"quantity":"abc"}', 4, None),
    ('{"order_id":"-5","quantity":"-2.9"}', -5, -2),
    ('{"order_id":" 6\\t","quantity":"3000000000"}', 6, None),
    ('{"ORDER_ID":9}', None, None),
    ('{"payload":{"order_id":10}}', None, None),
    ('{"order_id":11,"price":', None, None),
    ('', None, None),
    ('[1,2]', None, None),
]


def test_awkward_messages(spark):
    df = spark.createDataFrame([(bytearray(b"k"), bytearray(v.encode()), ORDERS, 0, i, None, 0)
                                for i, (v, _, _) in enumerate(AWKWARD)],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp, timestampType int")
    from tidemark.operators import decode as dec
    from tidemark.schemas import LAKE_ROW
    rows = dec.type_messages(df, LAKE_ROW).select("order_id", "quantity").collect()
    assert [(r.order_id, r.quantity) for r in rows] == [(a, b) for _, a, b in AWKWARD]


def test_number_parsing_edges(spark):
    texts = ["1", " +2 ", "-3.99", "1e3", "", " ", "1.", ".5", "9223372036854775807", "-0.7", "+-1",
             "9223372036854775808", "0x10", "1d", "NaN", "2.5e-1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_integer(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d")).collect()
    for t, r in zip(texts, got):
        assert r.i == R.parse_int(t), t
        assert r.d == R.parse_double(t), t


def test_epoch_millis_edges(spark):
    texts = ["1752800400000", " 1752800400000 ", "1752800400000.5", "-1.0005", "-1.9999",
             "2025-07-18T00:00:00Z", "253402300799999", "253402300800000", "-62135596800000",
             "-62135596800001", "abc", "99999999999999999999999", "+5.", "0000000000000000001", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = spark_rows(df.select(epoch_millis_text_to_timestamp(F.col("t")).alias("ts"), "t"))
    want = sorted([(R.parse_epoch_ms(t), t) for t in texts], key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")) == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_strict_casts(spark, odd, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        typed = spark_rows(decode.cast_to_schema(spark, odd))
        times = spark_rows(decode.epoch_millis_to_timestamp(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert typed == spark_rows(decode.cast_to_schema(spark, odd))
    assert times == spark_rows(decode.epoch_millis_to_timestamp(spark, odd))


def test_split_operator_good_plus_dead_is_input(spark):
    from tidemark.operators import decode as dec
    from tidemark.schemas import LAKE_ROW
    # Keys and values made up for the test; one record has no key.
    rows = [(None if i == 0 else bytearray(b"k"), bytearray(v.encode()), ORDERS, 0, i, None, 0)
            for i, (v, _, _) in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    good, dead = dec.split_dead_letters(df, LAKE_ROW)
    assert good.count() + dead.count() == len(AWKWARD)
    reasons = {r.offset: r.reason for r in dead.collect()}
    assert reasons[0] == "no_key" and reasons[3] == "bad_cast" and reasons[6] == "no_order_id"
    assert reasons[8] == "malformed" and reasons[9] == "empty"


def test_creation_time_given_as_text(spark):
    import datetime as dt

    from tidemark.operators.decode import normalize_timestamp
    utc = dt.timezone.utc
    texts = ["2025-07-18T10:00:00Z", "2025-07-18 10:00:00", "2025-07-18T12:00:00+02:00",
             " 2025-07-18T10:00:00.5 ", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "created_at string")
    got = [r.created_at_ts for r in normalize_timestamp(df).collect()]
    ten = dt.datetime(2025, 7, 18, 10, tzinfo=utc)
    want = [ten, ten, ten, ten + dt.timedelta(milliseconds=500), None, None]
    assert [None if g is None else g.astimezone(utc) for g in got] == want
