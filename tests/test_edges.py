"""Edge cases of the load and of the table rules, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from tidemark.operators import rules
from tidemark.operators import warehouse as wh
from tidemark.schemas import LAKE_SCHEMA

UTC = dt.timezone.utc


def _ts(h, m=0, s=0, day=18):
    return dt.datetime(2025, 7, day, h, m, s, tzinfo=UTC)


def _micros(t):
    return int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)


@pytest.fixture(scope="module")
def edge_lake(spark):
    # Made-up lake rows around a mark of 2025-07-18 10:00:00.
    rows = [
        (1, "pending", "paypal", _ts(9, 59, 59)),
        (1, "shipped", "paypal", _ts(9, 59, 59)),
        (2, "pending", "paypal", _ts(10)),
        (3, "pending", "paypal", _ts(10, 0, 1)),
        (3, "shipped", "paypal", _ts(10, 0, 1)),
        (4, "pending", "paypal", None),
        (5, "Pending", None, _ts(11)),
        (6, "delivered", "credit_card", _ts(0, day=19)),
    ]
    full = [(oid, 1, 1, 1, 1.0, 1.0, st, pm, t, t, None, None, None, 0, i)
            for i, (oid, st, pm, t) in enumerate(rows)]
    return spark.createDataFrame(full, LAKE_SCHEMA)


@pytest.fixture(scope="module")
def edge_dims(spark):
    return wh.Dimensions(
        date=spark.createDataFrame([(20250718, dt.date(2025, 7, 18))], "date_key int, full_date date"),
        status=spark.createDataFrame([(1, "pending"), (2, "processing"), (3, "shipped"), (4, "delivered"),
                                      (5, "cancelled")], "status_key int, status_name string"),
        payment=spark.createDataFrame([(1, "credit_card"), (2, "paypal")],
                                      "payment_method_key int, method_name string"))


def test_mark_ties_nulls_and_lookups(edge_lake, edge_dims):
    loaded = wh.fact_rows(wh.filter_after_mark(edge_lake, _micros(_ts(10))), edge_dims)
    got = sorted((r.order_id, r.time_key, r.status_key, r.payment_method_key) for r in loaded.collect())
    assert got == [(3, 20250718, 1, 2), (3, 20250718, 3, 2), (5, 20250718, None, None), (6, None, 4, 1)]


def test_null_mark_loads_everything_and_a_late_mark_nothing(edge_lake, edge_dims):
    assert wh.fact_rows(wh.filter_after_mark(edge_lake, None), edge_dims).count() == 8
    assert wh.skip_if_empty(wh.filter_after_mark(edge_lake, _micros(_ts(0, day=19))))


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up insert requests, each breaking at most one rule.
    base = dict(insert_id=0, batch_id=1, order_id=None, user_id=104, product_id=204, quantity=1,
                price=Decimal("299.99"), status="delivered", payment_method="credit_card",
                created_at=None, received_at=dt.datetime(2025, 7, 18, 1, tzinfo=UTC))
    every = ["user_id", "product_id", "quantity", "price", "status", "payment_method"]
    cases = [
        ("omitted", {"given": ["user_id", "product_id", "price", "payment_method"]}),
        ("null_quantity", {"quantity": None}),
        ("null_status", {"status": None, "payment_method": None}),
        ("null_user", {"user_id": None}),
        ("null_price", {"price": None}),
        ("returned", {"status": "returned"}),
        ("pm50", {"payment_method": "x" * 50}),
        ("pm51", {"payment_method": "é" * 51}),
        ("total_fits", {"price": Decimal("99999999.99"), "quantity": 100}),
        ("total_overflows", {"price": Decimal("99999999.99"), "quantity": 101}),
        ("dup_a", {"order_id": 7}),
        ("dup_b", {"order_id": 7}),
    ]
    rows = []
    for i, (_, change) in enumerate(cases):
        r = dict(base, insert_id=i, given=every)
        r.update(change)
        rows.append(r)
    schema = ("insert_id bigint, batch_id bigint, given array<string>, order_id bigint, user_id int, "
              "product_id int, quantity int, price decimal(14,2), status string, payment_method string, "
              "created_at timestamp_ntz, received_at timestamp")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    return [name for name, _ in cases], df


def test_table_rules(requests):
    names, df = requests
    out = rules.validate_constraints(rules.compute_generated_column(
        rules.apply_defaults(df, rules.received_wallclock())))
    got = {names[r.insert_id]: r for r in out.collect()}
    assert (got["omitted"].quantity, got["omitted"].status) == (1, "pending")
    assert got["omitted"].created_at == dt.datetime(2025, 7, 18, 1)
    assert got["null_quantity"].valid and got["null_quantity"].total_amount is None
    assert got["null_status"].valid
    assert got["null_user"].reasons == ["user_id_null"]
    assert got["null_price"].reasons == ["price_null"]
    assert got["returned"].reasons == ["status_value"]
    assert got["pm50"].valid and got["pm51"].reasons == ["payment_method_length"]
    assert got["total_fits"].valid and got["total_fits"].total_amount == Decimal("9999999999.00")
    assert got["total_overflows"].reasons == ["total_overflow"]
    assert got["dup_a"].reasons == ["duplicate_key"] and got["dup_b"].reasons == ["duplicate_key"]


def test_update_that_changes_nothing_keeps_updated_at(spark):
    from tidemark.schemas import SOURCE_ROW
    t0 = dt.datetime(2026, 1, 1)
    table = spark.createDataFrame([(1, 1, 1, 2, Decimal("5.00"), Decimal("10.00"), "pending", None, t0, t0)],
                                  SOURCE_ROW)
    updates = spark.createDataFrame(
        [(1, 1, ["status", "quantity"], 2, None, "pending", None, dt.datetime(2026, 1, 2, tzinfo=UTC))],
        "update_id bigint, order_id bigint, given array<string>, quantity int, price decimal(14,2), "
        "status string, payment_method string, received_at timestamp")
    row = rules.touch_on_update(table, updates).collect()[0]
    assert row.updated_at == t0 and row.total_amount == Decimal("10.00")


def test_hourly_replay_with_no_mark_reloads_until_a_time_is_loaded(spark, edge_dims):
    hour = 3_600_000_000
    first = _micros(_ts(1))
    # Made-up lake: A has no creation time and arrives before the first load,
    # B arrives between the second and third loads.
    rows = [(1, None, _ts(0, 30)), (2, _ts(0, 10), _ts(2, 30))]
    full = [(oid, 1, 1, 1, 1.0, 1.0, "pending", "paypal", created, None, "c",
             _micros(arrival) // 1000, "false", 0, oid)
            for oid, created, arrival in rows]
    lake = spark.createDataFrame(full, LAKE_SCHEMA)
    out = wh.replay_hourly_loads(lake, None, edge_dims, first, first + 3 * hour)
    from pyspark.sql import functions as F
    got = sorted(tuple(r) for r in out.select(F.unix_micros("load_hour"), "order_id").collect())
    assert got == [(first, 1), (first + hour, 1), (first + 2 * hour, 1), (first + 2 * hour, 2)]
