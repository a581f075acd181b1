"""Write-request jobs against SQL and a plain-Python replay of updates."""

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import writes as w

CASES = [
    (w.apply_defaults, w.APPLY_DEFAULTS_SQL),
    (w.compute_generated_column, w.COMPUTE_GENERATED_COLUMN_SQL),
    (w.validate_constraints, w.VALIDATE_CONSTRAINTS_SQL),
    (w.assign_sequence_keys, w.ASSIGN_SEQUENCE_KEYS_SQL),
    (w.quarantine_invalid_lake_rows, w.QUARANTINE_INVALID_LAKE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_write_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


def _replay(snap_rows, updates):
    """Apply updates one at a time in receive order, in plain Python."""
    from decimal import Decimal, ROUND_HALF_UP
    table = {r["order_id"]: dict(r) for r in snap_rows}
    for u in sorted(updates, key=lambda u: (u["received_at"], u["update_id"])):
        row = table.get(u["order_id"])
        if row is None:
            continue
        new = dict(row)
        for c in ("quantity", "price", "status", "payment_method"):
            if c in u["given"]:
                v = u[c]
                if c == "price" and v is not None:
                    v = v if abs(v) <= Decimal("99999999.99") else None
                new[c] = v
        q, p = new["quantity"], new["price"]
        t = None if q is None or p is None else (Decimal(q) * p).quantize(Decimal("0.01"), ROUND_HALF_UP)
        new["total_amount"] = t if t is None or abs(t) <= Decimal("9999999999.99") else None
        if any(new[c] != row[c] or (new[c] is None) != (row[c] is None)
               for c in ("quantity", "price", "status", "payment_method", "total_amount")):
            new["updated_at"] = u["received_at"].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
            table[u["order_id"]] = new
    return table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_touch_on_update_matches_sequential_replay(spark, request, which):
    import datetime as dt

    import pyarrow.parquet as pq
    tables_dir = request.getfixturevalue(which)
    snaps = [r for r in pq.read_table(f"{tables_dir}/order_snapshots.parquet").to_pylist()
             if r["taken_at"] == dt.datetime(2026, 1, 1)]
    for r in snaps:
        r.pop("taken_at")
    ups = pq.read_table(f"{tables_dir}/order_updates.parquet").to_pylist()
    want = _replay(snaps, ups)
    got = {r.order_id: r.asDict() for r in w.touch_on_update(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, row in want.items():
        g = got[k]
        for c, v in row.items():
            gv = g[c]
            if isinstance(gv, dt.datetime) and gv.tzinfo is None and c in ("created_at", "updated_at"):
                pass
            assert gv == v, (k, c, gv, v)


@pytest.mark.parametrize("which", ["sf001"])
def test_apply_order_writes_accounts_for_every_request(spark, request, which):
    from pyspark.sql import functions as F
    tables_dir = request.getfixturevalue(which)
    out = w.apply_order_writes(spark, tables_dir)
    rows = out.where("kind = 'row'")
    assert rows.groupBy("order_id").count().where("count > 1").count() == 0
    assert rows.where("order_id IS NULL").count() == 0
    rejected = out.where("kind = 'rejected'")
    assert rejected.groupBy("request_id").count().where("count > 1").count() == 0
    inserts = spark.read.parquet(f"{tables_dir}/order_inserts.parquet")
    snap = w.snapshot_at(spark, tables_dir, w.SECOND_SNAPSHOT_MS)
    rejected_inserts = rejected.join(inserts.select(F.col("insert_id").alias("request_id")), "request_id").count()
    assert rows.count() == snap.count() + inserts.count() - rejected_inserts
    # Every stored row obeys the table rules.
    from tidemark.schemas import STATUS_VALUES
    bad = rows.where(F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("price").isNull()
                     | (F.col("status").isNotNull() & ~F.col("status").isin(STATUS_VALUES))
                     | (F.length("payment_method") > 50))
    new_ids = rows.join(snap.select("order_id"), "order_id", "left_anti")
    assert bad.join(new_ids.select("order_id"), "order_id").count() == 0


def _apply_writes_in_python(snap_rows, inserts, updates):
    """Insert then update requests applied one at a time, in plain Python."""
    from decimal import Decimal
    statuses = {"pending", "processing", "shipped", "delivered", "cancelled"}

    def wall(t):
        return t.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)

    def total(q, p):
        if q is None or p is None:
            return None
        t = Decimal(q) * p
        return t if abs(t) <= Decimal("9999999999.99") else None

    table = {r["order_id"]: dict(r) for r in snap_rows}
    rejected = {}
    batches = {}
    for r in inserts:
        if r["order_id"] is not None:
            batches.setdefault((r["batch_id"], r["order_id"]), []).append(r["insert_id"])
    valid = []
    for r in inserts:
        g = set(r["given"])
        row = dict(r)
        now = wall(r["received_at"])
        row["quantity"] = r["quantity"] if "quantity" in g else 1
        row["status"] = r["status"] if "status" in g else "pending"
        row["created_at"] = r["created_at"] if "created_at" in g else now
        row["updated_at"] = now
        row["total_amount"] = total(row["quantity"], row["price"])
        bad = (row["user_id"] is None or row["product_id"] is None or row["price"] is None
               or abs(row["price"]) > Decimal("99999999.99")
               or (row["status"] is not None and row["status"] not in statuses)
               or (row["payment_method"] is not None and len(row["payment_method"]) > 50)
               or (row["quantity"] is not None and row["price"] is not None and row["total_amount"] is None)
               or (row["order_id"] is not None and len(batches[(r["batch_id"], r["order_id"])]) > 1))
        if bad:
            rejected[r["insert_id"]] = r["order_id"]
        else:
            valid.append(row)
    valid.sort(key=lambda r: (r["received_at"], r["insert_id"]))
    claimed = set(table)
    accepted = []
    for r in valid:
        if r["order_id"] is None:
            continue
        if r["order_id"] in claimed:
            rejected[r["insert_id"]] = r["order_id"]
        else:
            claimed.add(r["order_id"])
            accepted.append(r)
    next_id = max(claimed) + 1
    for r in valid:
        if r["order_id"] is None:
            r["order_id"] = next_id
            next_id += 1
            accepted.append(r)
    cols = ["order_id", "user_id", "product_id", "quantity", "price", "total_amount", "status",
            "payment_method", "created_at", "updated_at"]
    for r in accepted:
        table[r["order_id"]] = {c: r[c] for c in cols}
    for u in sorted(updates, key=lambda u: (u["received_at"], u["update_id"])):
        row = table.get(u["order_id"])
        if row is None:
            continue
        g = set(u["given"])
        new = dict(row)
        for c in ("quantity", "price", "status", "payment_method"):
            if c in g:
                new[c] = u[c]
        if (("price" in g and (u["price"] is None or abs(u["price"]) > Decimal("99999999.99")))
                or ("status" in g and u["status"] is not None and u["status"] not in statuses)
                or ("payment_method" in g and u["payment_method"] is not None and len(u["payment_method"]) > 50)):
            rejected[u["update_id"]] = u["order_id"]
            continue
        new["total_amount"] = total(new["quantity"], new["price"])
        if new["quantity"] is not None and new["price"] is not None and new["total_amount"] is None:
            rejected[u["update_id"]] = u["order_id"]
            continue
        if any(new[c] != row[c] or (new[c] is None) != (row[c] is None)
               for c in ("quantity", "price", "status", "payment_method", "total_amount")):
            new["updated_at"] = wall(u["received_at"])
            table[u["order_id"]] = new
    return table, rejected


@pytest.mark.parametrize("which", ["odd"])
def test_apply_order_writes_matches_sequential_python(spark, request, which):
    import datetime as dt

    import pyarrow.parquet as pq
    tables_dir = request.getfixturevalue(which)
    snaps = [r for r in pq.read_table(f"{tables_dir}/order_snapshots.parquet").to_pylist()
             if r["taken_at"] == dt.datetime(2026, 1, 1)]
    for r in snaps:
        r.pop("taken_at")
    inserts = pq.read_table(f"{tables_dir}/order_inserts.parquet").to_pylist()
    updates = pq.read_table(f"{tables_dir}/order_updates.parquet").to_pylist()
    table, rejected = _apply_writes_in_python(snaps, inserts, updates)
    out = w.apply_order_writes(spark, tables_dir).collect()
    got_rows = {r.order_id: r.asDict() for r in out if r.kind == "row"}
    got_rejected = {r.request_id: r.order_id for r in out if r.kind == "rejected"}
    assert got_rejected == rejected
    assert set(got_rows) == set(table)
    for k, row in table.items():
        for c, v in row.items():
            assert got_rows[k][c] == v, (k, c, got_rows[k][c], v)


def test_update_whose_total_overflows_is_rejected(spark):
    import datetime as dt
    from decimal import Decimal

    from tidemark.operators.rules import apply_writes
    from tidemark.schemas import SOURCE_ROW
    utc = dt.timezone.utc
    t0 = dt.datetime(2026, 1, 1)
    # A made-up order whose total is close to the largest stored total.
    table = spark.createDataFrame([(1, 1, 1, 100, Decimal("99999999.99"), Decimal("9999999999.00"),
                                    "pending", "paypal", t0, t0)], SOURCE_ROW)
    inserts = spark.createDataFrame([], "insert_id bigint, batch_id bigint, given array<string>, "
                                        "order_id bigint, user_id int, product_id int, quantity int, "
                                        "price decimal(14,2), status string, payment_method string, "
                                        "created_at timestamp_ntz, received_at timestamp")
    updates = spark.createDataFrame([
        (10, 1, ["quantity"], 101, None, None, None, dt.datetime(2026, 1, 2, tzinfo=utc)),
        (11, 1, ["status"], None, None, "shipped", None, dt.datetime(2026, 1, 3, tzinfo=utc)),
        (12, 1, ["price"], None, Decimal("1.00"), None, None, dt.datetime(2026, 1, 4, tzinfo=utc)),
        (13, 1, ["quantity"], 101, None, None, None, dt.datetime(2026, 1, 5, tzinfo=utc)),
        (14, 99, ["status"], None, None, "no such order, no such status", None, dt.datetime(2026, 1, 5, tzinfo=utc)),
    ], "update_id bigint, order_id bigint, given array<string>, quantity int, price decimal(14,2), "
       "status string, payment_method string, received_at timestamp")
    final, rejected = apply_writes(table, inserts, updates)
    assert [(r.request_id, r.reasons) for r in rejected.collect()] == [(10, ["total_overflow"])]
    row = final.collect()[0]
    assert (row.quantity, row.price, row.total_amount, row.status) == (101, Decimal("1.00"), Decimal("101.00"), "shipped")
    assert row.updated_at == dt.datetime(2026, 1, 5)


def test_many_overflowing_updates_equal_one_at_a_time(spark):
    import datetime as dt
    from decimal import Decimal

    from tidemark.operators.rules import overflowing_updates
    from tidemark.schemas import SOURCE_ROW
    t0 = dt.datetime(2026, 1, 1)
    largest = Decimal("9999999999.99")
    # Made-up orders and updates; many of the updates overflow the total.
    table = spark.createDataFrame([(i, 1, 1, 100, Decimal("99999999.99"), Decimal("9999999999.00"), "pending", None, t0, t0)
                                   for i in (1, 2)], SOURCE_ROW)
    requests = []
    for i in range(240):
        named = [["quantity"], ["price"], ["quantity", "price"], ["status"]][i * 7 % 4]
        requests.append((i, 1 + i // 4 % 2, named, (i * 37) % 200 if "quantity" in named else None,
                         Decimal((i * 7919) % 100) * 1_000_000 if "price" in named else None, t0 + dt.timedelta(hours=i)))
    updates = spark.createDataFrame(requests, "update_id bigint, order_id bigint, given array<string>, quantity int, "
                                              "price decimal(14,2), received_at timestamp")
    want, state = set(), {1: (100, Decimal("99999999.99")), 2: (100, Decimal("99999999.99"))}
    for update_id, order_id, named, quantity, price, _ in requests:
        after = (quantity if "quantity" in named else state[order_id][0], price if "price" in named else state[order_id][1])
        if after[0] * after[1] > largest:
            want.add((update_id, order_id))
        else:
            state[order_id] = after
    assert len(want) > 10
    assert {tuple(r) for r in overflowing_updates(table, updates).collect()} == want
