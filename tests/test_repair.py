"""Repaired dead letters.  All messages are made up."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.repair import judge_again
from tidemark.plans.decode import dead_letter_replay, replay_dead_letters, split_dead_letters, topic_records
from tidemark.schemas import SOURCE_COLUMNS
from tidemark.streaming.recovery import PositionedLake

UTC = dt.timezone.utc
CASES = [
    ('{"ORDER_ID": 1, "Quantity": 2.0}', None, {"order_id": 1, "quantity": 2}),
    ('{"schema": {}, "payload": {"order_id": 2, "status": "a\\"b"}}', None, {"order_id": 2, "status": 'a"b'}),
    ('{"payload": "{\\"order_id\\": 2}", "order_id": 3}', None, {"order_id": 3}),
    ('{"Order_id": 5, "order_id": 4, "ORDER_ID": 6}', None, {"order_id": 4}),
    ('{"Order_Id": 5, "ORDER_ID": 6}', None, {"order_id": 5}),
    ('{"ORDER_ID": 5, "order_id": null}', "no_order_id", {}),
    ('{"order_id": 7, "created_at": "2025-03-01T10:00:00Z", "price": 1.50}', None, {"order_id": 7, "created_at": 1740823200, "price": 1.5}),
    ('{"order_id": 7, "created_at": "2025-13-01T10:00:00Z"}', "bad_cast", {}),
    ('{"order_id": 7, "created_at": "2025-03-01T10:00:00+00:00"}', "bad_cast", {}),
    ('{"order_id": 7, "status": "2025-03-01T10:00:00Z"}', None, {"order_id": 7, "status": "2025-03-01T10:00:00Z"}),
    ('{"order_id": 8, "quantity": "many"}', "bad_cast", {}),
    ('{"payload": {"a": 1}, "order_id": 9}', "no_order_id", {}),
    ('{"order_\\u0130d": 9}', "no_order_id", {}),
    ("  ", "empty", {}),
    ('{"order_id": 1', "malformed", {}),
    ("[1]", "malformed", {}),
]


def letters(spark):
    return spark.createDataFrame([("t", 0, i, text) for i, (text, _, _) in enumerate(CASES)], "topic string, partition int, offset long, value string")


def test_repairs(spark):
    found = {r.offset: r for r in judge_again(letters(spark)).withColumn("seconds", F.unix_seconds("row.created_at")).collect()}
    for i, (text, reason, fields) in enumerate(CASES):
        assert (found[i].reason, found[i].original) == (reason, text)
        if reason is None:
            row = found[i].row.asDict() | {"created_at": found[i].seconds}
            assert {k: v for k, v in row.items() if v is not None} == fields, text


def test_recovered_letters_land_once(spark, tmp_path):
    lake = PositionedLake(spark, str(tmp_path / "lake"))
    for _ in range(2):
        verdicts = replay_dead_letters(letters(spark), lake, str(tmp_path / "verdicts"))
    good = [i for i, (_, reason, _) in enumerate(CASES) if reason is None]
    assert sorted(r.kafka_offset for r in lake.read().collect()) == good
    assert verdicts.where("route = 'dead'").count() == len(CASES) - len(good)


def plainly_repaired(text):
    """The ten members of a message as the repair rules state them, or None if it holds no object."""
    try:
        pairs = json.loads(text, object_pairs_hook=list)
    except ValueError:
        return None
    if not text.strip().startswith("{"):
        return None
    payload = [v for k, v in pairs if k == "payload"]
    if payload and isinstance(payload[-1], list) and payload[-1] and isinstance(payload[-1][0], tuple):
        pairs = payload[-1]
    found = {}
    for name in SOURCE_COLUMNS:
        exact = [v for k, v in pairs if k == name]
        alike = [v for k, v in pairs if re.sub("[A-Z]", lambda m: m[0].lower(), k) == name]
        found[name] = exact[-1] if exact else alike[0] if alike else None
    return found


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_dead_letter_gets_a_verdict(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, dead = split_dead_letters_of(spark, tables_dir)
    found = dead_letter_replay(spark, tables_dir)
    assert sorted((r.partition, r.offset) for r in found.collect()) == sorted((r.partition, r.offset) for r in dead)
    texts = {(r.partition, r.offset): r.value for r in dead}
    recovered = found.where("recovered").withColumn("created_at", F.unix_micros("created_at")).collect()
    assert recovered
    for row in recovered:
        members = plainly_repaired(texts[row.partition, row.offset])
        assert row.reason is None and row.order_id == int(float(members["order_id"]))
        assert row.status == members["status"] and (row.created_at is None) == (members["created_at"] is None)
    for row in found.where("not recovered").collect():
        assert row.reason in ("empty", "malformed", "no_order_id", "bad_cast") and row.order_id is None and row.status is None


def split_dead_letters_of(spark, tables_dir):
    routes = {(r.partition, r.offset) for r in split_dead_letters(spark, tables_dir).where("route = 'dead'").select("partition", "offset").collect()}
    texts = topic_records(spark, tables_dir).where("value IS NOT NULL").select("partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    return routes, [r for r in texts.collect() if (r.partition, r.offset) in routes]
