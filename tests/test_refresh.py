"""Publishing, repeated ingest and load into lasting folders, and the newest committed version."""

import json

from tidemark.refresh import refresh
from tidemark.schemas import FACT_SCHEMA, TOPIC_RECORD
from tidemark.sources.fact_store import ParquetFactTable
from tidemark.sources.lake import lake_scan, latest_version, write_version
from tidemark.sources.topics import ParquetTopics, publish

TOPIC = "shop.orders"
DAY_MS = 86_400_000


def _publish(spark, folder, first, *days):
    """Made-up messages: one new order for each day after 2025-07-01."""
    records = []
    for i, day in enumerate(days, first):
        value = json.dumps({"order_id": i, "quantity": 1, "status": "pending", "created_at": 1_751_328_000_000 + day * DAY_MS})
        fields = {"value": bytearray(value, "utf-8"), "topic": TOPIC, "partition": 0, "offset": i}
        records.append(tuple(fields.get(f.name) for f in TOPIC_RECORD.fields))
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_each_refresh_adds_only_what_is_new(spark, sf0001, tmp_path):
    topics, lake, facts = (str(tmp_path / name) for name in ("topics", "lake", "facts"))

    def run():
        return refresh(spark, ParquetTopics(topics), TOPIC, lake, facts, sf0001)

    _publish(spark, topics, 0)
    assert run().load_id is None  # an empty topic
    _publish(spark, topics, 0, 0, 1)
    assert sorted(r.order_id for r in run().appended.collect()) == [0, 1]
    assert run().load_id is None
    _publish(spark, topics, 2, 2, 3, 4)
    assert sorted(r.order_id for r in run().appended.collect()) == [2, 3, 4]
    assert lake_scan(spark, lake).count() == 5
    table = ParquetFactTable(spark, facts)
    assert len(table.committed_loads()) == 2
    assert sorted(r.order_id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_latest_version_passes_over_unfinished_writes(spark, tmp_path):
    root, empty = str(tmp_path), spark.createDataFrame([], FACT_SCHEMA)
    assert latest_version(spark, root) is None
    write_version(empty, root)
    newest = write_version(empty, root)
    empty.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v9-unfinished")
    assert latest_version(spark, root).removeprefix("file:") == newest


def test_offsets_follow_time_and_earlier_messages(spark, tmp_path):
    path = str(tmp_path / "topic")
    later = [(TOPIC, f"k{i % 7}", f"v{i}", i % 50) for i in range(400)]
    for messages in ([(TOPIC, "k", f"s{i}", 99) for i in range(100)], later):
        publish(spark.createDataFrame(messages, "topic string, key string, value string, ts long").repartition(5), "ts", path)
    rows = sorted((r.offset, bytes(r.value).decode(), r.timestamp) for r in spark.read.parquet(path).collect())
    assert len({offset for offset, _, _ in rows}) == 500
    assert all(value[0] == "s" for _, value, _ in rows[:100])
    times = [time for _, _, time in rows[100:]]
    assert times == sorted(times)
