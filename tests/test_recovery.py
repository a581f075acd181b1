"""A lake completed after its checkpoint was lost.  All messages are made up."""

import json
from collections import Counter

from tidemark.schemas import LAKE_ROW, TOPIC_RECORD
from tidemark.sources.topics import ParquetTopics, change_stream_source
from tidemark.streaming.ingest import resume_lake_ingest
from tidemark.streaming.recovery import PositionedLake, recover_lake_ingest

TOPIC = "shop.orders"


def message(partition, offset):
    """One order per position; every fifth value cannot be read, every seventh is missing."""
    value = "{broken" if offset % 5 == 0 else None if offset % 7 == 0 else json.dumps({"order_id": partition * 1000 + offset, "__op": "c"})
    return (b"k", None if value is None else value.encode(), TOPIC, partition, offset, None, 0)


def publish(spark, folder, positions):
    rows = [message(p, o) for p, o in positions]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def held(lake):
    return Counter((r.kafka_partition, r.kafka_offset, r.order_id) for r in lake.read().collect())


def expected(positions):
    return Counter({(p, o, None if o % 5 == 0 or o % 7 == 0 else p * 1000 + o): 1 for p, o in positions})


def test_lake_is_completed_and_goes_on(spark, tmp_path):
    topic, old, path = (str(tmp_path / name) for name in ("topic", "old", "lake"))
    everything = [(p, o) for p in (0, 1) for o in range(40)]
    some = [(p, o) for p, o in everything if (p + o) % 3 == 0]
    publish(spark, old, some + some[:4])  # four records are repeated at their position
    resume_lake_ingest(change_stream_source(spark, ParquetTopics(old), TOPIC), path, f"{path}_old", LAKE_ROW, metadata=True)
    lake = PositionedLake(spark, path)
    assert sum(held(lake).values()) == len(some) + 4
    seen_before = lake.read()  # a reader that began before the recovery

    def recover(checkpoint):
        recover_lake_ingest(change_stream_source(spark, ParquetTopics(topic), TOPIC), lake, str(tmp_path / checkpoint))

    publish(spark, topic, everything + everything[10:20])
    recover("new")
    assert held(lake) == expected(everything)
    assert seen_before.count() == len(some) + 4
    recover("new")
    assert held(lake) == expected(everything)
    later = [(p, o) for p in (0, 1, 2) for o in range(40, 50)]
    publish(spark, topic, later)
    recover("new")
    assert held(lake) == expected(everything + later)
    recover("lost again")
    assert held(lake) == expected(everything + later)


def test_a_write_that_fails_is_not_read_and_lands_again(spark, tmp_path):
    lake = PositionedLake(spark, str(tmp_path / "lake"))
    assert lake.read().count() == 0
    records = spark.createDataFrame([message(0, o) for o in range(1, 5)], TOPIC_RECORD)
    spark.createDataFrame([], lake.read().schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{lake.parts}/landed=unfinished")
    lake.add_missing(records)
    lake.add_missing(records)
    lake.add_missing(records.limit(0))
    assert held(lake) == expected([(0, o) for o in range(1, 5)])
