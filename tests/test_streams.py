"""Streaming jobs: the committed output equals the batch result."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import message_rules as R
from tests.compare import assert_same_rows, spark_rows
from tidemark.operators import decode as dec
from tidemark.plans import decode, load
from tidemark.plans import streams as s
from tidemark.schemas import LAKE_ROW, LAKE_SCHEMA
from tidemark.streaming import ingest

SQL_CASES = [
    (s.change_stream_source, s.CHANGE_STREAM_SOURCE_SQL),
    (s.lake_stream_sink, s.LAKE_STREAM_SINK_SQL),
    (s.stream_change_counts_windowed, s.STREAM_CHANGE_COUNTS_WINDOWED_SQL),
    (s.stream_dedup_redeliveries, s.STREAM_DEDUP_REDELIVERIES_SQL),
    (s.stream_upsert_current_state, s.STREAM_UPSERT_CURRENT_STATE_SQL),
    (s.stream_fact_load, load.INCREMENTAL_FACT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_jobs(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("metadata", [False, True])
def test_stream_ingest_equals_batch(spark, odd, metadata):
    job = s.stream_ingest_with_metadata if metadata else s.stream_ingest
    got = job(spark, odd)
    want = dec.type_messages(decode.topic_records(spark, odd), LAKE_ROW, metadata)
    assert got.columns == want.columns
    assert spark_rows(got) == spark_rows(want)
    if metadata:
        assert got.where(F.col("kafka_partition").isNull() | F.col("kafka_offset").isNull()).count() == 0


def test_stream_dead_letters_equal_batch(spark, odd):
    got = s.stream_dead_letter_split(spark, odd)
    routed = decode.split_dead_letters(spark, odd).where("route = 'dead'")
    assert sorted((r.partition, r.offset, r.reason) for r in got.collect()) == \
        sorted((r.partition, r.offset, r.reason) for r in routed.collect())


def test_dead_letter_ingest_holds_message_texts_of_dead_letters_only(spark, odd, tmp_path, monkeypatch):
    frame, held = type(spark.range(1)), []
    persist = frame.persist

    def watched(df, *level):
        found = persist(df, *level)
        held.append((found.columns, found.where("reason IS NULL AND value IS NOT NULL").count()))
        return found

    monkeypatch.setattr(frame, "persist", watched)
    stream = s.subscribe(spark, s._topics(odd), s.ORDERS_TOPIC, "earliest").where("value IS NOT NULL")
    s._run(ingest.start_dead_letter_ingest(stream, *(str(tmp_path / x) for x in ("lake", "dead", "checkpoint"))))
    assert held and all("key" not in columns and texts == 0 for columns, texts in held)
    good, _ = dec.split_dead_letters(decode.topic_records(spark, odd).where("value IS NOT NULL"), LAKE_ROW)
    landed = spark.read.parquet(str(tmp_path / "lake"))
    assert good.count() and spark_rows(landed.select(good.columns)) == spark_rows(good)
    assert landed.columns == [*LAKE_SCHEMA.names, "batch_id"]


def test_multi_topic_notes(spark, odd):
    import pyarrow.parquet as pq
    recs = [r for r in pq.read_table(f"{odd}/change_records.parquet").to_pylist()
            if r["topic"] == s.NOTES_TOPIC]
    want = []
    for r in recs:
        obj = R.parse_object(None if r["value"] is None else r["value"].decode()) or {}
        want.append((R.parse_int(obj.get("note_id")), R.parse_int(obj.get("order_id")), obj.get("body"),
                     R.parse_epoch_ms(obj.get("created_at"))))
    got = spark_rows(s.multi_topic_ingest(spark, odd))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_latest_offsets_skip_existing_records(spark, odd):
    from tidemark.sources.topics import ParquetTopics, change_stream_source
    from tidemark.session import new_work_dir
    from tidemark.streaming import ingest
    work = new_work_dir(spark, "latest")
    stream = change_stream_source(spark, ParquetTopics(f"{odd}/change_records.parquet"), s.ORDERS_TOPIC, "latest")
    q = ingest.start_parquet_sink(stream, f"{work}/out", f"{work}/cp")
    q.awaitTermination()
    from tidemark.schemas import TOPIC_RECORD
    assert spark.read.schema(TOPIC_RECORD).parquet(f"{work}/out").count() == 0


def test_restart_with_and_without_new_input(spark, odd):
    from tidemark.schemas import TOPIC_RECORD
    from tidemark.session import new_work_dir
    from tidemark.sources.topics import ParquetTopics, change_stream_source
    from tidemark.streaming.ingest import UsedSinkError, resume_lake_ingest

    work = new_work_dir(spark, "restart-test")
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{odd}/change_records.parquet")
    cut = records.select(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    early = records.where(F.unix_millis("timestamp") <= cut)
    late = records.where(F.unix_millis("timestamp") > cut)
    # Two files in the first portion, read one file per micro-batch.
    early.repartition(2).write.parquet(f"{work}/topic")
    lake, cp = f"{work}/lake", f"{work}/cp"

    def run():
        stream = change_stream_source(spark, ParquetTopics(f"{work}/topic"), s.ORDERS_TOPIC,
                                      max_files_per_trigger=1)
        return resume_lake_ingest(stream, lake, cp)

    first = run()
    assert first.lastProgress is not None
    run()  # restart with no new input changes nothing
    assert spark.read.schema(LAKE_ROW).parquet(lake).count() == early.where(
        F.col("topic") == s.ORDERS_TOPIC).count()
    late.write.mode("append").parquet(f"{work}/topic")
    run()
    got = spark.read.schema(LAKE_ROW).parquet(lake)
    want = dec.type_messages(records.where(F.col("topic") == s.ORDERS_TOPIC), LAKE_ROW)
    assert spark_rows(got) == spark_rows(want)
    with pytest.raises(UsedSinkError):
        stream = change_stream_source(spark, ParquetTopics(f"{work}/topic"), s.ORDERS_TOPIC)
        resume_lake_ingest(stream, lake, f"{work}/fresh-cp")


def test_current_state_ignores_batch_boundaries_and_order(spark, odd, duck_odd):
    from tidemark.schemas import LAKE_SCHEMA
    from tidemark.session import new_work_dir
    from tidemark.sources.topics import parquet_stream
    from tidemark.streaming import stateful

    work = new_work_dir(spark, "state-batches")
    lake = spark.read.schema(LAKE_SCHEMA).parquet(f"{odd}/lake_orders.parquet")
    # Newest rows first, in three files, so older changes arrive after newer ones.
    order = F.coalesce(F.unix_micros("updated_at"), F.lit(0))
    ranked = lake.withColumn("_r", F.ntile(3).over(Window.orderBy(order.desc())))
    for part in (1, 2, 3):
        ranked.where(F.col("_r") == part).drop("_r").coalesce(1).write.mode("append").parquet(f"{work}/in")
    rows = parquet_stream(spark, f"{work}/in", LAKE_SCHEMA, max_files_per_trigger=1)
    q = stateful.start_current_state(rows, f"{work}/state", f"{work}/cp", s.LAKE_CURRENT, merge_every=2)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    got = stateful.read_current_state(spark, f"{work}/state", s.LAKE_CURRENT)
    assert_same_rows(got, duck_odd, s.STREAM_UPSERT_CURRENT_STATE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_notes_current_matches_python(spark, request, which):
    import pyarrow.parquet as pq
    tables_dir = request.getfixturevalue(which)
    recs = [r for r in pq.read_table(f"{tables_dir}/change_records.parquet").to_pylist()
            if r["topic"] == s.NOTES_TOPIC]
    best = {}
    for r in recs:
        obj = R.parse_object(None if r["value"] is None else r["value"].decode("utf-8", "replace")) or {}
        note = R.parse_int(obj.get("note_id"))
        if note is None:
            continue
        ts = R.parse_int(obj.get("__ts_ms"))
        order = ((ts is not None, ts or 0), (True, r["partition"]), (True, r["offset"]))
        row = (note, R.parse_int(obj.get("order_id")), obj.get("body"), R.parse_epoch_ms(obj.get("created_at")))
        gone = obj.get("__deleted") == "true" or obj.get("__op") == "d"
        if note not in best or order > best[note][0]:
            best[note] = (order, row, gone)
    want = sorted((row for _, row, gone in best.values() if not gone), key=repr)
    got = sorted(spark_rows(s.order_notes_current(spark, tables_dir)), key=repr)
    assert got == want


def test_topic_source_options(spark, odd):
    from tidemark.sources.topics import KafkaTopics, ParquetTopics, change_stream_source
    with pytest.raises(ValueError):
        change_stream_source(spark, ParquetTopics(f"{odd}/change_records.parquet"), s.ORDERS_TOPIC, "newest")
    try:
        stream = change_stream_source(spark, KafkaTopics("broker.invalid:9092", {"maxOffsetsPerTrigger": "100"}),
                                      s.ORDERS_TOPIC)
    except Exception as err:  # the broker connector is not installed here
        assert "kafka" in str(err).lower()
    else:
        assert stream.isStreaming and stream.columns == ["key", "value", "topic", "partition", "offset",
                                                         "timestamp", "timestampType"]
