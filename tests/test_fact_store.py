"""The fact table: per-load partitions, commit markers and load summaries."""

import datetime as dt

from tidemark.schemas import FACT_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources.fact_store import LOAD_COLUMN, ParquetFactTable

UTC = dt.timezone.utc


def _rows(spark, *times):
    return spark.createDataFrame([(i, None, None, None, None, None, None, None, None, t)
                                  for i, t in enumerate(times)], FACT_SCHEMA)


def _micros(t):
    return int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)


def test_mark_from_summaries_and_unsummarized_loads(spark):
    table = ParquetFactTable(spark, new_work_dir(spark, "fact-store") + "/fact")
    assert table.mark_micros() is None and table.read().count() == 0
    t1, t2, t3 = (dt.datetime(2025, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    table.append(_rows(spark, t1, None))
    table.append(_rows(spark, t2))
    assert table.mark_micros() == _micros(t2)
    # A committed load written without a summary is still counted.
    _rows(spark, t3).write.parquet(f"{table.root}/{LOAD_COLUMN}=Lmanual")
    assert table.mark_micros() == _micros(t3)
    assert table.read().count() == 4


def test_uncommitted_load_is_ignored(spark):
    table = ParquetFactTable(spark, new_work_dir(spark, "fact-store") + "/fact")
    table.append(_rows(spark, dt.datetime(2025, 1, 1, tzinfo=UTC)))
    # A load whose files were written but whose job never committed.
    _rows(spark, dt.datetime(2030, 1, 1, tzinfo=UTC)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/{LOAD_COLUMN}=Lbroken")
    assert table.read().count() == 1
    assert table.mark_micros() == _micros(dt.datetime(2025, 1, 1, tzinfo=UTC))


def test_loads_are_written_beside_the_base(spark):
    t1, t2 = (dt.datetime(2025, 1, d, tzinfo=UTC) for d in (1, 2))
    table = ParquetFactTable(spark, new_work_dir(spark, "fact-store") + "/fact", base=_rows(spark, t1, None))
    assert table.exists() and table.mark_micros() == _micros(t1) and table.read().count() == 2
    load_id = table.append(_rows(spark, t2))
    assert table.committed_loads() == [load_id]
    assert table.mark_micros() == _micros(t2) and table.mark_micros(exclude=load_id) == _micros(t1)
    assert sorted(str(r[LOAD_COLUMN]) for r in table.read(with_load_id=True).collect()) == [load_id, "None", "None"]
