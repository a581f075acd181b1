"""Warehouse load jobs against SQL stating what they return."""

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import load

CASES = [
    (load.high_water_mark, load.HIGH_WATER_MARK_SQL),
    (load.filter_after_mark, load.FILTER_AFTER_MARK_SQL),
    (load.skip_if_empty, load.SKIP_IF_EMPTY_SQL),
    (load.normalize_timestamp, load.NORMALIZE_TIMESTAMP_SQL),
    (load.timestamp_to_date, load.TIMESTAMP_TO_DATE_SQL),
    (load.join_date_dim, load.JOIN_DATE_DIM_SQL),
    (load.join_status_dim, load.JOIN_STATUS_DIM_SQL),
    (load.join_payment_dim, load.JOIN_PAYMENT_DIM_SQL),
    (load.project_fact, load.PROJECT_FACT_SQL),
    (load.incremental_fact_load_job, load.INCREMENTAL_FACT_LOAD_SQL),
    (load.initial_fact_load, load.INITIAL_FACT_LOAD_SQL),
    (load.lake_scan, load.LAKE_SCAN_SQL),
    (load.merge_fact_load, load.MERGE_FACT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_jobs_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_jobs_odd(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_lake_scan_of_empty_and_missing_folders(spark):
    import os

    from pyspark.errors import AnalysisException

    from tidemark.schemas import LAKE_SCHEMA
    from tidemark.session import new_work_dir
    from tidemark.sources.lake import lake_scan

    empty = new_work_dir(spark, "empty-lake")
    os.makedirs(empty, exist_ok=True)
    df = lake_scan(spark, empty)
    assert df.schema == LAKE_SCHEMA and df.count() == 0
    with pytest.raises(AnalysisException):
        lake_scan(spark, empty + "/missing").count()


def test_initial_load_of_empty_lake_writes_nothing(spark, odd):
    from tidemark.schemas import LAKE_SCHEMA
    from tidemark.session import new_work_dir
    from tidemark.sources.fact_store import ParquetFactTable

    target = ParquetFactTable(spark, new_work_dir(spark, "empty-initial") + "/fact")
    empty_lake = spark.createDataFrame([], LAKE_SCHEMA)
    result = load.incremental_fact_load(spark, empty_lake, target, load.dimensions_loader(spark, odd))
    assert result.load_id is None and not target.exists()
