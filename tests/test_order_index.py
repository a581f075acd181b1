"""Orders found through the file index against a search of the whole lake.  The rows are made up."""

from pyspark.sql import functions as F

from tidemark.sources.order_index import OrderIndex

SCHEMA = "order_id long, n int"


def add_file(spark, lake, orders):
    spark.createDataFrame([(o, i) for i, o in enumerate(orders)], SCHEMA).coalesce(1).write.mode("append").parquet(lake)


def test_lookup_reads_only_files_that_can_hold_the_orders(spark, tmp_path):
    lake = str(tmp_path / "my lake")
    schema = spark.createDataFrame([], SCHEMA).schema
    for start in range(0, 100, 10):
        add_file(spark, lake, [*range(start, start + 10), 7, None, start])
    index = OrderIndex(spark, lake, schema=schema)

    def check(keys, files_read):
        found = index.lookup(keys)
        whole = spark.read.parquet(lake).where(F.col("order_id").isin([k for k in keys if k is not None]))
        assert sorted(map(tuple, found.rows.collect())) == sorted(map(tuple, whole.collect()))
        assert found.files_read == files_read
        return found

    assert check([15, 15, None], 10).files == 10  # nothing is indexed yet
    assert index.extend() == 10
    assert index.extend() == 0
    check([15, 15, None], 1)
    check([15, 18, 40], 2)
    check([7], 10)
    check([1000], 0)
    check([None], 0)
    add_file(spark, lake, [15, 200])
    check([15], 2)
    check([1000], 1)
    assert index.extend() == 1
    check([15, 200], 2)
    check([1000], 0)
