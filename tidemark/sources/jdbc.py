"""JDBC warehouse tables: whole-table scans, pushed-down queries, appends.

These pass options straight to Spark's JDBC source and sink.  Reads are
split into parallel partitions when a numeric partition column and bounds
are given; appends are batched and run one connection per partition, so
``num_partitions`` caps the load placed on the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import FACT_COLUMNS


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table, optionally split on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 1))
    return reader.load()


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None) -> DataFrame:
    """Run ``query`` inside the database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def max_created_at_query(table: str, column: str = "created_at") -> str:
    """The high-water-mark subquery, computed inside the database."""
    return f'SELECT MAX("{column}") AS max_created_at FROM {table}'


def jdbc_append_sink(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Insert the fact columns of ``df`` into ``table`` with no key check.

    Spark commits each partition separately, so an append that fails
    part-way leaves some partitions written; retry through a keyed merge.
    """
    out = df.select(*FACT_COLUMNS)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    writer = (out.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
