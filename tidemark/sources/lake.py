"""The Parquet lake: scans, committed reads and new table versions.

A lake folder written by a streaming file sink lists its committed files in
``_spark_metadata``; Spark's Parquet reader follows that log, so readers
only ever see finished micro-batches.  Rewrites (partitioning, compaction,
merges) never touch such a folder: they write a complete new version in a
new folder and readers switch to it only once it is committed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schemas import LAKE_SCHEMA
from tidemark.session import glob_paths


def lake_scan(spark: SparkSession, path: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """Read every committed lake file under ``path`` with ``schema``.

    An existing empty folder gives no rows with the given schema; a missing
    folder is an error.
    """
    return spark.read.schema(schema).parquet(path)


def version_name() -> str:
    """A new version folder name that sorts after earlier ones."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None) -> str:
    """Write ``df`` as a complete new version under ``root``; return its path.

    The previous versions stay readable; :func:`latest_version` names the
    new one only after Spark has committed the whole job (the ``_SUCCESS``
    marker).
    """
    path = f"{root.rstrip('/')}/{version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one committed table version."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``; None if there is none.

    A version that is still being written, or whose write failed, is passed over.
    """
    markers = glob_paths(spark, f"{root.rstrip('/')}/v*/_SUCCESS")
    return max((marker.rsplit("/", 1)[0] for marker in markers), default=None)
