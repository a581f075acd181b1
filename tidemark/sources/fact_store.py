"""Append-only fact tables kept as Parquet, one partition per load.

Each load appends its rows as a new ``load_id=<id>`` partition, so the rows
one load appended can be read back alone (partition pruning) and a load
that failed part-way (no commit marker) is never read.  Readers of the
whole table select the ten fact columns.

After a load commits, a one-row summary (row count and largest
``created_at``) is written to ``_loads/load_id=<id>``.  The high-water
mark is then the largest of these summaries, so finding it reads one tiny
file per load instead of the whole table; a committed load without a
summary is scanned instead, so a summary lost in a crash costs time, never
correctness.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import FACT_COLUMNS, FACT_SCHEMA
from tidemark.session import committed_partitions

LOAD_COLUMN = "load_id"
SUMMARY_FOLDER = "_loads"
_WITH_LOAD = T.StructType(FACT_SCHEMA.fields + [T.StructField(LOAD_COLUMN, T.StringType())])


def new_load_id() -> str:
    """A load id that sorts after earlier ones and never looks numeric."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"L{stamp}{uuid.uuid4().hex[:8]}"


class ParquetFactTable:
    """A fact table stored as Parquet under ``root``, partitioned by load.

    Rows of an existing table given as ``base`` belong to the table without
    being copied: they are read where they are, and loads write beside them.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = None if base is None else base.select(*FACT_COLUMNS)

    def committed_loads(self) -> list[str]:
        """Ids of the loads whose write committed in full."""
        return committed_partitions(self.spark, self.root, LOAD_COLUMN)

    def _read_all(self) -> DataFrame | None:
        loads = self.committed_loads()
        if not loads:
            return None
        paths = [f"{self.root}/{LOAD_COLUMN}={i}" for i in loads]
        return self.spark.read.schema(_WITH_LOAD).option("basePath", self.root).parquet(*paths)

    def exists(self) -> bool:
        """True when the table has a base or at least one committed load."""
        return self.base is not None or bool(self.committed_loads())

    @cached_property
    def _base_mark(self) -> int | None:
        return None if self.base is None else self.base.agg(F.max(F.unix_micros("created_at"))).first()[0]

    def read(self, with_load_id: bool = False) -> DataFrame:
        """All committed fact rows; an absent table reads as empty.

        A load that failed part-way left no commit marker and is not read,
        so a retry loads its rows again.  Rows of the base have no load id.
        """
        loaded = self._read_all()
        base = self.base if self.base is not None else self.spark.createDataFrame([], FACT_SCHEMA)
        df = base.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
        if loaded is not None:
            df = loaded if self.base is None else df.unionByName(loaded)
        return df if with_load_id else df.select(*FACT_COLUMNS)

    def read_load(self, load_id: str) -> DataFrame:
        """The rows one load appended."""
        return self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.root}/{LOAD_COLUMN}={load_id}")

    def append(self, rows: DataFrame, load_id: str | None = None) -> str:
        """Append ``rows`` as a new load, then record its summary; returns its id."""
        load_id = load_id or new_load_id()
        rows.select(*FACT_COLUMNS).write.mode("append").parquet(f"{self.root}/{LOAD_COLUMN}={load_id}")
        self._summarize(load_id)
        return load_id

    def _summarize(self, load_id: str) -> None:
        summary = self.read_load(load_id).agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("created_at")).alias("max_created_us"))
        summary.coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/{SUMMARY_FOLDER}/{LOAD_COLUMN}={load_id}")

    def replace_load(self, rows: DataFrame, load_id: str) -> str:
        """Write ``rows`` as load ``load_id``, replacing an earlier attempt of it."""
        rows.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/{LOAD_COLUMN}={load_id}")
        self._summarize(load_id)
        return load_id

    def mark_micros(self, exclude: str | None = None) -> int | None:
        """Largest non-NULL created_at as epoch microseconds (NULL if none).

        Uses the per-load summaries; committed loads without one are scanned.
        Load ``exclude`` is left out, so a replayed load can redo itself.
        """
        loads = [i for i in self.committed_loads() if i != exclude]
        if not loads:
            return self._base_mark
        summaries = set(committed_partitions(self.spark, f"{self.root}/{SUMMARY_FOLDER}", LOAD_COLUMN))
        best = [self._base_mark]
        known = [i for i in loads if i in summaries]
        if known:
            paths = [f"{self.root}/{SUMMARY_FOLDER}/{LOAD_COLUMN}={i}" for i in known]
            best.append(self.spark.read.parquet(*paths).agg(F.max("max_created_us")).first()[0])
        unknown = [i for i in loads if i not in summaries]
        if unknown:
            paths = [f"{self.root}/{LOAD_COLUMN}={i}" for i in unknown]
            best.append(self.spark.read.schema(FACT_SCHEMA).parquet(*paths)
                        .agg(F.max(F.unix_micros("created_at"))).first()[0])
        values = [b for b in best if b is not None]
        return max(values) if values else None
