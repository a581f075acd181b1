"""Find the lake files that hold given orders without reading the lake.

The index is a table of (order_id, file), sorted by order, so a lookup reads
only the row groups whose range holds a wanted order.  It is written in
portions, one for each time files were added.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import LAKE_SCHEMA
from tidemark.session import committed_partitions

PORTION = "portion"


class Found(NamedTuple):
    """Rows of the wanted orders, and how many of the lake's files were read for them."""
    rows: DataFrame
    files_read: int
    files: int


class OrderIndex:
    """An index of the Parquet lake in ``lake_path``, kept in ``<lake_path>_index`` unless ``path`` is given."""

    def __init__(self, spark: SparkSession, lake_path: str, path: str | None = None, schema: T.StructType = LAKE_SCHEMA,
                 key: str = "order_id"):
        self.spark, self.lake_path, self.schema, self.key = spark, lake_path, schema, key
        self.path = (path or f"{lake_path.rstrip('/')}_index").rstrip("/")

    def _read(self, kind: str) -> DataFrame | None:
        """All committed portions of the ``orders`` or the ``files`` that the index knows."""
        root = f"{self.path}/{kind}"
        portions = committed_partitions(self.spark, root, PORTION)
        fields = [T.StructField("file", T.StringType())]
        if kind == "orders":
            fields.insert(0, T.StructField(self.key, T.LongType()))
        return self.spark.read.schema(T.StructType(fields)).parquet(*[f"{root}/{PORTION}={p}" for p in portions]) if portions else None

    def _read_files(self, files: Iterable[str]) -> DataFrame:
        """Rows of ``files``, whose names are URLs with their special characters escaped."""
        return self.spark.read.schema(self.schema).parquet(*map(unquote, sorted(files)))

    def lake_files(self) -> set[str]:
        return set(self.spark.read.schema(self.schema).parquet(self.lake_path).inputFiles())

    def covered_files(self) -> set[str]:
        known = self._read("files")
        return set() if known is None else {r.file for r in known.collect()}

    def extend(self) -> int:
        """Index the files added to the lake since the last time; returns their number.

        A portion counts only once its list of files is written, so a run
        that fails part-way is simply run again.
        """
        new = sorted(self.lake_files() - self.covered_files())
        if not new:
            return 0
        portion = f"{PORTION}=p{uuid.uuid4().hex}"
        pairs = self._read_files(new).where(F.col(self.key).isNotNull()).select(F.col(self.key).cast("long"), F.input_file_name().alias("file")).distinct()
        pairs.repartitionByRange(self.key, "file").sortWithinPartitions(self.key).write.parquet(f"{self.path}/orders/{portion}")
        self.spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.parquet(f"{self.path}/files/{portion}")
        return len(new)

    def lookup(self, keys: Iterable[int | None]) -> Found:
        """All lake rows of the orders in ``keys``, once per occurrence.

        Files that the index does not cover yet are searched too.  ``keys``
        is a short list; None never matches.
        """
        wanted = sorted({k for k in keys if k is not None})
        files = self.lake_files()
        chosen, pairs = files - self.covered_files(), self._read("orders")
        if pairs is not None:
            chosen |= files & {r.file for r in pairs.where(F.col(self.key).isin(wanted)).select("file").distinct().collect()}
        if not chosen or not wanted:
            return Found(self.spark.createDataFrame([], self.schema), 0, len(files))
        return Found(self._read_files(chosen).where(F.col(self.key).isin(wanted)), len(chosen), len(files))
