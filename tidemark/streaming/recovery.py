"""Carry on with a lake whose ingest lost its checkpoint.

Lake rows that were landed with change metadata name the partition and
offset of their message.  So progress can be read from the lake itself: an
ingest that starts again from the beginning of the topic lands exactly the
messages whose positions the lake lacks, and leaves a checkpoint to go on
from.

The rows it lands lie in folders of their own beside the stream's lake
folder, one per micro-batch.  Each is read only once Spark has committed
it, and no file that readers use is ever changed, so the lake stays whole
while it is repaired.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import LAKE_ROW, LAKE_SCHEMA
from tidemark.session import committed_partitions, glob_paths
from tidemark.sources.lake import latest_version, write_version
from tidemark.streaming.ingest import lake_rows

POSITION = ["kafka_partition", "kafka_offset"]
PART_COLUMN = "landed"


class PositionedLake:
    """The lake in ``path``, with the rows that recovered ingests have added to it.

    ``path`` is the folder of the lost ingest; it may be missing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.parts, self.cleaned = f"{self.path}_recovered", f"{self.path}_cleaned"

    def _streamed(self) -> DataFrame:
        """What the lost ingest landed, without repeats once :meth:`drop_repeats` has found some."""
        folder = latest_version(self.spark, self.cleaned) or self.path
        if not glob_paths(self.spark, folder):
            return self.spark.createDataFrame([], LAKE_SCHEMA)
        return self.spark.read.schema(LAKE_SCHEMA).parquet(folder)

    def read(self) -> DataFrame:
        """All committed rows."""
        parts = [f"{self.parts}/{PART_COLUMN}={name}" for name in committed_partitions(self.spark, self.parts, PART_COLUMN)]
        streamed = self._streamed()
        return streamed.unionByName(self.spark.read.schema(LAKE_SCHEMA).parquet(*parts)) if parts else streamed

    def drop_repeats(self) -> None:
        """Leave one row for each message position that the lost ingest landed more than once.

        A topic with repeated records causes them.  Only then are rows
        rewritten, as a new version that readers see when it is complete.
        Rows without a position are all kept.
        """
        streamed = self._streamed()
        placed = F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
        repeats = streamed.where(placed).groupBy(*POSITION).count().where("count > 1")
        if not repeats.isEmpty():
            write_version(streamed.where(placed).dropDuplicates(POSITION).unionByName(streamed.where(~placed)), self.cleaned)

    def add_missing(self, records: DataFrame) -> None:
        """Land each record whose position the lake lacks, once.

        Only positions from the smallest offset in ``records`` on are looked
        up, so records at the end of a topic cost no scan of the lake.
        """
        first = records.agg(F.min("offset")).first()[0]
        if first is None:
            return
        known = self.read().where(F.col("kafka_offset") >= first).select(
            F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        missing = records.join(known, ["partition", "offset"], "left_anti").dropDuplicates(["partition", "offset"])
        lake_rows(missing, LAKE_ROW, metadata=True).write.parquet(f"{self.parts}/{PART_COLUMN}=p{uuid.uuid4().hex}")


def recover_lake_ingest(records: DataFrame, lake: PositionedLake, checkpoint: str) -> None:
    """Land every message of the stream ``records`` that ``lake`` lacks, up to the topic's present end.

    Start it with a new ``checkpoint`` when the old one is lost, and with the
    same one from then on: each run goes on where the last one stopped.  A
    micro-batch that is replayed, or a checkpoint lost again, adds nothing
    twice.
    """
    if not glob_paths(lake.spark, f"{checkpoint.rstrip('/')}/commits/*"):
        lake.drop_repeats()
    query = (records.writeStream.foreachBatch(lambda batch, _: lake.add_missing(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
