"""Land new change messages in a lasting lake and load them into a lasting fact table.

    python -m tidemark.refresh /data/topics retail.storefront.orders /data/lake /data/facts /data/dimensions
    python -m tidemark.refresh broker:9092 retail.storefront.orders /data/lake /data/facts /data/dimensions --broker

Run it as often as you like with the same folders: each run lands only the
messages that arrived since the last one, then appends the lake rows past the
fact table's high-water mark.  A run that fails part-way is simply run again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.load import LoadResult, dimensions_loader, incremental_fact_load
from tidemark.schemas import LAKE_ROW
from tidemark.sources.fact_store import ParquetFactTable
from tidemark.sources.lake import lake_scan
from tidemark.sources.topics import KafkaTopics, ParquetTopics, change_stream_source
from tidemark.streaming.ingest import resume_lake_ingest


def refresh(spark: SparkSession, source: KafkaTopics | ParquetTopics, topic: str,
            lake_dir: str, fact_dir: str, dimensions_dir: str) -> LoadResult:
    """Bring the lake in ``lake_dir`` and the fact table in ``fact_dir`` up to date.

    Both are created on the first run.  The lake's checkpoint is kept in
    ``<lake_dir>_checkpoint``; lake and checkpoint belong together.
    ``dimensions_dir`` holds ``dim_date``, ``dim_order_status`` and
    ``dim_payment_method`` as Parquet.
    """
    lake_dir = lake_dir.rstrip("/")
    records = change_stream_source(spark, source, topic)
    resume_lake_ingest(records, lake_dir, f"{lake_dir}_checkpoint", LAKE_ROW, metadata=True)
    return incremental_fact_load(spark, lake_scan(spark, lake_dir), ParquetFactTable(spark, fact_dir),
                                 dimensions_loader(spark, dimensions_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark.refresh", description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of topic records as Parquet, or broker addresses with --broker")
    parser.add_argument("topic")
    parser.add_argument("lake_dir")
    parser.add_argument("fact_dir")
    parser.add_argument("dimensions_dir", help="folder holding the three dimension tables")
    parser.add_argument("--broker", action="store_true", help="read the topic from a message broker")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tidemark refresh").getOrCreate()
    source = KafkaTopics(args.source) if args.broker else ParquetTopics(args.source)
    done = refresh(spark, source, args.topic, args.lake_dir, args.fact_dir, args.dimensions_dir)
    print(f"appended load {done.load_id}: {done.appended.count()} rows" if done.load_id else "nothing new to load")


if __name__ == "__main__":
    main()
