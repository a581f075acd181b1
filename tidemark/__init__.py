"""tidemark: change-data-capture and incremental warehouse loading on Spark.

The library turns table snapshots and change events into keyed JSON
messages, lands topics of such messages in a Parquet lake with
checkpointed Structured Streaming, checks rows against the source table's
rules, and loads a star-schema fact table incrementally past a high-water
mark with dimension lookups.  Every operator is a plain function over
DataFrames, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
