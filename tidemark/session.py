"""Session helpers: shared work folders and table paths.

Jobs that write (sinks, streaming queries, new table versions) put their
output under the shared folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be on shared storage; only a local session
that has none gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  When neither is set, a local session gets a new temporary
    folder as its checkpoint folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the shared work root."""
    path = _join(work_root(spark), "tidemark", f"{purpose}-{uuid.uuid4().hex}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``root``."""
    return _join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob ``pattern`` on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path)
    return [] if statuses is None else [st.getPath().toString() for st in statuses]


def committed_partitions(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column=<value>`` folders under ``root`` that hold a commit marker.

    Spark writes ``_SUCCESS`` into a folder only when the whole job that
    wrote it has committed, so half-written folders are left out.  Only the
    folder names are listed, never the data.
    """
    values = []
    for path in glob_paths(spark, f"{root.rstrip('/')}/{column}=*/_SUCCESS"):
        folder = path.rstrip("/").rsplit("/", 2)[-2]
        values.append(folder.split("=", 1)[1])
    return sorted(values)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    Makes sure the session has a checkpoint folder first (see
    :func:`work_root`).  The result is fixed: reading it again never
    recomputes, so partition numbers and generated ids stay stable even
    when executors are lost.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
