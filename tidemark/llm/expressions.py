"""Small helpers for array expressions that run inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

CHUNK = 256
SPACE = r"[ \t\n\x0B\f\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once even where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACE), "")


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """For each value, ``combine`` over it and all before it; ``combine`` must be associative.

    An array that grows value by value would be copied each time, so the
    values are added up within chunks first and then across chunks.
    """
    def scan(some: Column, first: Column) -> Column:
        """``first`` and then the running results."""
        return F.aggregate(some, F.array(first), lambda found, x: F.concat(found, F.array(combine(F.element_at(found, -1), x))))

    chunks = F.when(F.size(values) > 0, F.transform(
        F.sequence(F.lit(0), F.size(values) - 1, F.lit(CHUNK)), lambda at: scan(F.slice(values, at + 1, CHUNK), start))).otherwise(F.array())
    return let(chunks, lambda inner: let(scan(F.transform(inner, lambda c: F.element_at(c, -1)), start), lambda before: F.flatten(F.transform(
        inner, lambda c, i: F.transform(F.slice(c, F.lit(2), F.size(c)), lambda x: combine(F.get(before, i), x))))))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, so later jobs read it instead of computing it again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
