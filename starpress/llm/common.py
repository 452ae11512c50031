"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpress.session import scratch_path, shuffles_dropped

# White space that separates words: blank, tab, line feed, vertical tab, form feed and
# carriage return. Python's ``bytes.split()`` uses the same set.
WORD = r"[^\x20\x09-\x0D]+"

# Folders written by ``stored`` for the result that ``stored_alone`` is preparing.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint location and read it back.

    This cuts the lineage: later steps read the written files, which outlive lost
    executors, and every reader sees the same rows. The shuffle files of the step are dropped.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(prepare: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``prepare`` returns, then delete the steps that it stored on the way.

    Otherwise a job of many steps keeps all of them on disk. Nothing else may read these steps afterwards.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        df = prepare()
    finally:
        _steps.reset(outer)
    result = stored(df, name)
    spark = df.sparkSession
    for step in steps:
        folder = spark._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def id_remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus`` (a null key: remainder null)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.crc32(col.cast("string").cast("binary")) % modulus


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; null text becomes empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col, F.lit("")).cast("binary")
