"""Table sinks: plain tables, month-partitioned facts laid out by date key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..session import partition_count, scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet; returns the path."""
    df.write.mode(mode).parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint location and read it back, so that
    later steps neither repeat the work nor lose it with an executor."""
    path = write_table(df, scratch_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_id(date_id_col: str = "date_id"):
    """yyyymm of an integer yyyymmdd key."""
    return (F.col(date_id_col) / 100).cast("int")


def write_by_month(df: DataFrame, path: str, id_col: str, mode: str = "overwrite",
                   num_partitions: int | None = None) -> str:
    """Write a fact partitioned by ``month_id`` with rows sorted by date key in every file.

    Rows are range-partitioned on (date_id, id) so each task writes a contiguous
    stretch of days into few month folders, and a busy day is still split over
    tasks by the id. Files are sorted by date key, so row-group statistics
    prune date-range reads inside a month.
    """
    n = num_partitions or partition_count(df.sparkSession)
    laid_out = (df.withColumn("month_id", month_id())
                .repartitionByRange(n, "date_id", id_col)
                .sortWithinPartitions("month_id", "date_id", id_col))
    laid_out.write.mode(mode).partitionBy("month_id").parquet(path)
    return path


def publish(name: str, table: DataFrame, rejects: DataFrame | None = None,
            out: str | None = None) -> DataFrame:
    """Write a result below ``out`` (default: a new folder below the shared checkpoint
    location) and return the stored table.

    The rows the load left out go to ``rejects`` beside it, each with its reason.
    """
    out = out or scratch_path(table.sparkSession, name)
    if rejects is not None:
        write_table(rejects, join_path(out, "rejects"))
    return table.sparkSession.read.schema(table.schema).parquet(write_table(table, join_path(out, name)))


def publish_staged(name: str, staged: DataFrame, columns: list[str], reject_columns: list[str],
                   out: str | None = None) -> DataFrame:
    """Write a fact by event month and the events not loaded (those with a ``reason``),
    and return the stored fact. ``columns`` starts with the fact's id."""
    out = out or scratch_path(staged.sparkSession, name)
    staged = staged.select(*dict.fromkeys([*columns, *reject_columns])).persist()
    write_table(staged.where("reason is not null").select(*reject_columns), join_path(out, "rejects"))
    fact = staged.where("reason is null").select(*columns)
    path = write_by_month(fact, join_path(out, name), columns[0])
    staged.unpersist()
    return staged.sparkSession.read.schema(fact.schema).parquet(path).select(*columns)


def publish_checked(name: str, rows: DataFrame, rule: str = "rule", out: str | None = None) -> DataFrame:
    """Write accepted rows and those that broke a rule in one pass, and return the stored accepted ones.

    Below ``out``, the folder ``name`` is partitioned by ``quarantined`` (0 or 1); the quarantined rows carry
    the rule they broke.
    """
    out = out or scratch_path(rows.sparkSession, name)
    split = rows.withColumn("quarantined", F.col(rule).isNotNull().cast("int"))
    path = join_path(out, name)
    split.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    return rows.sparkSession.read.schema(split.schema).parquet(path).where("quarantined = 0").select(
        *[c for c in rows.columns if c != rule])


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
