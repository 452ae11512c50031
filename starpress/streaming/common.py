"""Reading a source log as a stream and driving a micro-batch sink.

Sinks written here are append-only and idempotent per micro-batch: batch ``k``
writes under ``batch_id=k`` with overwrite, and de-duplicates only against
batches before ``k``. A batch replayed after a failure therefore replaces its
own earlier output, and the stream's checkpoint makes a restart resume after
the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import SOURCE_TABLES
from ..sources.reader import table_path
from ..sources.sinks import join_path, read_if_exists


# Files per micro-batch. A log of any length is then worked off in batches of bounded size.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A source table (one file, or a folder of part files) as a stream, with its declared schema."""
    reader = (spark.readStream.schema(SOURCE_TABLES[name].schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    # A stream reads folders only; as a pattern, the path can also be a single file.
    return reader.parquet(table_path(root, name).replace(f"{name}.parquet", f"{name}[.]parquet"))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_path(root: str, table: str, batch_id: int) -> str:
    return join_path(root, table, f"batch_id={batch_id}")


def earlier_batches(spark: SparkSession, root: str, table: str, batch_id: int,
                    months: DataFrame | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; with ``months``, only those
    month partitions are read."""
    prior = read_if_exists(spark, join_path(root, table))
    if prior is None:
        return None
    prior = prior.filter(F.col("batch_id") < batch_id)
    if months is not None:
        prior = prior.join(months, "month_id", "left_semi")
    return prior


def write_batch(df: DataFrame, root: str, table: str, batch_id: int,
                partition_by: str | None = "month_id") -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_path(root, table, batch_id))
