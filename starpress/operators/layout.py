"""Tables laid out so that a filter on any of several columns reads few files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import partition_count
from .ranges import interleaved, range_bounds

# Ranges per column. With three columns, the sort key tells 2 ** 18 places apart.
RANGES_PER_COLUMN = 64


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], row_key: str, files: int | None = None,
                    mode: str = "overwrite") -> str:
    """Write a table as about ``files`` files (default: the number of shuffle partitions) of near-equal
    size, each with a narrow range of every one of ``columns``; returns the path.

    Sorting by one column leaves the others spread over all files. Here rows are sorted by a number made
    of the bits of all columns, so the statistics in the files let Spark skip most of them for a filter on
    any column. ``df`` is read once more per column, for the bounds.
    """
    key = interleaved([F.col(c) for c in columns],
                      [range_bounds(df, F.col(c), RANGES_PER_COLUMN, [row_key]) for c in columns])
    n = files or partition_count(df.sparkSession)
    (df.withColumn("_place", key).repartitionByRange(n, "_place", row_key).sortWithinPartitions("_place", *columns)
     .drop("_place").write.mode(mode).parquet(path))
    return path
