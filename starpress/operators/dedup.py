"""Collapsing repeated deliveries of event-log rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row per key. Repeated deliveries of a key are identical copies, so any
    copy is the row.

    Rows are dealt out by key first. Most keys have one row, so removing copies before the shuffle
    would save little and hold all keys of an input split in memory."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).dropDuplicates(keys)
