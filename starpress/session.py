"""Session settings the warehouse relies on, and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings that make results independent of the machine and keep plans adaptive.
# All timestamps are zone-less wall-clock values; UTC keeps any zoned fallback exact.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Partitions that a shuffle starts with; adaptive execution merges small ones.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_ROWS = 500_000


def partition_count(spark: SparkSession) -> int:
    """Into how many parts the session's shuffles split a table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(FIRST_PARTITIONS, None) or 0))


def split_for(spark: SparkSession, rows: int) -> None:
    """Let shuffles start with enough partitions for a table of so many rows.

    With a fixed number, each task would read ever more of a growing table. The number is never lowered.
    """
    needed = -(-rows // PARTITION_ROWS)
    if needed > partition_count(spark):
        spark.conf.set(FIRST_PARTITIONS, str(needed))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the queries run inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager:
    """Let Spark delete the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until the driver collects garbage, and a job of many steps piles them up. For
    steps whose result is stored or collected, as nothing reads their shuffles again.
    """
    return settings(spark, {SHUFFLE_CLEANUP: "true"})


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the warehouse needs (idempotent)."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "starpress",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a location every executor can reach. Only a
    local-mode session without the setting gets a fresh private folder, which is
    then registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="starpress-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
