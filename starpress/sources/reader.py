"""Typed readers for the source extract: one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import split_for
from .schemas import SOURCE_TABLES, TableSpec

# The tables that grow fastest. They decide how finely shuffles split.
LOGS = ("audit_events", "view_events")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str | TableSpec) -> DataFrame:
    """Read one source table with its declared schema (no inference).

    Column pruning and filters applied by callers reach the Parquet scan.
    """
    spec = SOURCE_TABLES[name] if isinstance(name, str) else name
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.name))


class Source:
    """Lazy access to the source tables below one root folder.

    ``src.audit_events`` returns the typed DataFrame; each access builds a fresh
    scan, so Catalyst prunes columns per use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._counted: set[str] = set()

    def table(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.root, name)
        if name in LOGS and name not in self._counted:
            self._counted.add(name)
            split_for(self.spark, table.count())  # read from the files' footers
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)
