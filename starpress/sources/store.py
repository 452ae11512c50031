"""Tables that are kept in a folder and brought up to date step by step.

Every step writes its rows to folders of their own, and then one commit that lists which of them
make up each table. Readers follow the latest commit. So a step that stops halfway changes
nothing, its folders are ignored, and rows written by earlier steps are never touched.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from .sinks import join_path, read_if_exists, write_by_month, write_table

COMMITS = "commits"


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    number: int = 0  # of the latest commit; 0: nothing is stored
    loads: dict[str, list[str]] = field(default_factory=dict)  # per table the steps that hold its rows
    schemas: dict[str, StructType] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        commits = read_if_exists(self.spark, join_path(self.root, COMMITS))
        if commits is not None:
            # One row per table and one for the notes.
            last = commits.where(F.col("number") == commits.agg(F.max("number")).first()[0]).collect()
            self.number = last[0]["number"]
            for row in last:
                if row["table_name"]:
                    self.loads[row["table_name"]] = json.loads(row["content"])
                    self.schemas[row["table_name"]] = StructType.fromJson(json.loads(row["schema"]))
                else:
                    self.notes = json.loads(row["content"])

    def read(self, name: str, loads: list[str] | None = None) -> DataFrame:
        """A table as of the latest commit (or only the rows of some of its steps)."""
        schema = StructType([*self.schemas[name].fields]).add("load", StringType())
        table = self.spark.read.schema(schema).parquet(join_path(self.root, name))
        return table.where(F.col("load").isin(self.loads[name] if loads is None else loads)).drop("load")

    def write(self, name: str, rows: DataFrame, by_month: str | None = None) -> str:
        """Write rows for a table and return the step's name. They count once it is committed.

        ``by_month`` is the id of a fact, which is then laid out by month.
        """
        load = f"step-{self.number + 1}-{uuid.uuid4().hex[:8]}"
        path = join_path(self.root, name, f"load={load}")
        self.schemas[name] = StructType([*rows.schema.fields])
        if by_month:
            self.schemas[name].add("month_id", IntegerType())
            write_by_month(rows, path, by_month)
        else:
            write_table(rows, path)
        return load

    def commit(self, replaced: dict[str, str], extended: dict[str, str], notes: dict[str, str]) -> None:
        """Make written steps current, in place of a table's earlier ones or beside them.

        Fails if another step has been committed since this store was opened.
        """
        self.loads |= {name: [load] for name, load in replaced.items()}
        self.loads |= {name: [*self.loads.get(name, []), load] for name, load in extended.items()}
        self.notes = notes
        self.number += 1
        rows = [(name, json.dumps(loads), self.schemas[name].json()) for name, loads in self.loads.items()]
        rows.append(("", json.dumps(notes), ""))
        self.spark.createDataFrame(rows, "table_name string, content string, schema string").coalesce(1) \
            .write.mode("error").parquet(join_path(self.root, COMMITS, f"number={self.number}"))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(rows_before, rows_added, rows_changed, rows_after): what differs between two states of a table.

    Rows are compared by key and a checksum of their other columns, so texts stay where they are.
    """
    def sums(df: DataFrame, name: str) -> DataFrame:
        columns = sorted(df.columns)  # nulls don't count in a checksum, so where they are is added
        return df.select(F.col(key), F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias(name))

    both = sums(before, "old").join(sums(after, "new"), key, "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(old).alias("rows_before"), F.count_if(new & ~old).alias("rows_added"),
                    F.count_if(old & new & (F.col("old") != F.col("new"))).alias("rows_changed"),
                    F.count_if(new).alias("rows_after"))
