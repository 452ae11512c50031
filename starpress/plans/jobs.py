"""Jobs that write: validating ingest, full refresh, month layout of the facts
and the incremental readership load.

Each job writes below an output root. When none is given, a new folder below
the session's shared checkpoint location is used, so runs never overwrite one
another and never write where they read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import case_fold
from ..operators.dedup import distinct_by_key
from ..operators.inserts import first_broken, row_rules, with_parents
from ..operators.layout import write_clustered
from ..session import scratch_path
from ..sources import FEED_REFERENCES, REFERENCES, SOURCE_TABLES, Source
from ..sources.sinks import join_path, read_if_exists, stored, write_by_month, write_table
from . import facts as FCT
from .star import Star, stored_dimensions

# Tables whose repeated deliveries of a key are dropped on ingest.
DEDUP_KEYS = {"audit_events": ["log_id"], "view_events": ["view_id"],
              "user_changes": ["change_id"], "article_updates": ["update_id"],
              "article_tags": ["article_id", "tag_id"]}


def ingest_rules(src: Source, name: str, df: DataFrame) -> tuple[DataFrame, list]:
    """Attach parent-presence markers to ``df`` and list the source rules
    (condition that breaks it, rule name) of table ``name``."""
    spec = SOURCE_TABLES[name]
    parents = {col: src.table(parent).select(parent_col)
               for child, col, parent, parent_col in REFERENCES + FEED_REFERENCES if child == name}
    df, references = with_parents(df, parents, spec.key[0])
    rules = row_rules(spec) + references
    if name == "newsroom_users":
        first = df.groupBy(case_fold(F.rtrim("email")).alias("_ek")).agg(
            F.min("user_id").alias("_first_user"))
        df = df.withColumn("_ek", case_fold(F.rtrim("email"))).join(first, "_ek", "left")
        rules.append((F.col("user_id") > F.col("_first_user"), "email_not_unique"))
    return df, rules


def source_ingest_validate(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read every source table with its declared schema, drop repeated
    deliveries, quarantine rows that break a source rule (with the rule), write
    accepted and quarantined rows, and report counts per table.

    A table that cannot be read fails the run.
    """
    out_root = out_root or scratch_path(spark, "ingest")
    src = Source(spark, root)
    reports = []
    for name, spec in SOURCE_TABLES.items():
        raw = src.table(name)
        distinct = distinct_by_key(raw, DEDUP_KEYS[name]) if name in DEDUP_KEYS else raw
        marked, rules = ingest_rules(src, name, distinct)
        staged = marked.withColumn("rule", first_broken(rules)).select(*spec.columns, "rule")
        accepted = write_table(staged.filter(F.col("rule").isNull()).drop("rule"),
                               join_path(out_root, "accepted", name))
        quarantined = write_table(staged.filter(F.col("rule").isNotNull()),
                                  join_path(out_root, "quarantine", name))
        rows_read = raw.agg(F.count(F.lit(1)).alias("n"))
        n_acc = spark.read.parquet(accepted).agg(F.count(F.lit(1)).alias("a"))
        n_q = spark.read.parquet(quarantined).agg(F.count(F.lit(1)).alias("q"))
        one = F.lit(1)
        row = (rows_read.withColumn("_k", one).join(n_acc.withColumn("_k", one), "_k")
               .join(n_q.withColumn("_k", one), "_k"))
        reports.append(row.select(
            F.lit(name).alias("table_name"), F.col("n").cast("long").alias("rows_read"),
            (F.col("n") - F.col("a") - F.col("q")).cast("long").alias("duplicates_dropped"),
            F.col("q").cast("long").alias("rows_quarantined"),
            F.col("a").cast("long").alias("rows_accepted")))
    return reduce(DataFrame.unionByName, reports)


FACT_IDS = {"fact_audit_log": "log_id", "fact_article_view": "view_id"}


def write_warehouse(star: Star, out_root: str) -> dict[str, str]:
    """Write the dimensions, then the facts built against the stored dimensions.

    Reading the dimensions back fixes their surrogate keys once, so both facts
    and any later job see the same keys.
    """
    paths = {}
    for name, dim in star.dims.items():
        paths[name] = write_table(dim, join_path(out_root, name))
    stored = {name: star.spark.read.parquet(p) for name, p in paths.items()}
    built = Star.from_tables(star.spark, star.src.root, stored)
    paths["fact_audit_log"] = write_by_month(built.fact_audit_log,
                                             join_path(out_root, "fact_audit_log"), "log_id")
    paths["fact_article_view"] = write_by_month(built.fact_article_view,
                                                join_path(out_root, "fact_article_view"),
                                                "view_id")
    return paths


def full_refresh_warehouse(spark: SparkSession, root: str,
                           out_root: str | None = None) -> DataFrame:
    """Rebuild all seven dimensions and both facts in dependency order into
    ``out_root`` (replacing what was there) and report rows per table.

    Surrogate keys follow natural-key order, so a rerun writes identical tables.
    """
    out_root = out_root or scratch_path(spark, "warehouse")
    paths = write_warehouse(Star(spark, root), out_root)
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                      F.lit(p).alias("path"))
              for name, p in paths.items()]
    return reduce(DataFrame.unionByName, frames)


def fact_layout_by_month(spark: SparkSession, root: str,
                         out_root: str | None = None) -> DataFrame:
    """Write both facts partitioned by month and sorted by date key, then
    describe each partition written from what was stored."""
    out_root = out_root or scratch_path(spark, "facts-by-month")
    star = Star(spark, root)
    frames = []
    for name, fact in (("fact_audit_log", star.fact_audit_log),
                       ("fact_article_view", star.fact_article_view)):
        path = write_by_month(fact, join_path(out_root, name), FACT_IDS[name])
        stored = spark.read.parquet(path)
        frames.append(stored.groupBy("month_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.min("date_id").alias("min_date_id"),
            F.max("date_id").alias("max_date_id"))
            .select(F.lit(name).alias("fact_name"), F.col("month_id").cast("int"),
                    F.col("row_count").cast("long"), "min_date_id", "max_date_id"))
    return reduce(DataFrame.unionByName, frames)


def fact_layout_clustered(spark: SparkSession, root: str, out_root: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Write both facts so that filters on date, article or user each read few files, then describe
    every file: its rows and its range of the three keys."""
    out_root = out_root or scratch_path(spark, "facts-clustered")
    star, columns = Star(spark, root), ["date_id", "article_sk", "user_sk"]
    frames = []
    for name, fact in (("fact_audit_log", star.fact_audit_log), ("fact_article_view", star.fact_article_view)):
        path = write_clustered(stored(fact, name), join_path(out_root, name), columns, FACT_IDS[name], files)
        ranges = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]
        per_file = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
        frames.append(per_file.agg(F.count(F.lit(1)).alias("row_count"), *ranges).withColumn("fact_name", F.lit(name)))
    found = reduce(DataFrame.unionByName, frames)
    return found.select("fact_name", *[c for c in found.columns if c != "fact_name"])


# ---------------------------------------------------------------- incremental readership load

def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def last_commit(spark: SparkSession, state_root: str) -> dt.datetime | None:
    """The arrival point up to which reads are loaded, or None before the first commit."""
    commits = read_if_exists(spark, join_path(state_root, "commits"))
    return commits.agg(F.max("committed_to")).first()[0] if commits is not None else None


def load_view_batch(spark: SparkSession, root: str, state_root: str,
                    batch_end: dt.datetime) -> int:
    """Load reads received after the last committed point up to ``batch_end``.

    The batch's fact rows are appended after removing view ids already in the
    fact (only the months the batch touches are read for that), then the new
    arrival point is committed. A run stopped after the append and before the
    commit is repeated on restart; the id check makes the repeat add nothing.
    Returns the number of rows appended.
    """
    fact_path = join_path(state_root, "fact_article_view")
    commits_path = join_path(state_root, "commits")
    dims = stored_dimensions(spark, root, state_root)
    last = last_commit(spark, state_root)
    src = Source(spark, root)
    arrived = src.view_events.filter(F.col("received_at") <= _ts(batch_end))
    if last is not None:
        arrived = arrived.filter(F.col("received_at") > _ts(last))
    arrived_rows = FCT.fact_article_view(arrived, src.newsroom_users, src.security_roles, dims) \
        .withColumn("month_id", (F.col("date_id") / 100).cast("int")).cache()
    batch = arrived_rows
    existing = read_if_exists(spark, fact_path)
    if existing is not None:
        # At most one row per calendar month; as literals they prune the fact's partitions.
        months = [r["month_id"] for r in arrived_rows.select("month_id").distinct().collect()]
        loaded = existing.where(F.col("month_id").isin(months)).select("view_id")
        batch = batch.join(loaded, "view_id", "left_anti").cache()
    appended = batch.count()
    if appended:
        batch.write.mode("append").partitionBy("month_id").parquet(fact_path)
    batch.unpersist()
    arrived_rows.unpersist()
    spark.range(1).select(_ts(batch_end).alias("committed_to"),
                          F.lit(appended).cast("long").alias("rows")) \
        .write.mode("append").parquet(commits_path)
    return appended


def incremental_view_load(spark: SparkSession, root: str, state_root: str | None = None,
                          batch_days: int = 92) -> DataFrame:
    """Append newly arrived reads to the readership fact batch by batch, from
    the last committed arrival point until the log is caught up, and return the
    fact. Dimensions come from the first full load and are stored once."""
    state_root = state_root or scratch_path(spark, "incremental-views")
    stored_dimensions(spark, root, state_root)
    bounds = Source(spark, root).view_events.agg(F.min("received_at").alias("lo"),
                                                 F.max("received_at").alias("hi")).first()
    if bounds["lo"] is not None:
        end = last_commit(spark, state_root) or bounds["lo"]
        while end < bounds["hi"] or last_commit(spark, state_root) is None:
            end = min(end + dt.timedelta(days=batch_days), bounds["hi"])
            load_view_batch(spark, root, state_root, end)
    fact = read_if_exists(spark, join_path(state_root, "fact_article_view"))
    if fact is None:
        return Star(spark, root).fact_article_view.limit(0)
    return fact.select(*FCT.VIEW_FACT_COLUMNS)
