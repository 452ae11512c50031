"""Row-count audits, source integrity checks and fact reconciliation.

Each audit is one Spark job over whole tables: per-table checks are aggregates
(or anti-joins against distinct parent keys) unioned into one small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import case_fold, date_key, trimmed_length
from ..operators.dedup import distinct_by_key
from ..operators.quality import check_primary_key, check_references, count_nulls
from ..sources import MODEL_TABLES, REFERENCES, SOURCE_TABLES, Source
from .facts import in_calendar_ts
from .star import Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("long"))


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source table as delivered (repeated deliveries included)."""
    src = Source(spark, root)
    return _union([_row_count(src.table(t), t) for t in SOURCE_TABLES])


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per warehouse table after a full build, unknown members included."""
    star = Star(spark, root)
    return _union([_row_count(df, name) for name, df in star.tables().items()])


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source key values that are null or delivered on more than one row."""
    src = Source(spark, root)
    frames = []
    for name, spec in SOURCE_TABLES.items():
        bad = check_primary_key(src.table(name).select(*spec.key), list(spec.key))
        frames.append(bad.select(F.lit(name).alias("table_name"), "key_value", "occurrences"))
    return _union(frames)


def check_email_unique(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses shared by several users, ignoring case and trailing blanks:
    ``STRASSE@x`` and ``straße@x`` are one address, ``é`` and ``e`` differ."""
    users = Source(spark, root).newsroom_users.select("user_id", "email")
    g = users.groupBy(case_fold(F.rtrim("email")).alias("email_key")).agg(
        F.count_distinct("user_id").alias("users"), F.min("user_id").alias("first_user_id"))
    return g.filter(F.col("users") > 1).select("email_key", F.col("users").cast("long"),
                                               "first_user_id")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references of the source model: rows and distinct values whose
    non-null reference has no parent row. One row per reference."""
    src = Source(spark, root)
    found = check_references({name: src.table(name) for name in MODEL_TABLES}, REFERENCES)
    return found.select(F.concat_ws(".", "child", "column").alias("child"), "parent", "orphan_rows", "orphan_values")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per required column of the source model (one aggregate per table)."""
    src = Source(spark, root)
    frames = []
    for name in MODEL_TABLES:
        spec = SOURCE_TABLES[name]
        counts = count_nulls(src.table(name).select(*spec.required), list(spec.required))
        frames.append(counts.select(F.lit(name).alias("table_name"), "column_name",
                                    F.col("null_rows").cast("long")))
    return _union(frames)


def check_status_domain(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose status is set but outside 0-4 (null is a not-null matter)."""
    a = Source(spark, root).articles.select("article_id", "status")
    return a.filter(F.col("status").isNotNull() & ~F.col("status").between(0, 4))


# Narrowing rules: (rule, table, column, width) for text and (rule, table,
# column, low, high) for levels.
WIDTH_RULES = (
    ("action_width", "audit_events", "action", 20),
    ("department_width", "departments", "name", 30),
    ("tag_width", "tags", "name", 30),
    ("category_width", "categories", "name", 30),
    ("title_width", "articles", "title", 255),
)
RANGE_RULES = (
    ("role_level_range", "security_roles", "security_level", 0, 255),
    ("article_level_range", "articles", "security_level", 0, 255),
)


def check_narrowing(spark: SparkSession, root: str) -> DataFrame:
    """Source values that do not fit the narrower warehouse columns."""
    src = Source(spark, root)
    frames = []
    for rule, table, col, width in WIDTH_RULES:
        bad = src.table(table).select(col).filter(trimmed_length(col) > width)
        frames.append(bad.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(rule).alias("rule"), "value", "rows"))
    for rule, table, col, lo, hi in RANGE_RULES:
        bad = src.table(table).select(col).filter(~F.col(col).between(lo, hi))
        frames.append(bad.groupBy(F.col(col).cast("string").alias("value"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(rule).alias("rule"), "value", "rows"))
    return _union(frames).select("rule", "value", F.col("rows").cast("long"))


def fact_date_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events whose date lies outside the calendar dimension."""
    src = Source(spark, root)
    frames = []
    for log_name, id_col in (("audit_events", "log_id"), ("view_events", "view_id")):
        ev = src.table(log_name).select(id_col, "event_ts").filter(~in_calendar_ts())
        ev = distinct_by_key(ev, id_col)
        frames.append(ev.select(F.lit(log_name).alias("log_name"),
                                F.col(id_col).alias("event_id"), "event_ts",
                                date_key("event_ts").alias("date_id")))
    return _union(frames)


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events in each source log against the rows its fact loaded."""
    star = Star(spark, root)
    frames = []
    for fact_name, log_name, id_col, fact in (
            ("fact_audit_log", "audit_events", "log_id", star.fact_audit_log),
            ("fact_article_view", "view_events", "view_id", star.fact_article_view)):
        events = star.src.table(log_name).agg(F.count_distinct(id_col).alias("source_events"))
        per_id = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
        loaded = per_id.agg(F.sum("n").alias("fact_rows"),
                            F.count_if(F.col("n") > 1).alias("duplicate_ids_in_fact"))
        one = F.lit(1)
        both = events.withColumn("_one", one).join(loaded.withColumn("_one", one), "_one")
        frames.append(both.select(
            F.lit(fact_name).alias("fact_name"), F.col("source_events").cast("long"),
            F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
            (F.col("source_events") - F.coalesce(F.col("fact_rows"), F.lit(0)))
            .cast("long").alias("dropped"),
            F.col("duplicate_ids_in_fact").cast("long")))
    return _union(frames)


# Warehouse references: (fact, column, dimension, dimension key).
FACT_REFERENCES = (
    ("fact_audit_log", "user_sk", "dim_user", "user_sk"),
    ("fact_audit_log", "article_sk", "dim_article", "article_sk"),
    ("fact_audit_log", "action_sk", "dim_action", "action_sk"),
    ("fact_audit_log", "category_sk", "dim_category", "category_sk"),
    ("fact_audit_log", "tag_sk", "dim_tag", "tag_sk"),
    ("fact_audit_log", "department_sk", "dim_department", "department_sk"),
    ("fact_audit_log", "date_id", "dim_date", "date_id"),
    ("fact_article_view", "user_sk", "dim_user", "user_sk"),
    ("fact_article_view", "article_sk", "dim_article", "article_sk"),
    ("fact_article_view", "department_sk", "dim_department", "department_sk"),
    ("fact_article_view", "date_id", "dim_date", "date_id"),
)


def fact_foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan and null counts for every warehouse reference, from one pass over each fact."""
    return check_references(tables, FACT_REFERENCES).select(F.col("child").alias("fact_name"),
                                                            F.col("column").alias("column_name"),
                                                            "orphan_rows", "null_rows")


def check_fact_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension key stored in the facts resolves to a dimension row."""
    return fact_foreign_key_report(Star(spark, root).tables())

