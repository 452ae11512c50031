"""Loads at a size where keys span several ranges, their rejects, and tables stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from starpress.operators.keys import assign_keys
from starpress.operators.scd import interval_problems
from starpress.plans import audits, history, jobs, reports
from starpress.plans.star import Star
from starpress.sources import Source
from starpress.streaming import audit_fact, views_per_hour


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def larger(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_keys_are_dense_and_the_same_for_any_number_of_ranges(spark):
    rows = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("k"), F.lit("x" * 20).alias("body"))
    a, b = (assign_keys(rows.repartition(p), "sk", ["k"], num_partitions=n) for p, n in ((5, 7), (3, 16)))
    assert a.agg(F.min("sk"), F.max("sk"), F.count_distinct("sk")).first() == (1, 400_000, 400_000)
    assert a.select("k", "sk").exceptAll(b.select("k", "sk")).isEmpty()


@pytest.mark.parametrize("load, source, key", [
    
    (history.fact_audit_log_as_of, "audit_events", "log_id")])
def test_every_event_is_loaded_or_reported(spark, odd, scratch, load, source, key):
    fact = load(spark, odd, scratch)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.where("reason is null").isEmpty() and not rejects.isEmpty()
    everything = Source(spark, odd).table(source).select(key).distinct()
    assert _rows(fact.select(key).union(rejects.select(key))) == _rows(everything)


def test_month_files_are_sorted(spark, small, scratch):
    jobs.fact_layout_by_month(spark, small, scratch)
    for folder, _, files in os.walk(f"{scratch}/fact_article_view"):
        for name in files:
            if name.endswith(".parquet"):
                dates = [r.date_id for r in spark.read.parquet(os.path.join(folder, name)).collect()]
                assert dates == sorted(dates)


def test_unknown_members_do_not_depend_on_the_time_zone(spark, small):
    found = []
    for zone in ("UTC", "Europe/Stockholm"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append([_rows(Star(spark, small).dim_user.where("user_sk = -1").select(F.col("valid_from").cast("string"))),
                      _rows(Star(spark, small).dim_department.where("department_sk = -1")
                            .select(F.col("valid_from").cast("string")))])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == [[("2000-01-01 00:00:00",)]] * 2


def test_streams_read_tables_stored_as_folders(spark, small, scratch):
    """Several files with repeats across them, and a restart after new files arrive."""
    root, src = f"{scratch}/source", Source(spark, small)
    for name in ("audit_events", "view_events"):
        src.table(name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    for name in ("articles", "newsroom_users", "security_roles", "departments", "categories", "tags"):
        src.table(name).write.parquet(f"{root}/{name}.parquet")
    hours = [views_per_hour.streaming_views_per_hour(spark, root, f"{scratch}/hours")]
    facts = [audit_fact.streaming_audit_fact(spark, root, f"{scratch}/fact")]
    for name in ("audit_events", "view_events"):  # everything arrives once more
        src.table(name).write.mode("append").parquet(f"{root}/{name}.parquet")
    hours.append(views_per_hour.streaming_views_per_hour(spark, root, f"{scratch}/hours"))
    facts.append(audit_fact.streaming_audit_fact(spark, root, f"{scratch}/fact"))
    distinct = src.view_events.select("view_id").distinct().count()
    assert [h.agg(F.sum("views")).first()[0] for h in hours] == [distinct] * 2
    assert _rows(facts[0]) == _rows(facts[1]) == _rows(Star(spark, small).fact_audit_log)


def test_reports_from_the_stored_warehouse_equal_direct_ones(spark, small):
    stored = reports.stored_warehouse_reports(spark, small)
    workflow = reports.workflow_report(spark, small).select("department", "action", "event_count")
    assert _rows(stored.where("report = 'workflow'").select("subject", "action", "events")) == _rows(workflow)
    titles = reports.readership_report(spark, small).select("title", "total_views", "anonymous_views")
    assert _rows(stored.where("report = 'readership'").select("subject", "events", "flagged")) == _rows(titles)


def test_checks_of_the_source(spark, odd):
    src = Source(spark, odd)
    keys = [r.log_id for r in src.audit_events.select("log_id").collect()]
    repeated = {str(k): keys.count(k) for k in set(keys) if keys.count(k) > 1}
    found = audits.check_primary_keys(spark, odd).where("table_name = 'audit_events'").collect()
    assert {r.key_value: r.occurrences for r in found} == repeated
    articles = {r.article_id for r in src.articles.select("article_id").collect()}
    orphans = [r.article_id for r in src.view_events.collect() if r.article_id not in articles]
    found = {r.child: r for r in audits.check_foreign_keys(spark, odd).collect()}
    assert found["view_events.article_id"].orphan_rows == len(orphans)
    assert found["view_events.article_id"].orphan_values == len(set(orphans))
    nulls = {(r.table_name, r.column_name): r.null_rows for r in audits.check_not_null(spark, odd).collect()}
    for (table, column), n in nulls.items():
        assert n == src.table(table).where(F.col(column).isNull()).count()
    assert all(r.orphan_rows == 0 for r in audits.check_fact_foreign_keys(spark, odd).collect())


def test_a_broken_dimension_is_found(spark):
    rows = [(1, 10, "2024-01-01", "2024-06-01", False), (2, 10, "2024-05-01", None, True),  # overlap
            (3, 11, "2024-01-01", "2024-02-01", False),  # no current version
            (4, 12, "2024-01-01", None, True), (4, 13, "2024-01-01", None, True)]  # one key twice
    versions = spark.createDataFrame(rows, "user_sk long, user_id long, f string, t string, is_current boolean").select(
        "user_sk", "user_id", F.col("f").cast("timestamp_ntz").alias("valid_from"),
        F.col("t").cast("timestamp_ntz").alias("valid_to"), "is_current")
    found = {(r.user_id, r.problem) for r in interval_problems(versions, "user_id", "user_sk").collect()}
    assert found == {(10, "overlap"), (11, "no_current"), (12, "sk_reused"), (13, "sk_reused")}
