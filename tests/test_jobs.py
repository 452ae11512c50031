"""Write jobs: laws of the ingest, refresh, month layout, incremental and streaming loads."""

import datetime as dt

from pyspark.sql import functions as F

from starpress.plans import jobs
from starpress.plans.star import Star
from starpress.streaming import audit_fact, escalation_alerts, views_per_hour


def _sorted(df):
    return sorted(df.collect())


def test_ingest_counts_and_quarantine(spark, odd, scratch):
    report = {r.table_name: r for r in jobs.source_ingest_validate(spark, odd, scratch).collect()}
    assert len(report) == 12
    for name, r in report.items():
        assert r.rows_accepted + r.rows_quarantined + r.duplicates_dropped == r.rows_read
        accepted = spark.read.parquet(f"{scratch}/accepted/{name}").count()
        quarantined = spark.read.parquet(f"{scratch}/quarantine/{name}")
        assert accepted == r.rows_accepted and quarantined.count() == r.rows_quarantined
        assert quarantined.filter("rule IS NULL").count() == 0
    assert report["audit_events"].duplicates_dropped > 0
    assert report["articles"].rows_quarantined > 0


def test_incremental_load_is_exactly_once_across_restarts(spark, small, scratch):
    want = _sorted(Star(spark, small).fact_article_view)
    # A run stopped after appending but before committing: repeat the same batch.
    jobs.incremental_view_load(spark, small, scratch, batch_days=60)
    first_end = spark.read.parquet(f"{scratch}/commits").agg(F.min("committed_to")).first()[0]
    jobs.load_view_batch(spark, small, scratch, first_end)
    assert _sorted(jobs.incremental_view_load(spark, small, scratch, batch_days=60)) == want


def test_incremental_batching_does_not_change_the_fact(spark, small, scratch):
    a = jobs.incremental_view_load(spark, small, scratch + "/a", batch_days=400)
    b = jobs.incremental_view_load(spark, small, scratch + "/b", batch_days=30)
    assert _sorted(a) == _sorted(b)


def test_streams_resume_without_repeating(spark, small, scratch):
    star = Star(spark, small)
    first = _sorted(audit_fact.streaming_audit_fact(spark, small, scratch + "/f"))
    again = _sorted(audit_fact.streaming_audit_fact(spark, small, scratch + "/f"))
    assert first == again == _sorted(star.fact_audit_log)
    alerts = escalation_alerts.streaming_escalation_alerts(spark, small, scratch + "/a")
    assert alerts.count() == alerts.select("log_id").distinct().count()
    hours = views_per_hour.streaming_views_per_hour(spark, small, scratch + "/h")
    total = hours.agg(F.sum("views")).first()[0]
    assert total == star.src.view_events.select("view_id").distinct().count()
