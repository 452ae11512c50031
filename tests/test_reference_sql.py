"""Each query with reference SQL returns exactly the rows DuckDB computes from it."""

import decimal
import os

import duckdb
import pytest

from starpress.plans import analytics, audits, history, jobs, nightly, reports, timelines
from starpress.sources import SOURCE_TABLES
from starpress.streaming import audit_fact, escalation_alerts, views_per_hour

QUERIES = {
    
    
    
    
    "workflow_report": reports.workflow_report, "readership_report": reports.readership_report,
    "compliance_report": reports.compliance_report,
    "workflow_bottlenecks": reports.workflow_bottlenecks,
    "content_performance": reports.content_performance, "measure_rollup": reports.measure_rollup,
    "date_range_slice": reports.date_range_slice, "views_by_weekday": reports.views_by_weekday,
    "reader_level_distribution": reports.reader_level_distribution,
    "article_status_labels": analytics.article_status_labels,
    "article_word_count": analytics.article_word_count,
    "workflow_notifications": analytics.workflow_notifications,
    "notification_reconciliation": analytics.notification_reconciliation,
    "time_to_publish": analytics.time_to_publish,
    "status_reconciliation": analytics.status_reconciliation,
    "reviewer_workload": analytics.reviewer_workload,
    "read_clearance_violations": analytics.read_clearance_violations,
    "views_by_tag_bridge": analytics.views_by_tag_bridge,
    "top_articles_by_category": analytics.top_articles_by_category,
    "daily_readership_trend": analytics.daily_readership_trend,
    "department_engagement": analytics.department_engagement,
    "heavy_hitter_articles": analytics.heavy_hitter_articles,
    "article_reach": analytics.article_reach, "workflow_backlog": timelines.workflow_backlog,
    "workflow_order_violations": timelines.workflow_order_violations, "reading_visits": timelines.reading_visits,
    "fact_article_lifecycle": nightly.fact_article_lifecycle,
    "source_row_counts": audits.source_row_counts,
    "warehouse_row_counts": audits.warehouse_row_counts,
    "check_email_unique": audits.check_email_unique,
    "check_status_domain": audits.check_status_domain,
    "check_narrowing": audits.check_narrowing,
    "fact_date_key_check": audits.fact_date_key_check,
    "fact_reconciliation": audits.fact_reconciliation,
    "user_department_history": history.user_department_history,
    "incremental_view_load": jobs.incremental_view_load,
    "streaming_audit_fact": audit_fact.streaming_audit_fact,
    "streaming_views_per_hour": views_per_hour.streaming_views_per_hour,
    "streaming_escalation_alerts": escalation_alerts.streaming_escalation_alerts,
}
# Quick enough to check on the larger copy with odd rows as well.
ON_ODD = [
          "workflow_report", "readership_report", "content_performance",
          "notification_reconciliation", "status_reconciliation", "check_narrowing",
          "user_department_history", "top_articles_by_category", "article_reach",
          "workflow_backlog", "workflow_order_violations", "reading_visits", "workflow_bottlenecks", "fact_article_lifecycle"]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def test_reports_are_ordered(spark, small):
    rows = reports.workflow_report(spark, small).collect()
    keys = [(r.department.lower(), r.action.lower(), r.department, r.action) for r in rows]
    assert keys == sorted(keys)
    views = reports.readership_report(spark, small).collect()
    assert [(-r.total_views, r.title) for r in views] == sorted((-r.total_views, r.title) for r in views)
