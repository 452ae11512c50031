"""Physical plans: no cartesian products or Python evaluation, no article bodies
in the fact shuffles, and filters that reach the Parquet scan."""

from starpress.plans import reports
from starpress.plans.star import Star


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_stay_in_the_jvm(spark, small):
    star = Star(spark, small)
    for df in (star.fact_audit_log, star.fact_article_view, reports.workflow_report(spark, small)):
        text = _plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_article_body_is_not_shuffled_into_the_fact(spark, small):
    text = _plan(Star(spark, small).fact_audit_log)
    for line in text.splitlines():
        if "Exchange" in line:
            assert "content" not in line


def test_date_slice_pushes_the_range_to_the_scan(spark, small):
    text = _plan(reports.date_range_slice(spark, small))
    assert "PushedFilters" in text and "event_ts" in text
