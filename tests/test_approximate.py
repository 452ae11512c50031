"""Approximate queries against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from starpress.functions import month_start
from starpress.plans import analytics
from starpress.plans.star import Star
from starpress.sources import Source


def test_unique_readers_within_tolerance(spark, odd):
    got = {(r.article_id, r.month_start): (r.readers, r.reads)
           for r in analytics.approx_unique_readers(spark, odd).collect()}
    v = Source(spark, odd).view_events.filter(F.col("user_id").isNotNull())
    exact = {(r.article_id, r.m): (r.readers, r.reads) for r in
             v.groupBy("article_id", month_start("event_ts").alias("m"))
              .agg(F.count_distinct("user_id").alias("readers"),
                   F.count_distinct("view_id").alias("reads")).collect()}
    assert set(got) == set(exact)
    for k, (readers, reads) in exact.items():
        est, est_reads = got[k]
        assert est_reads == reads
        assert est == readers if readers <= 100 else abs(est - readers) <= 0.05 * readers


def test_quantiles_within_rank_tolerance(spark, odd):
    star = Star(spark, odd)
    f = star.fact_audit_log.filter("process_time IS NOT NULL").join(star.dim_action, "action_sk")
    values = {}
    for r in f.select("action", "process_time").collect():
        values.setdefault(r.action, []).append(r.process_time)
    for r in analytics.process_time_quantiles(spark, odd).collect():
        vals = sorted(values[r.action])
        n = len(vals)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_threshold(spark, odd):
    per = {}
    for r in Source(spark, odd).view_events.select("view_id", "article_id").distinct().collect():
        per[r.article_id] = per.get(r.article_id, 0) + 1
    n = sum(per.values())
    got = {r.article_id: r for r in analytics.heavy_hitter_articles(spark, odd).collect()}
    assert {a for a, c in per.items() if c >= 0.01 * n} <= set(got)
    for a, r in got.items():
        assert per[a] >= 0.009 * n
        assert per[a] - 0.001 * n <= r.views <= per[a]
        assert abs(r.share - r.views / n) < 1e-12


def test_top_articles_respect_ties_and_limit(spark, small):
    rows = analytics.top_articles_by_category(spark, small).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category_id, []).append(r)
    for cat_rows in by_cat.values():
        cat_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in cat_rows] == list(range(1, len(cat_rows) + 1)) and len(cat_rows) <= 10
        assert [(-r.views, r.article_id) for r in cat_rows] == sorted((-r.views, r.article_id) for r in cat_rows)
