"""Type 2 / type 1 merges checked against a direct Python replay of the feeds."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starpress.operators.scd import interval_problems
from starpress.plans import history
from starpress.plans.star import Star

LOAD_TS = dt.datetime(2024, 1, 1)


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def expected_user_versions(root):
    """Replay of the change feed per user, written without Spark."""
    roles = {r["role_id"]: r["security_level"] for r in _table(root, "security_roles")}
    users = {u["user_id"]: u for u in _table(root, "newsroom_users")
             if u["role_id"] in roles and 0 <= roles[u["role_id"]] <= 255}
    changes = {c["change_id"]: c for c in _table(root, "user_changes")}.values()
    valid = [c for c in changes if c["user_id"] in users and c["role_id"] in roles
             and 0 <= roles[c["role_id"]] <= 255 and c["changed_at"] > LOAD_TS]
    tracked = lambda r, level: (r["first_name"], r["last_name"], r["email"], level)
    by_instant = {}
    for c in valid:
        by_instant.setdefault((c["user_id"], c["changed_at"]), set()).add(tracked(c, roles[c["role_id"]]))
    out = []
    for uid, u in users.items():
        versions = [[tracked(u, roles[u["role_id"]]), LOAD_TS, None]]
        for (cu, at), variants in sorted(by_instant.items(), key=lambda kv: kv[0][1]):
            if cu != uid or len(variants) != 1:
                continue
            value = next(iter(variants))
            if value != versions[-1][0]:
                versions[-1][2] = at
                versions.append([value, at, None])
        out += [(uid, *v[0], v[1], v[2], v[2] is None) for v in versions]
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_user_merge_equals_replay(spark, which, request):
    root = request.getfixturevalue(which)
    got = history.scd2_user_merge(spark, root).filter("user_sk <> -1").collect()
    rows = sorted(((r.user_id, r.first_name, r.last_name, r.email, r.security_level, r.valid_from,
                    r.valid_to, r.is_current) for r in got), key=repr)
    assert rows == expected_user_versions(root)
    assert len({r.user_sk for r in got}) == len(got)


def test_user_merge_laws(spark, odd):
    star = Star(spark, odd)
    merged = history.merged_user_dimension(star)
    assert interval_problems(merged, "user_id", "user_sk").count() == 0
    again = history.merge_user_changes(merged, star.src.user_changes, star.src.security_roles)
    assert again.count() == merged.count()
    initial = {r.user_id: r.user_sk for r in star.dim_user.collect()}
    kept = {r.user_id: r.user_sk for r in merged.filter(F.col("valid_from") == F.lit(LOAD_TS)).collect()}
    assert kept == {k: v for k, v in initial.items() if k != -1}


def test_snapshot_matches_the_versions_valid_then(spark, odd):
    at = dt.datetime(2025, 1, 1)
    snap = {r.user_id: r.user_sk for r in history.user_snapshot_as_of(spark, odd, at).collect()}
    versions = history.scd2_user_merge(spark, odd).collect()
    want = {v.user_id: v.user_sk for v in versions
            if v.valid_from <= at and (v.valid_to is None or at < v.valid_to)}
    assert snap == want and -1 in snap


def test_article_merge_equals_replay(spark, odd):
    arts = {a["article_id"]: a for a in _table(odd, "articles")
            if len((a["title"] or "").rstrip(" ")) <= 255 and a["status"] is not None
            and 0 <= a["status"] <= 4 and 0 <= a["security_level"] <= 255}
    ups = {u["update_id"]: u for u in _table(odd, "article_updates")}.values()
    ups = sorted((u for u in ups if len(u["title"].rstrip(" ")) <= 255 and 0 <= u["status"] <= 4),
                 key=lambda u: (u["updated_at"], u["update_id"]))
    want = {k: (a["title"], a["content"], a["status"], a["security_level"]) for k, a in arts.items()}
    for u in ups:
        old = want.get(u["article_id"], (None, None, None, None))
        body = u["content"] if u["content"] is not None else old[1]
        want[u["article_id"]] = (u["title"], body, u["status"], u["security_level"])
    got = history.scd1_article_merge(spark, odd).collect()
    assert {r.article_id: (r.title, r.content, r.status, r.security_level) for r in got} == want
    before = {r.article_id: r.article_sk for r in Star(spark, odd).dim_article.collect()}
    after = {r.article_id: r.article_sk for r in got}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)


def test_department_history_has_no_gaps(spark, odd):
    rows = history.user_department_history(spark, odd).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for versions in by_user.values():
        versions.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        assert versions[0].valid_from is None and versions[-1].valid_to is None
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and a.department_id != b.department_id


def test_as_of_fact_equals_fact_when_no_change_applies(spark, small):
    star = Star(spark, small)
    base = {r.log_id: r for r in star.fact_audit_log.collect()}
    as_of = {r.log_id: r for r in history.fact_audit_log_as_of(spark, small).collect()}
    assert set(base) == set(as_of)
    first_change = min(r["changed_at"] for r in _table(small, "user_changes"))
    events = {e["log_id"]: e["event_ts"] for e in _table(small, "audit_events")}
    for log_id, row in base.items():
        if events[log_id] < first_change:
            assert row.is_escalated == as_of[log_id].is_escalated
    views = history.fact_article_view_as_of(spark, small)
    assert views.count() == star.fact_article_view.count()
    assert views.filter("is_anonymous AND (user_sk <> -1 OR security_level <> 0)").count() == 0
