"""What the loads left out, and checks of merged dimensions, against the source tables read without Spark."""

import datetime as dt

from test_history import _table, expected_user_versions

from starpress.plans import history

LOAD = dt.datetime(2024, 1, 1)


def _registers(root):
    levels = {r["role_id"]: r["security_level"] for r in _table(root, "security_roles")}
    staff = {u["user_id"] for u in _table(root, "newsroom_users") if 0 <= levels.get(u["role_id"], -1) <= 255}
    articles = {a["article_id"] for a in _table(root, "articles") if len(a["title"].rstrip(" ")) <= 255
                and a["status"] in range(5) and 0 <= a["security_level"] <= 255}
    departments = {d["department_id"] for d in _table(root, "departments") if len(d["name"].rstrip(" ")) <= 30}
    placed = {u["user_id"] for u in _table(root, "newsroom_users") if u["department_id"] in departments}
    return levels, staff, articles, placed


def test_changes_of_staff_that_were_not_applied(spark, odd):
    levels, staff, _, _ = _registers(odd)
    changes = {c["change_id"]: c for c in _table(odd, "user_changes")}
    sound = {k: c for k, c in changes.items() if c["user_id"] in staff and 0 <= levels.get(c["role_id"], -1) <= 255}
    variants = {}
    for c in sound.values():
        values = (c["first_name"], c["last_name"], c["email"], levels[c["role_id"]])
        variants.setdefault((c["user_id"], c["changed_at"]), set()).add(values)
    want = {k for k, c in changes.items() if k not in sound or len(variants[c["user_id"], c["changed_at"]]) > 1
            or c["changed_at"] <= LOAD}
    got = history.user_change_rejects(spark, odd).collect()
    assert {r["change_id"] for r in got} == want and all(r["reason"] for r in got)


def test_rebuilt_history_is_sound(spark, odd):
    rows = history.user_history_rebuild(spark, odd).where("user_sk <> -1").collect()
    got = sorted(((r.user_id, r.first_name, r.last_name, r.email, r.security_level, r.valid_from, r.valid_to,
                   r.is_current) for r in rows), key=repr)
    assert got == expected_user_versions(odd)
    assert history.scd2_integrity_check(spark, odd).isEmpty()


def test_new_actions_never_change_old_ones(spark, odd):
    got = {r["action"]: r["action_sk"] for r in history.dim_action_merge(spark, odd).collect()}
    fits = [e for e in _table(odd, "audit_events") if len(e["action"].rstrip(" ")) <= 20]
    keys = lambda rows: {e["action"].rstrip(" ").lower() for e in rows}
    old = keys(e for e in fits if e["event_ts"] < history.ACTION_MERGE_CUTOFF)
    assert {a.lower() for a in got} == keys(fits) and len(set(got.values())) == len(got)
    assert sorted(sk for a, sk in got.items() if a.lower() in old) == list(range(1, len(old) + 1))


def test_actions_beyond_the_clearance_held_then(spark, odd):
    _, _, articles, placed = _registers(odd)
    required = {"review": 3, "approve": 3, "reject": 3, "requestchange": 3, "publish": 8}
    versions = {}
    for v in expected_user_versions(odd):
        versions.setdefault(v[0], []).append((v[5] if v[5] != LOAD else dt.datetime.min, v[4]))
    want = {}
    for e in _table(odd, "audit_events"):
        key = e["action"].rstrip(" ").lower()
        if (e["user_id"] in versions and e["user_id"] in placed and e["article_id"] in articles and len(key) <= 20
                and 2020 <= e["event_ts"].year <= 2030):
            level = max(v for v in versions[e["user_id"]] if v[0] <= e["event_ts"])[1]
            if level < required.get(key, 1):
                want[e["log_id"]] = level, required.get(key, 1)
    got = history.action_clearance_violations(spark, odd).collect()
    assert {r["log_id"]: (r["actor_level"], r["required_level"]) for r in got} == want
