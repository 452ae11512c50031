"""Inserts into declared tables: defaults, rules and new keys, against a row-by-row insert."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from starpress.functions import case_fold
from starpress.plans.analytics import notification_reconciliation
from starpress.sources import SOURCE_TABLES

COLUMNS = [c for c in SOURCE_TABLES["articles"].columns if c != "article_id"]


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def expected_intake(root):
    """Accepted values and quarantined ids, one insert after the other."""
    parents = {"category_id": "categories", "tag_id": "tags", "department_id": "departments", "user_id": "newsroom_users"}
    known = {c: {r[c] for r in _table(root, t)} for c, t in parents.items()}
    accepted, quarantined = {}, set()
    for row in {r["insert_id"]: r for r in _table(root, "article_inserts")}.values():
        values = {"status": 0, "security_level": 1, "created_at": row["received_at"]}
        article = {c: row[c] if c in (row["given"] or []) else values.get(c) for c in COLUMNS}
        broken = (any(article[c] is None for c in COLUMNS if c not in ("published_at", "tag_id"))
                  or not 0 <= article["status"] <= 4 or not 0 <= article["security_level"] <= 255
                  or len(article["title"].rstrip(" ")) > 255
                  or any(article[c] is not None and article[c] not in keys for c, keys in known.items()))
        if broken:
            quarantined.add(row["insert_id"])
        else:
            accepted[row["insert_id"]] = tuple(article[c] for c in COLUMNS)
    return accepted, quarantined


def test_case_folding(spark):
    letters = [chr(i) for i in range(1, 0x2000) if not 0x13A0 <= i < 0x1400 and i != 0x1C89]
    texts = letters + ["STRASSE@x", "straße@x", "ΟΔΟΣ", "οδος", "Éa  ", " I", "ı", "İ"]
    folded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", case_fold("t").alias("f")).collect()
    assert [(r["t"], r["f"]) for r in folded if r["f"] != r["t"].casefold()] == []
