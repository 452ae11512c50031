"""The stored warehouse: counts of an update computed without the library, restarts, and files left alone."""

import datetime as dt
import os

import pytest

from starpress.plans import nightly
from starpress.sources import Source
from starpress.sources.store import TableStore, table_changes

CUTOFF = dt.datetime(2025, 7, 1)


def _report(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def _files(folder):
    return {(path, name, os.stat(os.path.join(path, name)).st_mtime_ns) for path, _, names in os.walk(folder) for name in names}


@pytest.fixture(scope="module")
def updated(spark, data_dir, tmp_path_factory):
    """The odd extract after the first load, a stopped update and a complete one."""
    root, out = os.path.join(data_dir, "odd"), str(tmp_path_factory.mktemp("warehouse"))
    nightly.first_load(TableStore(spark, out), Source(spark, root))
    before = {fact: _files(f"{out}/{fact}") for fact in nightly.LOGS}

    def stops(*_):
        raise OSError("stopped")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", stops)
        nightly.nightly_warehouse_update(spark, root, out)
    return root, out, before, _report(nightly.nightly_warehouse_update(spark, root, out))


def test_facts_loaded_earlier_stay_as_they_are(spark, updated):
    _, out, before, report = updated
    for fact, (_, key) in nightly.LOGS.items():
        assert before[fact] and before[fact] <= _files(f"{out}/{fact}")
        rows = TableStore(spark, out).read(fact)
        assert rows.count() == rows.select(key).distinct().count() == report[fact][3]


def test_a_second_update_changes_nothing_and_reports_what_waits(spark, updated):
    root, out, _, report = updated
    again = _report(nightly.nightly_warehouse_update(spark, root, out))
    assert again == {name: (after, 0, 0, after) for name, (_, _, _, after) in report.items()}
    store = TableStore(spark, out)
    for fact, (log, key) in nightly.LOGS.items():
        waiting = store.read(f"{log}_waiting")
        assert waiting.where("reason is null").isEmpty() and not waiting.isEmpty()
        ids = waiting.select(key).union(store.read(fact).select(key))
        assert ids.exceptAll(Source(spark, root).table(log).select(key).distinct()).isEmpty()
        assert ids.count() == Source(spark, root).table(log).select(key).distinct().count()
    assert not store.read("user_changes_rejected").isEmpty()


def test_changes_between_two_states(spark):
    before = spark.createDataFrame([(1, "a", None), (2, None, "b"), (3, "c", "c")], "k int, x string, y string")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, None, None)], "k int, x string, y string")
    assert tuple(table_changes(before, after, "k").first()) == (3, 1, 1, 3)


def test_lifecycle_does_not_depend_on_the_batches(spark, odd, scratch):
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = rows(nightly.fact_article_lifecycle(spark, odd, f"{scratch}/whole"))
    for until in (dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 1), dt.datetime(2025, 6, 1)):
        part = nightly.fact_article_lifecycle(spark, odd, f"{scratch}/parts", until)
    assert rows(part) != whole
    assert rows(nightly.fact_article_lifecycle(spark, odd, f"{scratch}/parts")) == whole
    assert rows(nightly.fact_article_lifecycle(spark, odd, f"{scratch}/parts")) == whole
