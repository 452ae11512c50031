import glob
import os
import tempfile
import time

import corpus_pipeline
from starpress.llm import repeated_passages
from starpress.llm.common import stored
from starpress.session import checkpoint_root


def shuffle_files(spark) -> set[str]:
    root = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    return set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*.data"))


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(1000).repartition(3, "id")
    assert rows.collect() and shuffle_files(spark) - before  # they are found where this test looks
    before = shuffle_files(spark)
    assert stored(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    for _ in range(50):  # files are deleted in the background
        left = [f for f in shuffle_files(spark) - before if os.path.getsize(f) > 1000]
        if not left:
            break
        time.sleep(0.1)
    assert not left


def stored_steps(spark) -> set[str]:
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def kinds(steps: set[str]) -> list[str]:
    return sorted(step.rsplit("-", 1)[0] for step in steps)


def test_removing_repeats_keeps_no_steps_but_its_spans(spark, documents):
    before = stored_steps(spark)
    cut = repeated_passages.remove_repeats(documents)
    assert kinds(stored_steps(spark) - before) == ["removed-spans"]
    assert cut.where("n_spans > 0").count() and before <= stored_steps(spark)


def test_the_corpus_pipeline_keeps_only_what_its_stages_return(spark, documents, scratch, monkeypatch):
    stages = [stage for stage in corpus_pipeline.STAGES if "removal" in stage[0]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = documents.withColumn("n_chars", documents["doc_id"])
    rows.write.parquet(f"{scratch}/documents.parquet")
    before = stored_steps(spark)
    assert 0 < corpus_pipeline.run(spark, scratch).count() < rows.count()
    assert kinds(stored_steps(spark) - before) == ["near-duplicate-removal", "repeated-passage-removal"]
