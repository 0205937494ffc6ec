"""What corpus operators leave on disk, and which rows they move."""

from __future__ import annotations

import os

from corpus_pipeline import without_benchmark, without_secrets
from paddock.llm import similar
from paddock.operators.dividing import divided
from paddock.operators.storage import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _stored(spark) -> set[str]:
    top = f"{checkpoint_root(spark).removeprefix('file:')}/paddock"
    return set(os.listdir(top)) if os.path.isdir(top) else set()


def test_only_the_result_of_near_duplicates_stays_stored(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words)), " ".join(words)]
    before, tables = _stored(spark), spark.catalog.listTables()
    found = similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(_stored(spark) - before) == 1
    assert spark.catalog.listTables() == tables
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 0}


def test_rows_without_a_key_are_told_apart_unmoved(spark):
    rows = spark.range(20000).selectExpr("if(id % 100 = 99, null, id) as id", "id as n")
    keys = spark.range(0, 20000, 50)
    some, others = divided(rows, keys, "id")
    assert some.join(keys, "id", "left_semi").count() == 400
    assert others.join(keys, "id", "left_semi").count() == 0
    assert some.count() < 400 + 20000 / 16
    assert some.count() + others.count() == 20000
    none, everything = divided(rows, keys.where("id < 0"), "id")
    assert none.count() == 0 and everything.count() == 20000


def test_texts_that_stay_as_they_are_are_not_shuffled(spark, tmp_path):
    # Made-up texts and a made-up password.
    texts = [f"text number {i} says nothing of interest" for i in range(200)]
    texts[7] += " password = hunter2hunter2"
    item = " ".join(f"q{i}" for i in range(20))
    texts[9] = item
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids found were too many to broadcast
    try:
        for stage, changed in ((without_secrets, 7), (without_benchmark, 9)):
            result = stage(spark, docs, str(tmp_path))
            got = {r.doc_id: r.text for r in result.collect()}
            assert {i for i, t in enumerate(texts) if got.get(i) != t} == {changed}
            plan = result._jdf.queryExecution().optimizedPlan().toString()
            assert plan.startswith("Union") or "\n+- Union" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
