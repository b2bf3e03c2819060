from __future__ import annotations

import corpus_pipeline
from depotally.llm import decontamination, simhash
from tests.llm.rows import documents


def test_each_stage_takes_effect(spark, sf01, scratch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet")
    columns = docs.columns
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf01}/labels.parquet").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf01).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        assert docs.count() <= before.count()
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept & toxic) < 0.2 * len(toxic)
    assert decontamination.find_overlaps(docs, benchmark).count() == 0
    last = corpus_pipeline.pack_sequences(spark, docs, sf01)
    assert {r.doc_id for r in last.select("doc_id").distinct().collect()} == kept


def test_stages_take_odd_rows(spark, sf001):
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() > 0
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_groups_keep_one_document(spark):
    text = "one two three four five six seven eight nine ten"
    docs = documents(spark, [(3, text), (2, text), (9, text), (4, "something else entirely stands here now")])
    assert {r.doc_id for r in simhash.without_near_duplicates(docs).collect()} == {2, 4}
