"""All stages of the corpus pipeline in their order, on a small folder."""

from __future__ import annotations

import corpus_pipeline
from farelight.llm.texts import read_documents
from tests.conftest import data_dir


def test_each_stage_works_on_what_the_one_before_kept(spark, workdir):
    folder = data_dir("sf0.001")
    docs = read_documents(spark, folder)
    columns, kept = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2]
        if name != "packing":
            assert docs.columns == columns and docs.count() == len(kept[-1])
    everything, good, civil, distinct, masked, packed = kept
    assert len(everything) > len(good) > len(civil) > len(distinct) == len(masked) == len(packed) > len(everything) / 3
    assert docs.where("size(ids) = length and length > 0").count() == docs.count()  # the tokens themselves, to train on
    assert docs.selectExpr("sum(length)").first()[0] == docs.groupBy("doc_id").agg({"doc_tokens": "max"}).selectExpr("sum(`max(doc_tokens)`)").first()[0]
