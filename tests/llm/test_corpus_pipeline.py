"""The whole pipeline on small tables: what each stage must change."""

import os

import corpus_pipeline


def test_stages_take_effect(spark, sf0001, odd):
    for root in (sf0001, odd):
        docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, root), "test")
            assert docs.columns == columns
            assert before * 0.5 < docs.count() <= before
        last = corpus_pipeline.encode_pieces(spark, docs, root)
        assert last.count() == docs.count()
        texts = last.select("doc_id", "text")
        assert texts.exceptAll(docs.select("doc_id", "text").na.fill("")).count() == 0
        assert docs.where("text rlike '[0-9]@mail[0-9]'").count() == 0


def test_run_on_empty_documents(spark, sf0001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
