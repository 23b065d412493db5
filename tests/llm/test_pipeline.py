"""All stages over a small table."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    before = docs = spark.read.parquet(f"{tables}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables).cache()
        if name != "token ids":
            assert out.columns == before.columns
        if name in ("quality rules", "near duplicates"):
            assert 0 < out.count() < docs.count()
        docs = out
    assert docs.where("text rlike '[a-z]@[a-z]' or size(ids) = 0").isEmpty()
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
