"""The stages in order, over full and odd tables."""

import corpus_pipeline
from tendero.llm import frames
from tendero.sources import fs


def test_stages_keep_columns_and_take_effect(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, texts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == columns, name
        texts.append([row.text for row in docs.select("text").collect()])
    good, single, masked, mixed = texts
    assert 0.7 * 1000 < len(good) < 1000
    assert len(single) < len(good) and len(set(single)) == len(single)
    assert len(masked) == len(single) and masked != single
    assert set(mixed) <= set(masked) and len(mixed) > len(set(mixed))
    encoded = corpus_pipeline.encode(spark, docs, sf01)
    assert encoded.count() == len(mixed) and encoded.where("restores").count() == len(mixed)


def test_odd_tables(spark, odd):
    before = len(frames.made)
    assert corpus_pipeline.run(spark, odd).count() > 500
    assert len(frames.made) == before + 1 and fs.exists(spark, frames.made[-1])


def test_empty_tables(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
