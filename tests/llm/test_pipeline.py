"""The corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(6)
    clean = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(40)]
    passage = " ".join(f"q{i}" for i in range(12))
    texts = [*clean, clean[0], clean[0].upper(), "too short", None, "", f"{clean[1][::-1]} {passage}", "same words " * 60]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard", "position"]
    assert sorted((r.doc_id, r.text) for r in out.collect()) == list(enumerate(clean))


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
