"""The corpus pipeline on the small documents table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from veracity.llm import queries


def test_every_stage_takes_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tiny_dir)
    assert result.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert 0.8 * docs.count() < result.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("count", [0, 20])
def test_documents_without_labels(spark, tiny_dir, tmp_path, count):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(count).selectExpr("doc_id", "text", "string(null) lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tiny_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    named = queries.identify_languages(spark, str(tmp_path)).collect()
    assert len(named) == count and all(r["lang_pred"] == "und" and not r["accepted"] for r in named)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(result) == bool(count) and all(r["lang"] == "und" for r in result)
