"""Lookups, means and counts that leave terms and texts where they lie."""

from __future__ import annotations

import pytest

from veracity.plans import embedding_jobs, scoring

from conftest import plan_of


@pytest.mark.parametrize("lookup", [scoring.vocabulary_lookup, scoring.word_vector_lookup])
def test_lookups_shuffle_no_terms(spark, tiny_dir, monkeypatch, lookup):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup(spark, tiny_dir)
        columns = found.columns
        assert "Join" in plan_of(found) and "hashpartitioning(_index" not in plan_of(found)
        assert not any(f"hashpartitioning({name}" in plan_of(found).split("BroadcastExchange")[0] for name in ("term", "word"))
        rows = sorted(map(str, found.collect()))
        # A table too large for every executor is joined by term instead.
        monkeypatch.setattr(scoring, "TERMS_IN_MEMORY", 0)
        monkeypatch.setattr(scoring.emb, "VALUES_IN_MEMORY", 0)
        joined = lookup(spark, tiny_dir)
        assert rows and joined.columns == columns and sorted(map(str, joined.collect())) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_of_an_article_meet_as_means(spark, tiny_dir):
    assert "first(text" not in plan_of(embedding_jobs.mean_embedding(spark, tiny_dir))
