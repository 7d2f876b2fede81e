"""Mean word vectors taken where the rows lie."""

from __future__ import annotations

import pytest

from veracity.operators import embeddings as emb

from conftest import plan_of


def test_means_move_no_row(spark, monkeypatch):
    # Made-up words; "b" has two vectors.
    docs = spark.createDataFrame([(1, ["b", "a", "b", "?"]), (2, ["?"]), (3, [])], "id int, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0]), ("b", [4.0, 2.0])], "word string, vector array<double>")
    found = emb.document_embeddings(docs, vectors, ["id"], 2)
    assert "Exchange" not in plan_of(found)
    means = {r.id: r.embedding for r in found.collect()}
    assert means == {1: pytest.approx([9 / 5, 8 / 5]), 2: [0, 0], 3: [0, 0]}
    monkeypatch.setattr(emb, "VALUES_IN_MEMORY", 0)
    assert {r.id: r.embedding for r in emb.document_embeddings(docs, vectors, ["id"], 2).collect()} == means
