"""Steps that work on each row where it lies, so that their memory and disk use does not follow the number of words."""

from __future__ import annotations

from veracity.operators import tfidf

from conftest import plan_of


def test_terms_are_counted_within_their_row(spark):
    # Made-up terms.
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["b"])], "id int, terms array<string>")
    counts = tfidf.term_counts(docs, ["id"])
    assert "Aggregate" not in plan_of(counts)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (3, "b", 1)]
