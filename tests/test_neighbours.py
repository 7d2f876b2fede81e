"""Nearest words against a comparison of all pairs, and word coverage by both of its ways."""

from __future__ import annotations

import random

import numpy as np
import pytest

from veracity.operators import embeddings
from veracity.operators.neighbours import nearest_neighbours
from veracity.plans import embedding_jobs


def plain_neighbours(vectors, k):
    usable = {w: np.array(v, float) for w, v in vectors.items() if any(v)}
    units = {w: v / np.linalg.norm(v) for w, v in usable.items()}
    words = sorted(units)
    matrix = np.stack([units[w] for w in words])
    found = {}
    for word in words:
        row = matrix @ units[word]
        others = sorted((-round(float(s), 12), w) for s, w in zip(row, words) if w != word)
        found[word] = [(w, -s) for s, w in others[:k]]
    return found


@pytest.mark.parametrize("block_words", [7, 1000])
def test_ties_zeros_and_odd_words(spark, block_words):
    rng = random.Random(6)
    vectors = {f"w{i}": [float(rng.randrange(-2, 3)) for _ in range(3)] for i in range(60)}
    vectors |= {"zero": [0.0] * 3, "Été": [1.0, 2.0, 2.0], "été": [2.0, 4.0, 4.0], "": [-1.0, 0.0, 0.0], "tiny": [1e-200, 0.0, 0.0], "😀": [0.0, 1.0, 0.0]}
    frame = spark.createDataFrame(list(vectors.items()), "word string, vector array<double>")
    expected = plain_neighbours({w: np.array(v) / (max(map(abs, v)) or 1) for w, v in vectors.items()}, 5)
    got = {}
    for r in sorted(nearest_neighbours(frame, 5, block_words).collect(), key=lambda r: (r["word"], r["rank"])):
        got.setdefault(r["word"], []).append((r["neighbour"], pytest.approx(r["similarity"], abs=1e-9)))
        assert r["rank"] == len(got[r["word"]])
    assert got == expected


def test_few_or_no_words(spark):
    frame = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 1.0])], "word string, vector array<double>")
    assert {(r["word"], r["neighbour"]) for r in nearest_neighbours(frame).collect()} == {("a", "b"), ("b", "a")}
    assert nearest_neighbours(frame.limit(1)).count() == nearest_neighbours(frame.limit(0)).count() == 0


def test_all_supplied_words(spark, tiny_dir):
    vectors = {r["word"]: r["vector"] for r in embedding_jobs.word_vector_scan(spark, tiny_dir).collect()}
    words = sorted(w for w, v in vectors.items() if any(v))
    place = {w: i for i, w in enumerate(words)}
    units = np.array([vectors[w] for w in words])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    similarities = units @ units.T
    np.fill_diagonal(similarities, -2)
    tenth = np.partition(similarities, -10, axis=1)[:, -10]
    found = embedding_jobs.nearest_words(spark, tiny_dir).toPandas()
    assert len(found) == 10 * len(words) and not found.duplicated(["word", "neighbour"]).any() and not found.duplicated(["word", "rank"]).any()
    left, right = found["word"].map(place).to_numpy(), found["neighbour"].map(place).to_numpy()
    assert np.allclose(similarities[left, right], found["similarity"], atol=1e-12)
    assert (found["similarity"].to_numpy() >= tenth[left] - 1e-12).all()


def test_coverage_is_the_same_either_way(spark, monkeypatch):
    docs = spark.createDataFrame([(0, ["a", "b", "a"]), (0, []), (1, ["c"]), (1, ["a", "c"])], "label int, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0]), ("z", [1.0])], "word string, vector array<double>")
    expected = {(0, 3, 1, 1), (1, 3, 2, 1)}
    for limit in (embeddings.TERMS_IN_MEMORY, 0):
        monkeypatch.setattr(embeddings, "TERMS_IN_MEMORY", limit)
        rows = embeddings.coverage_by_group(docs, vectors, "label").collect()
        assert {(r["label"], r["tokens"], r["unknown_tokens"], r["empty_docs"]) for r in rows} == expected
