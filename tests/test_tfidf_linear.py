"""TF-IDF vocabulary, weights and logistic regression against brute-force NumPy versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from veracity.functions.text import clean_text, ngrams, tfidf_tokens
from veracity.operators import tfidf
from veracity.operators.linear import fit_logistic_regression, sparse_margins
from veracity.plans.tfidf_jobs import fit_vocabulary

WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "x", "LAMBDA!", "<i>mu</i>"]


def _docs():
    rng = random.Random(11)
    docs = []
    for d in range(60):
        label = d % 2
        pool = WORDS[:7] if label else WORDS[4:]
        text = " ".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))
        docs.append((d, text if d % 17 else None, label, 1 + (d % 3 == 0)))
    return docs


def _py_terms(text):
    import re

    cleaned = re.sub("[^a-z]+", " ", re.sub("<[^>\n]*>", " ", (text or "").lower())).strip()
    tokens = [t for t in cleaned.split(" ") if len(t) >= 2] if cleaned else []
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(_docs(), "doc long, text string, label int, copies int")
    return tfidf.with_terms(df)


@pytest.fixture(scope="module")
def rows(docs):
    """Every copy of every document as a row of its own."""
    return docs.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def _brute_vocabulary(min_df, k):
    df, cf = Counter(), Counter()
    n = 0
    for _, text, _, copies in _docs():
        n += copies
        counts = Counter(_py_terms(text))
        for t, c in counts.items():
            df[t] += copies
            cf[t] += c * copies
    kept = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-cf[t], t))[:k]
    terms = sorted(kept)
    idf = [math.log((1 + n) / (1 + df[t])) + 1 for t in terms]
    return n, terms, idf


@pytest.mark.parametrize("k", [5, 12, 1000])
def test_vocabulary_and_idf(rows, k):
    vocab = fit_vocabulary(rows, min_df=2, max_features=k)
    n, terms, idf = _brute_vocabulary(2, k)
    assert vocab.n_docs == n
    assert vocab.terms == terms
    assert np.allclose(vocab.idf, idf, rtol=1e-12)
    ids = {r["term"]: r["term_id"] for r in vocab.table.collect()}
    assert ids == {t: i for i, t in enumerate(terms)}


def test_ngrams_are_counted_in_batches(spark):
    texts = [["to", "be", "or", "not", "to", "be"], ["to", "be"], [], ["be"], ["to", "to", "to"], None]
    docs = spark.createDataFrame([(t,) for t in texts], "words array<string>").repartition(2)
    counted = tfidf.ngram_frequency(docs, min_df=1)
    expected = tfidf.document_frequency(docs.select(ngrams("words").alias("terms")), min_df=1)
    assert sorted(counted.collect()) == sorted(expected.select(counted.columns).collect())
    assert {r["term"]: (r["df"], r["cf"]) for r in tfidf.ngram_frequency(docs).collect()} == {"to": (3, 6), "be": (3, 4), "to be": (2, 3)}
    assert tfidf.ngram_frequency(docs.where("size(words) = 0")).count() == 0


def _brute_matrix(terms, idf):
    index = {t: i for i, t in enumerate(terms)}
    rows = []
    for _, text, label, copies in _docs():
        v = np.zeros(len(terms))
        for t, c in Counter(_py_terms(text)).items():
            if t in index:
                v[index[t]] = c * idf[index[t]]
        norm = np.linalg.norm(v)
        rows.append((v / norm if norm else v, label, copies))
    return rows


def test_sparse_tfidf_vectors_match_dense(docs, rows):
    vocab = fit_vocabulary(rows, min_df=2, max_features=12)
    counts = tfidf.term_counts(docs, ["doc"])
    known = tfidf.vocabulary_lookup(counts, vocab.table.select("term", "term_id", "idf"), ["doc"])
    sparse = {}
    for r in tfidf.tfidf_vectors(known, ["doc"]).collect():
        sparse.setdefault(r["doc"], {})[r["term_id"]] = r["weight"]
    dense = {r["doc"]: r["features"].toArray() for r in vocab.transform(docs).collect()}
    want = _brute_matrix(vocab.terms, vocab.idf)
    for d, (v, _, _) in enumerate(want):
        assert np.allclose(dense[d], v, atol=1e-12)
        got = np.zeros(len(v))
        for i, w in sparse.get(d, {}).items():
            got[i] = w
        assert np.allclose(got, v, atol=1e-12)


def _newton_logreg(X, y, w, C, steps=100):
    """argmin C * sum(w_i * logloss_i) + 0.5 * ||beta||^2, intercept unpenalised."""
    A = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(A.shape[1])
    reg = np.eye(A.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(A @ beta)))
        grad = C * A.T @ (w * (p - y)) + reg @ beta
        hess = C * (A.T * (w * p * (1 - p))) @ A + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.mark.parametrize("C", [0.5, 4.0])
def test_logistic_regression_matches_newton(spark, docs, rows, C):
    vocab = fit_vocabulary(rows, min_df=2, max_features=12)
    train = vocab.transform(docs).select("features", "label", F.col("copies").cast("double").alias("w"))
    model = fit_logistic_regression(train, weight_col="w", C=C, max_iter=2000, tol=1e-12)
    matrix = _brute_matrix(vocab.terms, vocab.idf)
    X = np.array([r[0] for r in matrix])
    y = np.array([r[1] for r in matrix], dtype=float)
    w = np.array([r[2] for r in matrix], dtype=float)
    beta = _newton_logreg(X, y, w, C)
    assert np.allclose(model.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert math.isclose(model.intercept, beta[-1], abs_tol=1e-4)


def test_sparse_margins_equal_model_margins(spark, docs, rows):
    vocab = fit_vocabulary(rows, min_df=2, max_features=12)
    train = vocab.transform(docs).select("doc", "features", "label", F.col("copies").cast("double").alias("w"))
    model = fit_logistic_regression(train, weight_col="w", C=4.0)
    coef = spark.createDataFrame(
        [(i, float(c)) for i, c in enumerate(model.coefficients.toArray())], "term_id int, coef double"
    )
    weights = vocab.table.join(coef, "term_id").select("term", "idf", "coef")
    counts = tfidf.term_counts(docs, ["doc"])
    margins = sparse_margins(docs.select("doc"), counts, weights, ["doc"], model.intercept)
    got = {r["doc"]: r["margin"] for r in margins.collect()}
    raw = {r["doc"]: float(r["rawPrediction"][1]) for r in model.transform(train).collect()}
    assert got.keys() == raw.keys()
    for d, m in raw.items():
        assert math.isclose(got[d], m, abs_tol=1e-9)


def test_tokens_expression_matches_python(spark):
    df = spark.createDataFrame([(t,) for _, t, _, _ in _docs()], "text string")
    got = [r[0] for r in df.select(tfidf_tokens(clean_text("text"))).collect()]
    want = [[t for t in _py_terms(text) if " " not in t] for _, text, _, _ in _docs()]
    assert got == want


def test_a_fit_has_no_more_partitions_than_cores(spark, monkeypatch):
    # Every partition sends a gradient in each iteration, so many of them would fill the disk.
    seen = []
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()))
    examples = spark.range(0, 100, numPartitions=50).select((F.col("id") % 2).alias("label"))
    fit_logistic_regression(examples, n_examples=1_000_000.0)
    assert seen == [spark.sparkContext.defaultParallelism]
