"""Corpus, sketch and training jobs against values computed apart from them."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from veracity.functions.text import clean_text, whitespace_tokens
from veracity.operators import sampling, tfidf
from veracity.plans import corpus_jobs, embedding_jobs, encoder_jobs, tfidf_jobs
from veracity.plans.news import news_corpus
from veracity.plans.scoring import TFIDF_MODEL, published_model


@pytest.fixture(scope="module")
def corpus_rows(spark, odd_dir):
    tokens = whitespace_tokens(clean_text("text")).alias("words")
    return tfidf.with_terms(news_corpus(spark, odd_dir)).select("article_id", "label", "text", "terms", tokens).collect()


def test_corpora_hold_every_row_in_exact_sizes(spark, odd_dir, corpus_rows):
    rows = corpus_jobs.prepare_news_corpus(spark, odd_dir).collect()
    assert Counter((r.article_id, r.label, r.text) for r in rows) == Counter((r.article_id, r.label, r.text) for r in corpus_rows if r.text is not None)
    quotas = sampling.class_quotas(Counter(r.label for r in rows))
    sizes = Counter((r.label, r.split) for r in rows)
    assert sizes == Counter({(c, s): n for c, q in quotas.items() for s, n in zip(("train", "val", "test"), q)})
    exported = {r["split"]: r[1] for r in corpus_jobs.export_splits(spark, odd_dir).collect()}
    assert exported == {s: sum(q[i] for q in quotas.values()) for i, s in enumerate(("train", "val", "test"))}


def newton_fit(vectors: np.ndarray, labels: np.ndarray, C: float) -> np.ndarray:
    """Weights and, last, the intercept that minimise C times the log loss plus half the squared weights."""
    x, w = np.column_stack((vectors, np.ones(len(labels)))), np.zeros(vectors.shape[1] + 1)
    ridge = np.diag([1.0] * vectors.shape[1] + [0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve(C * (x * (p * (1 - p))[:, None]).T @ x + ridge, C * x.T @ (p - labels) + ridge @ w)
    return w


def test_fit_equals_newtons_method(spark):
    texts = ["good news today", "bad news", "good good story", "bad bad rumour", "news story today", "rumour today", "good rumour", "bad story"]
    docs = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts * 3 + texts[:3])], "text string, label int")
    fitted = tfidf_jobs.fit_tfidf_classifier(docs, 4.0, **tfidf_jobs.EXACT_FIT)
    features = fitted.vocabulary.transform(tfidf.with_terms(docs)).select("features", "label").collect()
    expected = newton_fit(np.array([r.features.toArray() for r in features]), np.array([r.label for r in features]), 4.0)
    found = {r.term_id: r.coef for r in fitted.coefficients().collect()}
    assert np.allclose([found[i] for i in range(len(expected) - 1)], expected[:-1], atol=1e-5) and math.isclose(found[-1], expected[-1], abs_tol=1e-5)


@pytest.mark.parametrize("job", [tfidf_jobs.tfidf_classifier, embedding_jobs.embedding_classifier])
def test_classifiers_separate_the_held_out_articles(spark, tiny_dir, job):
    rows = job(spark, tiny_dir).collect()
    assert sorted((r.split, r["class"]) for r in rows) == [("test", 0), ("test", 1), ("val", 0), ("val", 1)]
    assert all(r.accuracy >= 0.8 for r in rows)


def test_batches_are_padded_to_their_longest(spark, odd_dir):
    encoded = {r.request_id: r.input_ids for r in encoder_jobs.subword_encode(spark, odd_dir).collect()}
    rows = {r.request_id: r for r in encoder_jobs.pad_batches(spark, odd_dir).collect()}
    assert rows.keys() == encoded.keys()
    order = sorted(encoded)
    for at in range(0, len(order), 4):
        some = order[at : at + 4]
        width = max(len(encoded[i]) for i in some)
        for i in some:
            ids = encoded[i]
            assert rows[i].batch_id == at // 4 and rows[i].input_ids == ids + [0] * (width - len(ids))
            assert rows[i].attention_mask == [1] * len(ids) + [0] * (width - len(ids))
