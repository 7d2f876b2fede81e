"""Jobs around saved, retrained and time-split models, checked against plain Python. All texts are made up."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from veracity.functions.text import clean_text
from veracity.plans import corpus_jobs, model_jobs
from veracity.plans.news import news_with_reprints
from veracity.plans.scoring import TFIDF_MODEL, word_vectors
from veracity.plans.tfidf_jobs import fit_tfidf_classifier


def test_scraped_dates(spark):
    cells = {
        "March 4, 2016": (2016, 3, 4), " Mar 4, 2016 ": (2016, 3, 4), "04-Mar-16": (2016, 3, 4), "2016-03-04": (2016, 3, 4),
        "December 31, 2017": (2017, 12, 31), "May 1, 2018": (2018, 5, 1), "February 30, 2016": None, "https://a.example/x": None,
        "2016-13-04": None, "Marc 4, 2016": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", model_jobs.published_on(F.col("c"))).collect()
    assert {r[0]: r[1] for r in rows} == {c: d and datetime.date(*d) for c, d in cells.items()}


def test_shares_are_compared_exactly(spark):
    # Ten rows: day 2 ends at exactly 70 %, day 4 lies beyond 85 %.
    days = [1] * 4 + [2] * 3 + [3] + [4] * 2
    parts = model_jobs.by_share(spark.createDataFrame([(d,) for d in days], "day int"), "day", (70, 85), ("train", "val", "test"))
    assert {(r[0], r[1]) for r in parts.collect()} == {(1, "train"), (2, "train"), (3, "val"), (4, "test")}
    assert parts.count() == 10


def test_a_loaded_model_predicts_like_the_one_in_memory(spark, tiny_dir, tmp_path):
    texts = ["stocks rise today again", "stocks fall today", "secret cure found today", "secret plot found again", "", None]
    docs = spark.createDataFrame([(i, t, int(i % 4 < 2)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    fitted = fit_tfidf_classifier(docs)
    fitted.save(f"{tmp_path}/models/{TFIDF_MODEL}")
    report = model_jobs.evaluate_saved(spark, f"{tmp_path}/models", docs, word_vectors(spark, tiny_dir), str(tmp_path))
    assert {r["model"] for r in report.collect()} == {TFIDF_MODEL}
    loaded = {r["doc_id"]: r["margin"] for r in spark.read.parquet(f"{tmp_path}/predictions").collect()}
    assert loaded == pytest.approx({r["doc_id"]: r["margin"] for r in fitted.score(docs).collect()}, abs=1e-9)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_deduplicated_corpus_holds_each_text_once(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = defaultdict(list)
    for r in news_with_reprints(spark, folder).withColumn("clean", clean_text("text")).collect():
        groups[r["clean"]].append((r["article_id"], r["label"]))
    want = sorted((min(a for a, _ in g), g[0][1], len(g)) for g in groups.values() if len({label for _, label in g}) == 1)
    got = corpus_jobs.deduplicated_corpus(spark, folder).collect()
    assert sorted((r["article_id"], r["label"], r["rows"]) for r in got) == want
