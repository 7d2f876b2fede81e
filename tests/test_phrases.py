"""Fixed phrases against a plain count that reads each text from left to right."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from veracity.functions.text import clean_text
from veracity.operators.phrases import find_phrases
from veracity.plans import phrase_jobs
from veracity.plans.news import news_corpus

from conftest import plan_of


def plain_round(texts, min_pairs, min_association):
    single = Counter(u for t in texts for u in t)
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    total = sum(single.values())
    joins = {
        (a, b) for (a, b), n in pairs.items()
        if n >= min_pairs and n < total and math.log(n * total / (single[a] * single[b])) / math.log(total / n) >= min_association
    }
    result = []
    for text in texts:
        at, units = 0, []
        while at < len(text):
            width = 2 if tuple(text[at : at + 2]) in joins else 1
            units.append(" ".join(text[at : at + width]))
            at += width
        result.append(units)
    return result


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_phrases_equal_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = news_corpus(spark, folder).select("label", clean_text("text")).collect()
    texts = [r[1].split() for r in rows]
    for _ in range(2):
        texts = plain_round(texts, 10, 0.5)
    expected = defaultdict(lambda: [0, 0, 0])
    for (label, _), text in zip(rows, texts):
        for unit, n in Counter(u for u in text if " " in u).items():
            expected[unit][0] += n
            expected[unit][1] += 1
            expected[unit][2] += label
    got = {r["phrase"]: r for r in phrase_jobs.phrase_vocabulary(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for phrase, (n, articles, real) in expected.items():
        r = got[phrase]
        assert (r["words"], r["occurrences"], r["articles"]) == (phrase.count(" ") + 1, n, articles)
        assert r["real_share"] == pytest.approx(real / articles)


def test_runs_join_from_the_left(spark):
    # Made-up texts: repeated words join with themselves, a run of five leaves one over.
    texts = [["la"] * 5 + ["x"], ["la"] * 4, ["y", "la", "la"], [], ["z"]] + [[f"w{i}", f"v{i}"] for i in range(30)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "text int, tokens array<string>")
    got = defaultdict(list)
    for r in find_phrases(frame, 1, min_pairs=2, min_association=0.3).orderBy("text", "pos").collect():
        got[r["text"]].append(r["unit"])
    expected = plain_round(texts, 2, 0.3)
    assert [got[i] for i in range(len(texts))] == expected
    assert expected[0] == ["la la", "la la", "la", "x"]


def test_texts_are_joined_where_they_lie(spark):
    # Made-up texts.
    frame = spark.createDataFrame([(["a", "b", "c"] * 5,), (["a", "b"],)], "tokens array<string>")
    assert "Exchange" not in plan_of(find_phrases(frame, 1, min_pairs=2))
