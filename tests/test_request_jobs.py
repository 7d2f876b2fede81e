"""Explanations and calibrated scores of requests against plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from veracity.functions.text import clean_text
from veracity.operators.calibration import apply_steps, fit_steps
from veracity.plans import request_jobs, scoring


def plain_explanations(texts, weights, intercept, top):
    """{id: (margin, [(term, contribution)])} from cleaned texts and {term: (idf, coef)}."""
    found = {}
    for key, text in texts.items():
        words = [w for w in text.split(" ") if len(w) >= 2]
        counts = Counter(t for t in words + [f"{a} {b}" for a, b in zip(words, words[1:])] if t in weights)
        norm = math.sqrt(sum((n * weights[t][0]) ** 2 for t, n in counts.items()))
        parts = {t: n * weights[t][0] * weights[t][1] / norm for t, n in counts.items()}
        if parts:
            ranked = sorted(parts.items(), key=lambda p: (-abs(p[1]), p[0]))
            found[key] = (sum(parts.values()) + intercept, ranked[:top])
    return found


@pytest.mark.parametrize("in_memory", [True, False])
def test_explanations_equal_a_plain_count(spark, odd_dir, monkeypatch, in_memory):
    if not in_memory:
        monkeypatch.setattr(request_jobs, "TERMS_IN_MEMORY", 0)
    model = scoring.published_model(spark, odd_dir, scoring.TFIDF_MODEL)
    weights = {r["term"]: (r["idf"], r["coef"]) for r in model.term_weights().collect() if r["idf"] is not None}
    asked = scoring.distinct_requests(spark, odd_dir).where(scoring.normalized_model() == "tfidf")
    texts = {r[0]: r[1] for r in asked.select("request_id", clean_text("text")).collect()}
    expected = plain_explanations(texts, weights, model.intercept(), 10)
    got = defaultdict(list)
    for r in sorted(request_jobs.prediction_explanations(spark, odd_dir).collect(), key=lambda r: (r["request_id"], r["rank"])):
        got[r["request_id"]].append(r)
    assert got.keys() == expected.keys() and len(got) > 50
    for key, (margin, parts) in expected.items():
        rows = got[key]
        assert [r["rank"] for r in rows] == list(range(1, len(parts) + 1))
        assert all(r["margin"] == pytest.approx(margin, abs=1e-9) for r in rows)
        assert [abs(r["contribution"]) for r in rows] == pytest.approx([abs(c) for _, c in parts], abs=1e-9)
        clear = {t for t, c in parts if abs(c) > abs(parts[-1][1]) + 1e-9}
        assert clear <= {r["term"] for r in rows}


def plain_fit(points):
    """The best non-decreasing fit by the max-min formula over all ranges of distinct scores."""
    sums = defaultdict(lambda: [0.0, 0])
    for score, label in points:
        sums[score][0] += label
        sums[score][1] += 1
    keys = sorted(sums)
    mean = lambda a, b: sum(sums[k][0] for k in keys[a : b + 1]) / sum(sums[k][1] for k in keys[a : b + 1])
    return {keys[i]: max(min(mean(a, b) for b in range(i, len(keys))) for a in range(i + 1)) for i in range(len(keys))}


def test_calibration_is_the_best_step_function(spark):
    rng = random.Random(4)
    points = [(rng.randrange(40) / 8 - 2, 0) for _ in range(120)]
    points = [(s, int(rng.random() < 1 / (1 + math.exp(-s)))) for s, _ in points]
    steps = fit_steps(spark.createDataFrame(points, "margin double, label int").repartition(5))
    expected = plain_fit(points)
    probes = [*expected, *(s + 0.01 for s in expected), -9.0, 99.0]
    got = {r["margin"]: r["calibrated"] for r in apply_steps(spark.createDataFrame([(p,) for p in probes], "margin double"), steps).collect()}
    assert len(got) == len(set(probes))
    for probe in probes:
        below = [s for s in expected if s <= probe]
        assert got[probe] == pytest.approx(expected[max(below)] if below else min(expected.values()), abs=1e-12)


def test_calibration_without_or_with_one_label(spark):
    scores = spark.createDataFrame([(-1.0,), (2.0,)], "margin double")
    none = fit_steps(spark.createDataFrame([], "margin double, label int"))
    assert [r["calibrated"] for r in apply_steps(scores, none).collect()] == [None, None]
    one = fit_steps(spark.createDataFrame([(0.5, 1)], "margin double, label int"))
    assert [r["calibrated"] for r in apply_steps(scores, one).collect()] == [1.0, 1.0]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_calibrated_requests(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = request_jobs.calibrated_confidence(spark, folder).collect()
    asked = {r["request_id"]: r for r in scoring.distinct_requests(spark, folder).withColumn("name", scoring.normalized_model()).collect()}
    labels = {r["request_id"]: r["label"] for r in scoring.latest_labels(spark, folder).collect() if r["label"] in (0, 1)}
    day = {i: r["sent_at"].date() for i, r in asked.items()}
    reviewed = [i for i in labels if i in asked]
    trained = {d for d in set(day.values()) if sum(day[i] <= d for i in reviewed) * 100 <= 70 * len(reviewed)}
    assert {r["request_id"]: r["model"] for r in rows} == {i: r["name"] for i, r in asked.items() if r["name"] in ("tfidf", "glove") and day[i] not in trained}

    tf = scoring.distinct_requests(spark, folder).where(scoring.normalized_model() == "tfidf")
    margins = {r["request_id"]: r["margin"] for r in scoring.tfidf_margins(tf, scoring.published_model(spark, folder, scoring.TFIDF_MODEL)).collect()}
    fit = plain_fit([(margins[i], labels[i]) for i in reviewed if i in margins and day[i] in trained])
    for r in rows:
        if r["model"] == "tfidf":
            margin = margins[r["request_id"]]
            assert r["real_score"] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)
            below = [s for s in fit if s <= margin + 1e-12]
            expected = (fit[max(below)] if below else min(fit.values())) if fit else None
            assert r["calibrated"] == (None if expected is None else pytest.approx(expected, abs=1e-9))
