"""Label mapping, null markers, class names, and margin/logit scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from veracity.functions import labels, scores

RAW_LABELS = [
    ("fake", 0), ("FAKE", 0), ("False", 0), ("false", 0), ("FALSE", 0),
    ("true", 1), ("True", 1), ("TRUE", 1),
    ("0", 0), ("1", 1), ("1.0", 1), ("0.000", 0), (".0", 0), ("+1", 1), ("-0", 0),
    ("2", None), ("0.5", None), (" fake", None), ("Fake", None), ("real", None), ("yes", None),
    ("1e0", None), ("", None), ("NA", None), ("nan", None), (None, None),
]


def test_normalize_label(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(RAW_LABELS)], "i int, raw string")
    got = {r[0]: (r[1], r[2]) for r in df.select("i", labels.normalize_label("raw"), labels.label_is_valid("raw")).collect()}
    for i, (raw, want) in enumerate(RAW_LABELS):
        missing = raw is None or raw in labels.NULL_MARKERS
        assert got[i] == (want, missing or want is not None), raw


def test_strict_label_fails_on_bad_value(spark):
    df = spark.createDataFrame([("fake",), ("maybe",)], "raw string")
    with pytest.raises(Exception, match="maybe"):
        df.select(labels.normalize_label("raw", strict=True)).collect()


def test_null_markers_and_decode(spark):
    df = spark.createDataFrame([("NA", 0), ("x", 1), ("", 2), (None, None)], "s string, c int")
    rows = df.select(labels.null_markers_to_null("s"), labels.decode_label("c")).collect()
    assert [tuple(r) for r in rows] == [(None, "FAKE"), ("x", "REAL"), (None, None), (None, None)]


LOGITS = [[0.0, 0.0], [1.0, 2.0], [3.0, -1.0], [1000.0, -1000.0], [-1000.0, -999.0], [5.0, 5.0], [1e-12, 0.0]]


def test_logits_argmax_and_softmax(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(LOGITS)], "i int, logits array<double>")
    rows = {r[0]: (r[1], r[2]) for r in df.select("i", scores.logits_argmax("logits"), scores.softmax_top_probability("logits")).collect()}
    for i, l in enumerate(LOGITS):
        x = np.array(l)
        top = int(np.argmax(x))
        p = np.exp(x - x.max())
        assert rows[i][0] == top
        assert math.isclose(rows[i][1], float(p[top] / p.sum()), rel_tol=1e-12)


def test_margin_prediction_and_confidence(spark):
    margins = [-800.0, -2.0, 0.0, 1e-12, 3.5, 800.0]
    df = spark.createDataFrame([(m,) for m in margins], "m double")
    rows = df.select("m", scores.margin_prediction("m"), scores.margin_confidence("m")).collect()
    for m, pred, conf in rows:
        assert pred == (1 if m > 0 else 0)
        assert math.isclose(conf, 1.0 / (1.0 + math.exp(-abs(m))), rel_tol=1e-12)
        assert 0.5 <= conf <= 1.0
