"""Evaluation metrics against hand-computed values, and exactly-once request streams."""

from __future__ import annotations

import datetime

import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from veracity.operators import metrics as mx
from veracity.sources.tables import read_table

# (group, label, prediction, weight)
PREDS = [("a", 0, 0, 1), ("a", 0, 1, 2), ("a", 1, 1, 3), ("a", 1, 0, 1), ("a", 1, 1, 1), ("b", 0, 0, 4), ("c", 1, 0, 2)]


def _brute(group):
    cells = {(y, p): 0 for y in (0, 1) for p in (0, 1)}
    for g, y, p, w in PREDS:
        if g == group:
            cells[(y, p)] += w
    tn, fp, fn, tp = cells[(0, 0)], cells[(0, 1)], cells[(1, 0)], cells[(1, 1)]

    def div(a, b):
        return a / b if b else 0.0

    report = {}
    for cls, hit, false_pos, miss in ((0, tn, fn, fp), (1, tp, fp, fn)):
        prec, rec = div(hit, hit + false_pos), div(hit, hit + miss)
        report[cls] = (prec, rec, div(2 * hit, 2 * hit + false_pos + miss), hit + miss)
    return (tn, fp, fn, tp), report


@pytest.fixture(scope="module")
def counts(spark):
    df = spark.createDataFrame(PREDS, "g string, label int, prediction int, w int")
    return mx.confusion_counts(df, ["g"], weight_col="w").cache()


def test_confusion_and_accuracy(counts):
    rows = {r["g"]: (r["tn"], r["fp"], r["fn"], r["tp"]) for r in counts.collect()}
    acc = {r["g"]: (r["accuracy"], r["n"]) for r in mx.accuracy(counts, ["g"]).collect()}
    matrix = mx.confusion_matrix(counts, ["g"]).collect()
    for g in "abc":
        cells, _ = _brute(g)
        assert rows[g] == cells
        assert acc[g] == ((cells[0] + cells[3]) / sum(cells), sum(cells))
        got = {(r["label"], r["prediction"]): r["rows"] for r in matrix if r["g"] == g}
        assert got == {(0, 0): cells[0], (0, 1): cells[1], (1, 0): cells[2], (1, 1): cells[3]}


def test_report_and_averages(counts):
    report = mx.classification_report(counts, ["g"]).collect()
    averages = {r["g"]: r for r in mx.report_averages(counts, ["g"]).collect()}
    binary = {r["g"]: r for r in mx.binary_metrics(counts, ["g"]).collect()}
    for g in "abc":
        cells, want = _brute(g)
        got = {r["class"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in report if r["g"] == g}
        assert got.keys() == want.keys()
        for cls in want:
            assert got[cls] == pytest.approx(want[cls])
        total = want[0][3] + want[1][3]
        a = averages[g]
        for i, m in enumerate(("precision", "recall", "f1")):
            assert math.isclose(a[f"macro_{m}"], (want[0][i] + want[1][i]) / 2)
            weighted = (want[0][i] * want[0][3] + want[1][i] * want[1][3]) / total if total else 0.0
            assert math.isclose(a[f"weighted_{m}"], weighted)
        b = binary[g]
        assert (b["precision"], b["recall"], b["f1"]) == pytest.approx(want[1][:3])


def _land(spark, tables_dir, landing, parts):
    """Copy the request table into ``landing`` in ``parts`` files, oldest arrivals first."""
    requests = read_table(spark, tables_dir, "predict_requests")
    ordered = requests.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "request_id")))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{landing}-staged/part={i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders
