"""Evaluation of binary predictions: confusion counts and everything derived from them.

Predictions are scanned once: ``confusion_counts`` folds them into one row
per group with tn, fp, fn and tp. Accuracy, the per-class report, its
averages, the binary metrics and the JSON summary are then expressions over
that small table. A zero denominator gives 0 (ANSI-safe ``try_divide``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.functions.labels import CLASS_NAMES


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(
    preds: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
    weight_col: str | None = None,
) -> DataFrame:
    """One row per group: tn, fp, fn, tp (class 1 positive), weights counting rows."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    y, p = F.col(label_col), F.col(prediction_col)

    def cell(lab: int, pred: int) -> Column:
        return F.coalesce(F.sum(F.when((y == lab) & (p == pred), w).otherwise(0)), F.lit(0)).cast("long")

    return preds.groupBy(*group_cols).agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp")
    )


def accuracy(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(*group_cols, _ratio(F.col("tn") + F.col("tp"), n).alias("accuracy"), n.alias("n"))


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per group, true label and predicted label, zero cells included."""
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(name).alias("rows"))
            for lab, pred, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*group_cols, F.inline(cells))


def _class_struct(cls: int) -> Column:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    if cls == 1:
        hit, false_pos, miss = tp, fp, fn
    else:
        hit, false_pos, miss = tn, fn, fp
    return F.struct(
        F.lit(cls).alias("class"),
        F.lit(CLASS_NAMES[cls]).alias("class_name"),
        _ratio(hit, hit + false_pos).alias("precision"),
        _ratio(hit, hit + miss).alias("recall"),
        _ratio(2 * hit, 2 * hit + false_pos + miss).alias("f1"),
        (hit + miss).cast("long").alias("support"),
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str] = (), with_accuracy: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class; both classes always present."""
    extra = [_ratio(F.col("tn") + F.col("tp"), F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("accuracy")] if with_accuracy else []
    return counts.select(*group_cols, *extra, F.inline(F.array(_class_struct(0), _class_struct(1))))


def report_averages(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Accuracy and the macro and support-weighted means of precision, recall and F1."""
    c0, c1 = _class_struct(0), _class_struct(1)
    total = c0["support"] + c1["support"]

    def macro(m: str) -> Column:
        return (c0[m] + c1[m]) / 2.0

    def weighted(m: str) -> Column:
        return _ratio(c0[m] * c0["support"] + c1[m] * c1["support"], total)

    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(
        *group_cols,
        _ratio(F.col("tn") + F.col("tp"), n).alias("accuracy"),
        macro("precision").alias("macro_precision"),
        macro("recall").alias("macro_recall"),
        macro("f1").alias("macro_f1"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
        total.cast("long").alias("support"),
    )


def binary_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Accuracy plus precision, recall and F1 of class 1."""
    c1 = _class_struct(1)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(
        *group_cols,
        _ratio(F.col("tn") + F.col("tp"), n).alias("accuracy"),
        c1["precision"].alias("precision"),
        c1["recall"].alias("recall"),
        c1["f1"].alias("f1"),
    )


def split_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and class: the report plus accuracy, macro F1 and weighted F1 of the group."""
    report = classification_report(counts, group_cols)
    averages = report_averages(counts, group_cols).select(*group_cols, "accuracy", "macro_f1", "weighted_f1")
    return report.join(averages, list(group_cols))


def metrics_document(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One JSON document per group: accuracy, the nested report and the 2 x 2 confusion matrix."""
    c0, c1 = _class_struct(0), _class_struct(1)
    total = c0["support"] + c1["support"]
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    acc = _ratio(F.col("tn") + F.col("tp"), n)

    def entry(c: Column) -> Column:
        return F.struct(c["precision"].alias("precision"), c["recall"].alias("recall"), c["f1"].alias("f1-score"), c["support"].alias("support"))

    def avg(weighted: bool) -> Column:
        def m(name: str) -> Column:
            if weighted:
                return _ratio(c0[name] * c0["support"] + c1[name] * c1["support"], total)
            return (c0[name] + c1[name]) / 2.0

        return F.struct(m("precision").alias("precision"), m("recall").alias("recall"), m("f1").alias("f1-score"), total.alias("support"))

    report = F.struct(
        entry(c0).alias(CLASS_NAMES[0]),
        entry(c1).alias(CLASS_NAMES[1]),
        acc.alias("accuracy"),
        avg(False).alias("macro avg"),
        avg(True).alias("weighted avg"),
    )
    matrix = F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))
    doc = F.struct(acc.alias("accuracy"), report.alias("report"), matrix.alias("confusion_matrix"))
    return counts.select(*group_cols, F.to_json(doc).alias("metrics"))
