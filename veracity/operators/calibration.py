"""Calibration: the non-decreasing function of a score that fits 0/1 labels best in the least-squares sense.

The function is a step function, stored as a table ``(lower, value)``: a score
takes the value of the last step that starts at or below it, and a score below
all steps takes the lowest value.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = "lower double, value double"


def fit_steps(df: DataFrame, score_col: str = "margin", label_col: str = "label") -> DataFrame:
    """The steps of the best non-decreasing fit; no rows if ``df`` has none. Equal scores share one value.

    Tasks pool their own ranges of scores first, so the driver gets only the steps that are left.
    """
    spark = df.sparkSession
    points = df.select(F.col(score_col).cast("double").alias("_score"), F.col(label_col).cast("double").alias("_label"))
    if not points.take(1):
        return spark.createDataFrame([], STEPS)
    model = IsotonicRegression(featuresCol="_score", labelCol="_label").fit(points)
    steps: list[tuple[float, float]] = []
    for lower, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
        if not steps or value > steps[-1][1]:
            steps.append((lower, value))
    return spark.createDataFrame(steps, STEPS)


def apply_steps(df: DataFrame, steps: DataFrame, score_col: str = "margin", out_col: str = "calibrated") -> DataFrame:
    """Add ``out_col``, the value of the step each score lies in; null where there are no steps."""
    rows = steps.orderBy("lower").collect()
    if not rows:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    if len(rows) == 1:
        return df.withColumn(out_col, F.lit(rows[0]["value"]))
    # The first step also takes what lies below it.
    cuts = [-math.inf, *(r["lower"] for r in rows[1:]), math.inf]
    values = df.sparkSession.createDataFrame([(float(i), r["value"]) for i, r in enumerate(rows)], f"_step double, {out_col} double")
    placed = Bucketizer(splits=cuts, inputCol=score_col, outputCol="_step").transform(df)
    return placed.join(values, "_step").drop("_step")
