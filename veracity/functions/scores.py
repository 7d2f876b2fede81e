"""Column expressions that turn margins and logits into classes and confidences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def margin_prediction(margin: Column | str) -> Column:
    """Class 1 when the margin is positive, else 0."""
    return F.when(_col(margin) > 0, F.lit(1)).otherwise(F.lit(0))


def margin_confidence(margin: Column | str) -> Column:
    """Probability of the predicted class, 1 / (1 + exp(-|margin|)); never overflows."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(_col(margin))))


def logits_argmax(logits: Column | str) -> Column:
    """0-based index of the largest logit; the first index wins a tie."""
    logits = _col(logits)
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def softmax_top_probability(logits: Column | str) -> Column:
    """Softmax probability of the largest logit, computed as 1 / sum(exp(x - max))."""
    logits = _col(logits)
    top = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    return F.lit(1.0) / total
