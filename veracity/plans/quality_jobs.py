"""How sure a comparison of the published models is: ranking quality and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators.resampling import accuracy_intervals, ranking_quality
from veracity.plans.news import news_corpus
from veracity.plans.scoring import by_model, published_margins
from veracity.plans.transformer_jobs import BERT_MODEL, published_logits
from veracity.session import cut_lineage

RESAMPLES = 1000


def all_margins(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """``(article_id, label)`` of every corpus row with one margin column per published model, and their names."""
    scored, names = published_margins(spark, tables_dir, news_corpus(spark, tables_dir))
    logits = published_logits(spark, tables_dir, scored)
    margin = (F.col("logits")[1] - F.col("logits")[0]).alias(BERT_MODEL)
    return cut_lineage(logits.select("article_id", "label", *names, margin)), [*names, BERT_MODEL]


def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC and average precision of each published model over every corpus row."""
    margins, names = all_margins(spark, tables_dir)
    return ranking_quality(by_model(margins, names, ["label"]))


def metric_intervals(spark: SparkSession, tables_dir: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Accuracy of each published model and the difference of each pair, with 95 % bootstrap intervals."""
    margins, names = all_margins(spark, tables_dir)
    right = margins.select("article_id", *[((F.col(name) > 0) == (F.col("label") == 1)).alias(name) for name in names])
    rows = accuracy_intervals(right, "article_id", names, resamples, seed)
    return spark.createDataFrame(rows, "model string, other string, estimate double, low double, high double")
