"""Fixed phrases of the news corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions.text import clean_text, whitespace_tokens
from veracity.operators.phrases import find_phrases
from veracity.plans.news import news_corpus


def phrase_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two to four words, such as credit lines, with the share of REAL among the articles that hold them."""
    texts = news_corpus(spark, tables_dir).select("label", whitespace_tokens(clean_text("text")).alias("tokens"))
    phrases = find_phrases(texts).where(F.contains("unit", F.lit(" ")))
    by_article = phrases.groupBy("row", "unit", "label").agg(F.count(F.lit(1)).alias("n"))
    counted = by_article.groupBy(F.col("unit").alias("phrase")).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("articles"), F.avg("label").alias("real_share")
    )
    return counted.select("phrase", F.size(F.split("phrase", " ")).alias("words"), "occurrences", "articles", "real_share")
