"""The news corpus: the two per-class article tables stacked with their labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators.corpus import build_text, union_labeled
from veracity.operators.ranking import collapse_copies
from veracity.sources.tables import read_table

FAKE, REAL = 0, 1
DOC_KEYS = ("label", "article_id")


def article_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "fake_articles"), read_table(spark, tables_dir, "real_articles")


def news_corpus(spark: SparkSession, tables_dir: str, keep: Sequence[str] = (), null_text: str | None = "nan") -> DataFrame:
    """``(article_id, text, label)`` for every article row, repeated rows kept; 0 = FAKE, 1 = REAL."""
    fake, real = article_tables(spark, tables_dir)
    return union_labeled([(fake, FAKE), (real, REAL)], keep=keep, null_text=null_text)


def news_with_reprints(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The news corpus and the reprinted articles that the desk labelled 0 or 1, with the columns to ``keep``."""
    reprints = read_table(spark, tables_dir, "reprinted_articles").where("label IN (0, 1)")
    rows = reprints.select("article_id", build_text(reprints).alias("text"), F.col("label").cast("int").alias("label"), *keep)
    return news_corpus(spark, tables_dir, keep).unionByName(rows)


def distinct_articles(corpus: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per article with ``copies``, the number of corpus rows it stands for.

    Rows that share an article id are copies, so they collapse map-side and
    later steps tokenise each article once. The output is hash-partitioned
    by the article keys, which the per-document aggregations downstream reuse.
    """
    return collapse_copies(corpus, list(keys), "copies")


def article_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(article_id, label)`` of every article row, read from the id columns only."""
    fake, real = article_tables(spark, tables_dir)
    return fake.select("article_id", F.lit(FAKE).alias("label")).unionByName(real.select("article_id", F.lit(REAL).alias("label")))


def article_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(article_id, label)`` once per article id."""
    return article_rows(spark, tables_dir).dropDuplicates(["article_id", "label"])
