"""Row-level jobs over the landed tables: text cleaning steps, text building and labels.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; each is one
projection over a scan, so it runs as a single map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions import text as tx
from veracity.functions.labels import decode_label as decode_label_col
from veracity.functions.labels import label_is_valid, normalize_label as normalize_label_col, null_markers_to_null
from veracity.operators import corpus as corp
from veracity.plans.news import news_corpus
from veracity.sources.tables import read_table


def _fake_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fake_articles").select("article_id", "text")


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text with null as ``""``, lower-cased."""
    return _fake_text(spark, tables_dir).select("article_id", tx.lowercase_text("text").alias("text_out"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased article text with web addresses replaced by a space."""
    return _fake_text(spark, tables_dir).select("article_id", tx.strip_urls(tx.lowercase_text("text")).alias("text_out"))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased, URL-free article text with one-line tags replaced by a space."""
    step = tx.strip_html(tx.strip_urls(tx.lowercase_text("text")))
    return _fake_text(spark, tables_dir).select("article_id", step.alias("text_out"))


def keep_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markup-free article text with every non-letter, non-space character replaced by a space."""
    step = tx.keep_letters(tx.strip_html(tx.strip_urls(tx.lowercase_text("text"))))
    return _fake_text(spark, tables_dir).select("article_id", step.alias("text_out"))


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters-only article text with whitespace runs collapsed and ends trimmed."""
    step = tx.collapse_whitespace(tx.keep_letters(tx.strip_html(tx.strip_urls(tx.lowercase_text("text")))))
    return _fake_text(spark, tables_dir).select("article_id", step.alias("text_out"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text cleaned for bag-of-words models."""
    return _fake_text(spark, tables_dir).select("article_id", tx.clean_text("text").alias("text_out"))


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the cleaned article text."""
    cleaned = _fake_text(spark, tables_dir).select("article_id", tx.clean_text("text").alias("_clean"))
    return cleaned.select("article_id", tx.whitespace_tokens("_clean").alias("tokens"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF word tokens of the lower-cased raw article text."""
    return _fake_text(spark, tables_dir).select("article_id", tx.word_tokens("text").alias("tokens"))


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-grams then 2-grams of the cleaned article text."""
    tokens = _fake_text(spark, tables_dir).select("article_id", tx.tfidf_tokens(tx.clean_text("text")).alias("_tokens"))
    return tokens.select("article_id", tx.ngrams("_tokens", 1, 2).alias("terms"))


def build_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, text and subject of each fake article joined by one space, missing cells as ``nan``."""
    fake = read_table(spark, tables_dir, "fake_articles")
    return fake.select("article_id", corp.build_text(fake).alias("text"))


def build_text_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All string columns of the labelled posts joined by one space (they have no title/text/subject)."""
    posts = read_table(spark, tables_dir, "labeled_posts")
    return posts.select("post_id", corp.build_text(posts).alias("text"))


def select_text_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled posts' caller-named columns ``body`` and ``verdict`` as ``text`` and ``label``."""
    return corp.select_text_label(read_table(spark, tables_dir, "labeled_posts"), "body", "verdict")


def normalize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts mapped to classes 0 and 1, with a flag for values that map to neither."""
    posts = read_table(spark, tables_dir, "labeled_posts")
    return posts.select(
        "post_id", "verdict", normalize_label_col("verdict").alias("label"), label_is_valid("verdict").alias("valid")
    )


def decode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised verdict classes with their names FAKE and REAL."""
    posts = read_table(spark, tables_dir, "labeled_posts").select("post_id", normalize_label_col("verdict").alias("label"))
    return posts.select("post_id", "label", decode_label_col("label").alias("label_name"))


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts with both a text and a class; blank text stays."""
    posts = read_table(spark, tables_dir, "labeled_posts")
    rows = posts.select("post_id", null_markers_to_null("body").alias("text"), normalize_label_col("verdict").alias("label"))
    return corp.drop_missing(rows, ["text", "label"])


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalised verdict class, largest first."""
    posts = read_table(spark, tables_dir, "labeled_posts").select(normalize_label_col("verdict").alias("label"))
    return corp.label_counts(posts)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fake-article rows with the smallest ids, as stored."""
    return corp.preview(read_table(spark, tables_dir, "fake_articles"), "article_id", 5)


def union_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both article tables with their labels, stacked; every row kept."""
    return news_corpus(spark, tables_dir)
