"""Corpus preparation: numbered, split and written corpora, samples and corpus profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veracity.functions.labels import null_markers_to_null
from veracity.functions.text import clean_text
from veracity.operators import corpus as corp
from veracity.operators import sampling
from veracity.plans.news import FAKE, REAL, news_corpus, news_with_reprints
from veracity.session import cut_lineage, run_dir
from veracity.sources import sinks
from veracity.sources.csv import csv_scan
from veracity.sources.tables import read_table

SEED = 42


@dataclass
class PreparedCorpus:
    """A split corpus written as one table partitioned by split, read back from storage."""

    path: str
    corpus: DataFrame
    sizes: DataFrame


def write_prepared(spark: SparkSession, split: DataFrame, out_dir: str, columns: list[str]) -> PreparedCorpus:
    """Write a split corpus and its sizes; rows get their ``doc_id`` as they are written."""
    path = f"{out_dir}/corpus"
    numbered = split.select(F.monotonically_increasing_id().alias("doc_id"), *columns, "split")
    sinks.write_splits(numbered, path)
    written = sinks.read_splits(spark, path).select("doc_id", *columns, "split")
    sizes = sinks.split_class_sizes(written)
    sizes.write.mode("overwrite").parquet(f"{out_dir}/split_sizes")
    return PreparedCorpus(path, written, spark.read.parquet(f"{out_dir}/split_sizes"))


def split_corpus(
    corpus: DataFrame, id_col: str = "article_id", seed: int = SEED, val_size: float = 0.15, test_size: float = 0.15,
    max_rows: int | None = None, stratify: bool = True,
) -> DataFrame:
    """Draw at most ``max_rows`` rows of a labelled corpus (None: all) and split them, by default within each class."""
    drawn = sampling.sample_n(corpus, max_rows, id_col, seed)
    if stratify:
        return sampling.stratified_split(drawn, "label", id_col, val_size, test_size, seed)
    return sampling.random_split(drawn, id_col, val_size, test_size, seed)


def prepare_news_corpus_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> PreparedCorpus:
    """Stack both article tables, split them (``options`` as in ``split_corpus``), number every row, and persist it."""
    out_dir = out_dir or run_dir(spark, "news_corpus")
    split = split_corpus(news_corpus(spark, tables_dir), **options)
    return write_prepared(spark, split, out_dir, ["article_id", "text", "label"])


def prepare_corpus_from_csv(
    spark: SparkSession, fake_csv: str, real_csv: str, fake_schema: T.StructType, real_schema: T.StructType,
    out_dir: str | None = None, **options,
) -> PreparedCorpus:
    """The split, written corpus of two per-class CSV files; ``options`` as in ``split_corpus``.

    The files are parsed once, since quoted fields that span lines keep them from being read in parts.
    """
    out_dir = out_dir or run_dir(spark, "csv_corpus")
    files = [(csv_scan(spark, fake_csv, fake_schema), FAKE), (csv_scan(spark, real_csv, real_schema), REAL)]
    corp.union_labeled(files).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    split = split_corpus(spark.read.parquet(f"{out_dir}/parsed"), **options)
    return write_prepared(spark, split, out_dir, ["article_id", "text", "label"])


def prepare_news_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stratified 70/15/15 news corpus, read back from its written table."""
    return prepare_news_corpus_tables(spark, tables_dir).corpus


@dataclass
class PreparedPosts(PreparedCorpus):
    quarantine: DataFrame


def prepare_labeled_posts_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = SEED,
    text_col: str = "body", label_col: str = "verdict",
) -> PreparedPosts:
    """Normalise the posts' labels, set invalid ones aside, drop missing rows, number, split, persist."""
    out_dir = out_dir or run_dir(spark, "labeled_posts")
    posts = read_table(spark, tables_dir, "labeled_posts")
    rows = corp.labelled_export(posts, text_col, label_col, id_col="post_id")
    quarantine_path = f"{out_dir}/quarantine"
    rows.where(~F.col("valid")).select("post_id", "raw_label").write.mode("overwrite").parquet(quarantine_path)
    kept = corp.drop_missing(rows.where(F.col("valid")), ["text", "label"]).select("post_id", "text", "label")
    prepared = write_prepared(spark, split_corpus(kept, "post_id", seed), out_dir, ["post_id", "text", "label"])
    return PreparedPosts(prepared.path, prepared.corpus, prepared.sizes, spark.read.parquet(quarantine_path))


def prepare_labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled posts as a split corpus; rows with invalid verdicts are quarantined."""
    return prepare_labeled_posts_tables(spark, tables_dir).corpus


def train_share(spark: SparkSession, tables_dir: str) -> float:
    """The share of REAL in the news corpus's train split, which the split's exact sizes fix."""
    counts = {int(r["label"]): int(r["count"]) for r in news_corpus(spark, tables_dir).groupBy("label").count().collect()}
    train = {c: quota[0] for c, quota in sampling.class_quotas(counts).items()}
    return train.get(REAL, 0) / max(1, sum(train.values()))


def export_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split of the written news corpus table, every split present."""
    prepared = prepare_news_corpus_tables(spark, tables_dir)
    return sinks.split_sizes_table(spark, prepared.corpus)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked corpus with an exact stratified train/val/test assignment."""
    return split_corpus(news_corpus(spark, tables_dir))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked corpus with an exact train/val/test assignment and no strata."""
    return split_corpus(news_corpus(spark, tables_dir), stratify=False)


def sample_n(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """A seeded sample of exactly min(n, rows) corpus rows without replacement."""
    return sampling.sample_n(news_corpus(spark, tables_dir), n, "article_id", SEED)


def text_copies(rows: DataFrame) -> DataFrame:
    """One row per cleaned text of ``rows (article_id, text, label)``, by a digest of it.

    ``first`` holds the smallest article id and its text, ``label`` and
    ``other`` the smallest and largest label, ``rows`` the number of copies.
    Each task first reduces its own copies.
    """
    return rows.groupBy(text_digest()).agg(
        F.min(F.struct("article_id", "text")).alias("first"), F.min("label").alias("label"), F.max("label").alias("other"),
        F.count(F.lit(1)).alias("rows"),
    )


def text_digest() -> F.Column:
    return F.sha2(clean_text("text"), 256).alias("digest")


def deduplicate(spark: SparkSession, rows: DataFrame, out_dir: str) -> PreparedCorpus:
    """Write each cleaned text of ``rows`` once, split so that no copy is in two splits.

    Texts that carry both labels are written as ``contradictory`` instead.
    """
    text_copies(rows).select("first.*", "label", "other", "rows").write.parquet(f"{out_dir}/texts")
    texts = spark.read.parquet(f"{out_dir}/texts")
    texts.where("label <> other").select("article_id", "text", "rows").write.parquet(f"{out_dir}/contradictory")
    columns = ["article_id", "text", "label", "rows"]
    return write_prepared(spark, split_corpus(texts.where("label = other").select(columns)), out_dir, columns)


def deduplicated_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles and reprints with each cleaned text once, split so that no copy is in two splits."""
    out_dir = run_dir(spark, "deduplicated_corpus")
    return deduplicate(spark, news_with_reprints(spark, tables_dir), out_dir).corpus.drop("doc_id")


def extend_deduplicated(spark: SparkSession, corpus_dir: str, rows: DataFrame, out_dir: str) -> DataFrame:
    """Add ``rows`` to the corpus that ``deduplicate`` or this function wrote to ``corpus_dir``.

    Texts that are there keep their id, text and split, and count their new
    copies. New texts (``is_new``) are split among themselves. A text whose
    copies carry both labels, then or now, moves to ``contradictory``. The
    result in ``out_dir`` can be extended in turn.
    """
    added = cut_lineage(text_copies(rows))
    known = sinks.read_splits(spark, f"{corpus_dir}/corpus").select(text_digest(), "article_id", "text", "label", "rows", "split")
    doubtful = spark.read.parquet(f"{corpus_dir}/contradictory").select(text_digest(), "article_id", "text", "rows")
    more = added.select("digest", F.col("label").alias("low"), F.col("other").alias("high"), F.col("rows").alias("more"))
    grown = F.col("rows") + F.coalesce("more", F.lit(0))

    # Only digests, labels and counts of the new crawl meet the texts already there.
    agrees = (F.coalesce("low", "label") == F.col("label")) & (F.coalesce("high", "label") == F.col("label"))
    updated = cut_lineage(
        known.join(more, "digest", "left").select("digest", "article_id", "text", "label", grown.alias("rows"), "split", agrees.alias("agrees"))
    )
    seen = updated.select("digest").unionByName(doubtful.select("digest"))
    unseen = cut_lineage(added.join(seen, "digest", "left_anti").select("first.*", "label", "other", "rows"))

    contradictory = doubtful.join(more, "digest", "left").select("article_id", "text", grown.alias("rows"))
    for part in (updated.where("NOT agrees"), unseen.where("label <> other")):
        contradictory = contradictory.unionByName(part.select("article_id", "text", "rows"))
    contradictory.write.parquet(f"{out_dir}/contradictory")

    columns = ["article_id", "text", "label", "rows"]
    kept = updated.where("agrees").select(*columns, F.lit(False).alias("is_new"), "split")
    fresh = split_corpus(unseen.where("label = other").select(columns)).withColumn("is_new", F.lit(True))
    return write_prepared(spark, kept.unionByName(fresh), out_dir, [*columns, "is_new"]).corpus.drop("doc_id")


def extend_corpus(spark: SparkSession, tables_dir: str, crawled_before: str = "2019-06-01 00:00:00+00:00") -> DataFrame:
    """Build a corpus from the articles crawled before a time, then add the later ones without moving any text."""
    out_dir = run_dir(spark, "extend_corpus")
    rows = news_with_reprints(spark, tables_dir, keep=("scraped_at",))
    is_first = F.coalesce(F.col("scraped_at") < F.lit(crawled_before).cast("timestamp"), F.lit(False))
    deduplicate(spark, rows.where(is_first).drop("scraped_at"), f"{out_dir}/first")
    return extend_deduplicated(spark, f"{out_dir}/first", rows.where(~is_first).drop("scraped_at"), f"{out_dir}/extended")


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that occur in two or more corpus rows, with their ids and labels."""
    return corp.repeated_texts(news_corpus(spark, tables_dir))


def _subject_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = news_corpus(spark, tables_dir, keep=("subject",))
    return corpus.withColumn("subject", null_markers_to_null("subject"))


def subject_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per subject (as stored) and label, with the share of the subject's rows."""
    return corp.crosstab_share(_subject_corpus(spark, tables_dir), "subject", "label")
