"""Jobs around a model's life: saved and reloaded, trained on the past, retrained with feedback, used to find wrong labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.functions.scores import margin_confidence
from veracity.operators import metrics as mx
from veracity.operators.linear import with_predictions
from veracity.plans.corpus_jobs import prepare_news_corpus_tables
from veracity.plans.embedding_jobs import fit_embedding_classifier, save_embedding_model
from veracity.plans.news import news_corpus, news_with_reprints
from veracity.plans.scoring import (
    GLOVE_MODEL,
    TFIDF_MODEL,
    distinct_requests,
    embedding_margins,
    latest_labels,
    published_model,
    tfidf_margins,
    word_vectors,
)
from veracity.plans.tfidf_jobs import EXACT_FIT, fit_tfidf_classifier
from veracity.session import cut_lineage, run_dir
from veracity.sources import model_tables as mt
from veracity.sources import sinks
from veracity.sources.tables import path_exists
from veracity.sources.word_vectors import WordVectors

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
MONTH_NAME = (
    "(Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)


def _report(counts: DataFrame, by: str) -> DataFrame:
    report = mx.classification_report(counts, [by], with_accuracy=True)
    return report.select(by, "class", "class_name", "precision", "recall", "f1", "support", "accuracy")


def evaluate_saved(spark: SparkSession, models_dir: str, docs: DataFrame, vectors: WordVectors, out_dir: str) -> DataFrame:
    """Load the models saved in ``models_dir`` and report their quality on ``docs (doc_id, text, label)``.

    A model without a folder is skipped. Writes each row's prediction with
    class name and confidence, and one summary document keyed by model.
    """
    for name in (TFIDF_MODEL, GLOVE_MODEL):
        path = f"{models_dir}/{name}"
        if not path_exists(spark, path):
            continue
        if name == TFIDF_MODEL:
            scored = tfidf_margins(docs, mt.load_model(spark, path))
        else:
            scored = embedding_margins(docs, mt.load_model(spark, path, vectors.name, vectors.dim), vectors)
        columns = ["doc_id", "label", "margin", "prediction", "label_name", "score"]
        with_predictions(scored).select(*columns).write.parquet(f"{out_dir}/predictions/model={name}")
    if not path_exists(spark, f"{out_dir}/predictions"):
        raise ValueError(f"{models_dir}: no saved model")
    counts = cut_lineage(mx.confusion_counts(spark.read.parquet(f"{out_dir}/predictions"), ["model"]))
    sinks.write_metrics_summary(mx.metrics_document(counts, ["model"]), f"{out_dir}/summary", "model")
    return _report(counts, "model")


def evaluate_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both linear models on one split, save them, and report the loaded models on the test split."""
    out_dir = run_dir(spark, "evaluate_saved_models")
    corpus = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus").corpus
    train, test = corpus.where("split = 'train'"), corpus.where("split = 'test'")
    vectors = word_vectors(spark, tables_dir)
    fit_tfidf_classifier(train).save(f"{out_dir}/models/{TFIDF_MODEL}")
    save_embedding_model(spark, fit_embedding_classifier(train, vectors), vectors, f"{out_dir}/models/{GLOVE_MODEL}")
    return evaluate_saved(spark, f"{out_dir}/models", test, vectors, out_dir)


def published_on(date: Column) -> Column:
    """The day in a scraped date such as ``March 4, 2016``, ``04-Mar-16`` or ``2016-03-04``; null for anything else."""
    text = F.trim(date)

    def read(pattern: str, year: int, month: int, day: int, century: str = "") -> Column:
        part = lambda i: F.regexp_extract(text, pattern, i)
        name = F.substring(part(month), 1, 3)
        number = F.when(name.rlike("[0-9]"), name).otherwise(F.floor((F.position(name, F.lit(MONTHS)) + 2) / 3).cast("string"))
        iso = F.concat(F.lit(century), part(year), F.lit("-"), F.lpad(number, 2, "0"), F.lit("-"), F.lpad(part(day), 2, "0"))
        return F.when(text.rlike(pattern), iso.try_cast("date"))

    return F.coalesce(
        read(f"^{MONTH_NAME} ([0-9]{{1,2}}), ([0-9]{{4}})\\z", 3, 1, 2),
        read(f"^([0-9]{{1,2}})-{MONTH_NAME}-([0-9]{{2}})\\z", 3, 2, 1, "20"),
        read("^([0-9]{4})-([0-9]{2})-([0-9]{2})\\z", 1, 2, 3),
    )


def by_share(df: DataFrame, key: str, percents: Sequence[int], names: Sequence[str], part_col: str = "split") -> DataFrame:
    """Part the rows along ``key``: a value is in ``names[i]`` if at most ``percents[i]`` % of all rows have it or a smaller one.

    What lies above all shares gets the last name. The table of distinct
    values must be small, such as one row per day.
    """
    through = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    values = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    running = values.select(key, F.sum("_n").over(through).alias("_through"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    part = F.lit(names[-1])
    for percent, name in reversed(list(zip(percents, names))):
        part = F.when(F.col("_through") * 100 <= F.col("_all") * percent, name).otherwise(part)
    return df.join(running.select(key, part.alias(part_col)), key)


def train_on_past_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the TF-IDF classifier on the oldest 70 % of articles; report its quality on the newer ones.

    Writes the model, and the rows without a readable date as ``undated``.
    """
    out_dir = run_dir(spark, "train_on_past_articles")
    rows = news_corpus(spark, tables_dir, keep=("date",)).withColumn("day", published_on(F.col("date")))
    rows.where("day IS NULL").write.parquet(f"{out_dir}/undated")
    by_share(rows.where("day IS NOT NULL").drop("date"), "day", (70, 85), ("train", "val", "test")).write.partitionBy("split").parquet(f"{out_dir}/corpus")
    corpus = spark.read.parquet(f"{out_dir}/corpus")
    classifier = fit_tfidf_classifier(corpus.where("split = 'train'"), **EXACT_FIT)
    classifier.save(f"{out_dir}/model")
    held = corpus.where("split <> 'train'")
    report = _report(mx.confusion_counts(classifier.score(held), ["split"]), "split")
    return report.join(held.groupBy("split").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date")), "split")


def retrain_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the TF-IDF model with reviewed requests; compare it with the published one on the newest of them."""
    out_dir = run_dir(spark, "retrain_with_feedback")
    labels = latest_labels(spark, tables_dir).where("label IN (0, 1)")
    day = F.floor(F.unix_seconds("sent_at") / 86400)
    reviewed = distinct_requests(spark, tables_dir).join(labels, "request_id").select("request_id", "text", "label", day.alias("day"))
    by_share(reviewed, "day", (70,), ("train", "test")).write.parquet(f"{out_dir}/reviewed")
    parts = spark.read.parquet(f"{out_dir}/reviewed")
    added, test = parts.where("split = 'train'").select("text", "label"), parts.where("split = 'test'").select("request_id", "text", "label")
    retrained = fit_tfidf_classifier(news_corpus(spark, tables_dir).select("text", "label").unionByName(added), **EXACT_FIT)
    retrained.save(f"{out_dir}/model")
    old = with_predictions(tfidf_margins(test, published_model(spark, tables_dir, TFIDF_MODEL)))
    scored = old.select(F.lit("published").alias("model"), "label", "prediction").unionByName(
        retrained.score(test).select(F.lit("retrained").alias("model"), "label", "prediction")
    )
    return _report(mx.confusion_counts(scored, ["model"]), "model").drop("class_name")


def label_noise_candidates(spark: SparkSession, tables_dir: str, min_score: float = 0.8) -> DataFrame:
    """Training articles whose label the model fitted on them contradicts with a confidence of ``min_score`` or more."""
    corpus = news_with_reprints(spark, tables_dir)
    scored = fit_tfidf_classifier(corpus, **EXACT_FIT).score(corpus).withColumn("score", margin_confidence("margin"))
    doubtful = (F.col("prediction") != F.col("label")) & (F.col("score") >= min_score)
    found = scored.groupBy("article_id").agg(
        F.max(F.when(doubtful, F.struct("score", "label", "prediction"))).alias("found"), F.count(F.lit(1)).alias("rows")
    )
    return found.where("found IS NOT NULL").select("article_id", "found.label", "found.prediction", "found.score", "rows")
