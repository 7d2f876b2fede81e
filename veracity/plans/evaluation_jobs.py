"""Evaluation jobs: encoder logits, model comparison, held-out splits and error analysis.

Predictions are gathered into one long table ``(group, label, prediction,
weight)`` and folded once into confusion counts; every metric is derived
from those counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.functions.labels import decode_label, null_markers_to_null
from veracity.functions.scores import logits_argmax as argmax_col
from veracity.functions.scores import margin_confidence, margin_prediction, softmax_top_probability
from veracity.operators import metrics as mx
from veracity.plans.corpus_jobs import prepare_labeled_posts_tables, prepare_news_corpus_tables
from veracity.plans.news import DOC_KEYS, article_labels, article_rows, news_corpus
from veracity.plans.scoring import (
    GLOVE_MODEL,
    TFIDF_MODEL,
    by_model,
    published_margins,
    published_model,
    tfidf_margins,
)
from veracity.session import cut_lineage, run_dir
from veracity.sources import model_tables as mt
from veracity.sources import sinks
from veracity.sources.tables import read_table, table_exists

KEYS = list(DOC_KEYS)


def logit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null logits once per (article_id, run_id)."""
    logits = read_table(spark, tables_dir, "encoder_logits").select("article_id", "run_id", "logits")
    return logits.where(F.col("logits").isNotNull()).dropDuplicates(["article_id", "run_id"])


def logits_argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class per article and run: the index of the largest logit, first on ties."""
    return logit_rows(spark, tables_dir).select("article_id", "run_id", argmax_col("logits").alias("prediction"))


def softmax_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class, its name and its softmax probability per article and run."""
    rows = logit_rows(spark, tables_dir).withColumn("prediction", argmax_col("logits"))
    return rows.select(
        "article_id", "run_id", "prediction", decode_label("prediction").alias("label_name"),
        softmax_top_probability("logits").alias("score"),
    )


def logit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, article_id, label, prediction) for every run's logged article."""
    preds = logits_argmax(spark, tables_dir)
    return preds.join(article_labels(spark, tables_dir), "article_id")


def _run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.confusion_counts(logit_predictions(spark, tables_dir), ["run_id"])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct encoder predictions per run, with the number of predictions."""
    return mx.accuracy(_run_counts(spark, tables_dir), ["run_id"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoder predictions per run, true class and predicted class; zero cells included."""
    return mx.confusion_matrix(_run_counts(spark, tables_dir), ["run_id"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and class: precision, recall, F1 and support."""
    return mx.classification_report(_run_counts(spark, tables_dir), ["run_id"])


def report_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: accuracy and macro and weighted averages of precision, recall and F1."""
    return mx.report_averages(_run_counts(spark, tables_dir), ["run_id"])


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: accuracy and precision, recall and F1 of class REAL."""
    return mx.binary_metrics(_run_counts(spark, tables_dir), ["run_id"])


def metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested metrics JSON document per run, written to a folder and read back."""
    path = f"{run_dir(spark, 'metrics_json')}/metrics"
    sinks.write_metrics_documents(mx.metrics_document(_run_counts(spark, tables_dir), ["run_id"]), path, "run_id")
    return sinks.read_metrics_documents(spark, path, "run_id")


def _scored_articles(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every corpus row without its text, with its margin and prediction under the published TF-IDF model."""
    corpus = news_corpus(spark, tables_dir, keep=keep)
    scored = tfidf_margins(corpus, published_model(spark, tables_dir, TFIDF_MODEL)).drop("text")
    return scored.withColumn("prediction", margin_prediction("margin"))


def accuracy_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy of the TF-IDF model per subject (as stored) and class."""
    scored = _scored_articles(spark, tables_dir, keep=("subject",))
    grouped = scored.groupBy(null_markers_to_null("subject").alias("subject"), "label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    return grouped.withColumn("accuracy", F.col("correct") / F.col("rows"))


def misclassified_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles the TF-IDF model gets wrong, with margin and confidence; copies of an article count once."""
    wrong = _scored_articles(spark, tables_dir).where("prediction <> label").dropDuplicates(KEYS)
    return wrong.select("article_id", "label", "prediction", "margin", margin_confidence("margin").alias("score"))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per (TF-IDF prediction, word-vector prediction) pair and their share."""
    scored = published_margins(spark, tables_dir, news_corpus(spark, tables_dir))[0]
    predicted = {"tfidf_prediction": TFIDF_MODEL, "glove_prediction": GLOVE_MODEL}
    articles = scored.select(*KEYS, *[margin_prediction(model).alias(name) for name, model in predicted.items()]).dropDuplicates(KEYS)
    pairs = articles.groupBy(*predicted).agg(F.count(F.lit(1)).alias("articles"))
    grid = spark.range(4).select((F.col("id") / 2).cast("int").alias("tfidf_prediction"), (F.col("id") % 2).cast("int").alias("glove_prediction"))
    filled = grid.join(pairs, ["tfidf_prediction", "glove_prediction"], "left").withColumn(
        "articles", F.coalesce(F.col("articles"), F.lit(0)).cast("long")
    )
    # Four rows, so one window over all of them is small.
    total = F.sum("articles").over(Window.partitionBy()).cast("double")
    return filled.withColumn("share", F.coalesce(F.try_divide(F.col("articles").cast("double"), total), F.lit(0.0)))


def _published_predictions(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame | None:
    """``(model, label, prediction)`` of each published model that exists; None without any."""
    scored, names = published_margins(spark, tables_dir, docs)
    return by_model(scored, names, ["label"]).select("model", "label", margin_prediction("margin").alias("prediction")) if names else None


def compare_models_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the whole corpus with every available model; per model and class: report and accuracy.

    Models without tables are skipped. Writes one summary JSON keyed by model.
    """
    out_dir = out_dir or run_dir(spark, "compare_models")
    found = _published_predictions(spark, tables_dir, news_corpus(spark, tables_dir))
    counts = [] if found is None else [mx.confusion_counts(found, ["model"])]
    if table_exists(spark, tables_dir, "encoder_logits"):
        rows = article_rows(spark, tables_dir).groupBy("article_id", "label").agg(F.count(F.lit(1)).alias("copies"))
        logged = logits_argmax(spark, tables_dir).withColumnRenamed("run_id", "model").join(rows, "article_id")
        counts.append(mx.confusion_counts(logged, ["model"], weight_col="copies"))
    if not counts:
        raise ValueError("no model tables found")
    gathered = cut_lineage(reduce(DataFrame.unionByName, counts))
    sinks.write_metrics_summary(mx.metrics_document(gathered, ["model"]), f"{out_dir}/summary", "model")
    report = mx.classification_report(gathered, ["model"], with_accuracy=True)
    return report.select("model", "class", "precision", "recall", "f1", "support", "accuracy")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and class: precision, recall, F1, support and the model's accuracy on the corpus."""
    return compare_models_run(spark, tables_dir)


def evaluate_labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published models evaluated on every prepared labelled post, per model and class."""
    prepared = prepare_labeled_posts_tables(spark, tables_dir)
    counts = mx.confusion_counts(_published_predictions(spark, tables_dir, prepared.corpus.select("text", "label")), ["model"])
    report = mx.classification_report(counts, ["model"], with_accuracy=True)
    return report.select("model", "class", "precision", "recall", "f1", "support", "accuracy")


def evaluate_splits_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published TF-IDF model on the val and test splits; writes the split assignment it used."""
    out_dir = out_dir or run_dir(spark, "evaluate_splits")
    prepared = prepare_news_corpus_tables(spark, tables_dir, out_dir)
    held = prepared.corpus.where(F.col("split").isin("val", "test"))
    model = published_model(spark, tables_dir, TFIDF_MODEL)
    scored = tfidf_margins(held, model).withColumn("prediction", margin_prediction("margin"))
    counts = mx.confusion_counts(scored, ["split"])
    return mx.split_report(counts, ["split"]).select(
        "split", "class", "class_name", "precision", "recall", "f1", "support", "accuracy", "macro_f1", "weighted_f1"
    )


def evaluate_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split (val, test) and class: report, accuracy, macro and weighted F1 of the TF-IDF model."""
    return evaluate_splits_run(spark, tables_dir)


def model_tables_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each published model as model tables with metadata, then load them back unchanged."""
    out_dir = run_dir(spark, "model_tables")
    published = read_table(spark, tables_dir, "published_model")
    names = [r[0] for r in published.select("model").distinct().orderBy("model").collect()]
    loaded = None
    for name in names:
        vector_set = "word_vectors" if name == GLOVE_MODEL else None
        tables = mt.from_published(published, name, vector_set, 100 if vector_set else None)
        mt.save_model(spark, tables, f"{out_dir}/{name}")
        back = mt.load_model(spark, f"{out_dir}/{name}", expect_vector_set=vector_set, expect_dim=100 if vector_set else None)
        out = mt.to_published(back)
        loaded = out if loaded is None else loaded.unionByName(out)
    return loaded
