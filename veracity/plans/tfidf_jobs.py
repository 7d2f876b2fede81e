"""TF-IDF jobs: corpus statistics, vectors, model fits, held-out evaluation and model terms."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.functions.text import clean_text, ngrams, tfidf_tokens
from veracity.operators import metrics as mx
from veracity.operators import tfidf
from veracity.operators.linear import count_vectorizer, fit_logistic_regression
from veracity.plans.corpus_jobs import prepare_news_corpus_tables
from veracity.plans.news import DOC_KEYS, distinct_articles, news_corpus
from veracity.plans.scoring import TFIDF_MODEL, published_model
from veracity.session import cut_lineage, run_dir
from veracity.sources import model_tables as mt
from veracity.sources import sinks

DEFAULT_C = 4.0
KEYS = list(DOC_KEYS)


def corpus_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1-2-gram ``terms`` of cleaned text of every corpus row, with its label."""
    return tfidf.with_terms(news_corpus(spark, tables_dir)).select("label", "terms")


def article_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.term_counts(tfidf.with_terms(distinct_articles(news_corpus(spark, tables_dir))), KEYS)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each article (copies of an article counted once)."""
    return article_term_counts(spark, tables_dir).select("article_id", "term", F.col("tf").cast("long").alias("tf"))


def document_frequency(spark: SparkSession, tables_dir: str, min_df: int = tfidf.DEFAULT_MIN_DF) -> DataFrame:
    """Documents and occurrences per term over all corpus rows, terms in at least ``min_df`` documents."""
    words = news_corpus(spark, tables_dir).select(tfidf_tokens(clean_text("text")).alias("words"))
    return tfidf.ngram_frequency(words, min_df=min_df)


def vocabulary_top_k(spark: SparkSession, tables_dir: str, max_features: int = tfidf.DEFAULT_MAX_FEATURES) -> DataFrame:
    """The capped TF-IDF vocabulary of the whole corpus, numbered by term."""
    return tfidf.vocabulary_top_k(document_frequency(spark, tables_dir), max_features).select("term", "term_id", "df", "cf")


@dataclass
class FittedVocabulary:
    """A vocabulary with idf, fitted on a set of documents of known size."""

    table: DataFrame
    n_docs: int
    terms: list[str]
    idf: list[float]
    _stages: dict = field(default_factory=dict, repr=False)

    def featurizer(self, terms_col: str = "terms", out_col: str = "features"):
        """JVM transformers turning a terms array into an L2-normalised sparse TF-IDF vector."""
        key = (terms_col, out_col)
        if key not in self._stages:
            counts = count_vectorizer(self.table.sparkSession, self.terms, terms_col, "_tf")
            scaled = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_tfidf")
            normed = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out_col)
            self._stages[key] = (counts, scaled, normed)
        return self._stages[key]

    def transform(self, df: DataFrame, terms_col: str = "terms", out_col: str = "features") -> DataFrame:
        counts, scaled, normed = self.featurizer(terms_col, out_col)
        return normed.transform(scaled.transform(counts.transform(df))).drop("_tf", "_tfidf")


def fit_vocabulary(docs: DataFrame, min_df: int = tfidf.DEFAULT_MIN_DF, max_features: int | None = tfidf.DEFAULT_MAX_FEATURES) -> FittedVocabulary:
    """Vocabulary, df and idf of ``docs``: one row per document with ``terms``, or with the ``words`` to make 1-2-grams of.

    The term list goes to the driver, so it must be capped: it holds at
    most ``max_features`` terms.
    """
    if max_features is None:
        raise ValueError("the in-memory featurizer needs max_features")
    n_docs = docs.count()
    stats = tfidf.ngram_frequency(docs, min_df=min_df) if "words" in docs.columns else tfidf.document_frequency(docs, min_df=min_df, n_docs=n_docs)
    vocab = tfidf.idf_weights(tfidf.vocabulary_top_k(stats, max_features), n_docs).select("term", "term_id", "df", "idf")
    rows = vocab.orderBy("term_id").collect()
    if not rows:
        raise ValueError("empty vocabulary: no term reaches min_df")
    return FittedVocabulary(vocab, n_docs, [r["term"] for r in rows], [float(r["idf"]) for r in rows])


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed idf of each vocabulary term, N being every corpus row."""
    n_docs = news_corpus(spark, tables_dir).count()
    return tfidf.idf_weights(vocabulary_top_k(spark, tables_dir), n_docs).select("term", "term_id", "df", "idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights per article and vocabulary term.

    Each row's vector is made where the row lies. Copies of an article then
    meet as vectors, and terms become rows only at the end.
    """
    table = idf_weights(spark, tables_dir)
    rows = table.orderBy("term_id").collect()
    vocabulary = FittedVocabulary(table, 0, [r["term"] for r in rows] or [""], [r["idf"] for r in rows] or [0.0])
    vectors = vocabulary.transform(tfidf.with_terms(news_corpus(spark, tables_dir))).select(*KEYS, F.unwrap_udt("features").alias("sparse"))
    weights = F.arrays_zip(F.col("sparse.indices").alias("term_id"), F.col("sparse.values").alias("weight"))
    return vectors.dropDuplicates(KEYS).select("article_id", F.inline(weights))


def _coefficient_rows(spark: SparkSession, model) -> DataFrame:
    coef = model.coefficients.toArray().tolist()
    rows = [(i, float(c)) for i, c in enumerate(coef)] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "term_id int, coef double")


@dataclass
class TfidfClassifier:
    """A vocabulary with idf and the logistic regression fitted on its vectors."""

    vocabulary: FittedVocabulary
    model: LogisticRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the ``margin`` and ``prediction`` of each row's text; no row moves."""
        scored = self.model.transform(self.vocabulary.transform(tfidf.with_terms(docs)))
        margin = vector_to_array("rawPrediction")[1]
        return scored.select(*docs.columns, margin.alias("margin"), F.col("prediction").cast("int").alias("prediction"))

    def coefficients(self) -> DataFrame:
        return _coefficient_rows(self.vocabulary.table.sparkSession, self.model)

    def save(self, path: str) -> None:
        coefficients = self.coefficients().withColumnRenamed("term_id", "feature_index")
        tables = mt.LinearModelTables(TFIDF_MODEL, mt.TFIDF, len(self.vocabulary.terms), coefficients, self.vocabulary.table)
        mt.save_model(coefficients.sparkSession, tables, path)


# Settings under which the fit reaches the exact minimiser as closely as doubles allow.
EXACT_FIT = {"max_iter": 2000, "tol": 1e-12}


def fit_tfidf_classifier(docs: DataFrame, C: float = DEFAULT_C, **fit_options) -> TfidfClassifier:
    """Fit TF-IDF and L2 logistic regression on every row of ``docs (text, label)``."""
    # The vocabulary and the vectors both read the terms, so texts are cleaned and split once.
    # Words take a fraction of the space of their pairs, which are made again on each read.
    folder = run_dir(docs.sparkSession, "train_words")
    docs.select(tfidf_tokens(clean_text("text")).alias("words"), "label").write.parquet(folder)
    words = docs.sparkSession.read.parquet(folder)
    vocab = fit_vocabulary(words)
    train = vocab.transform(words.select("label", ngrams("words").alias("terms"))).select("features", "label")
    return TfidfClassifier(vocab, fit_logistic_regression(train, C=C, n_examples=float(vocab.n_docs), **fit_options))


def logreg_fit(spark: SparkSession, tables_dir: str, C: float = DEFAULT_C) -> DataFrame:
    """L2 logistic regression on TF-IDF vectors of every corpus row; one row per term id plus the intercept."""
    return fit_tfidf_classifier(news_corpus(spark, tables_dir), C, **EXACT_FIT).coefficients()


def held_out_counts(scored: DataFrame) -> DataFrame:
    """Confusion counts per split, materialised: the report and the metrics documents both read them."""
    return cut_lineage(mx.confusion_counts(scored, ["split"]))


def split_quality(counts: DataFrame, metrics_path: str) -> DataFrame:
    """Write one metrics document per split and return the per-class report with accuracy."""
    sinks.write_metrics_documents(mx.metrics_document(counts, ["split"]), metrics_path, "split")
    report = mx.classification_report(counts, ["split"], with_accuracy=True)
    return report.select("split", "class", "class_name", "precision", "recall", "f1", "support", "accuracy")


def tfidf_classifier_run(spark: SparkSession, tables_dir: str, C: float = DEFAULT_C, out_dir: str | None = None) -> DataFrame:
    """Fit TF-IDF and logistic regression on the train split; report val and test quality.

    Writes the model tables (vocabulary with df and idf, coefficients with the
    intercept) and one metrics document per split under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "tfidf_classifier")
    prepared = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus")
    classifier = fit_tfidf_classifier(prepared.corpus.where("split = 'train'"), C)
    classifier.save(f"{out_dir}/model")
    return split_quality(held_out_counts(classifier.score(prepared.corpus.where("split <> 'train'"))), f"{out_dir}/metrics")


def tfidf_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out per-class quality of TF-IDF logistic regression (C = 4) on val and test."""
    return tfidf_classifier_run(spark, tables_dir)


def regularization_sweep(spark: SparkSession, tables_dir: str, Cs: tuple[float, ...] = (0.25, 1.0, 4.0, 16.0)) -> DataFrame:
    """Val accuracy and macro F1 of the TF-IDF classifier for each C, one split and one vocabulary."""
    out_dir = run_dir(spark, "regularization_sweep")
    prepared = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus")
    terms = tfidf.with_terms(prepared.corpus).select("split", "label", "terms")
    vocab = fit_vocabulary(terms.where("split = 'train'"))
    # Every fit reads the vectors again, so they are written once.
    vocab.transform(terms.where("split <> 'test'")).drop("terms").write.parquet(f"{out_dir}/features")
    vectors = spark.read.parquet(f"{out_dir}/features")
    results = []
    for C in Cs:
        model = fit_logistic_regression(vectors.where("split = 'train'"), C=C, n_examples=float(vocab.n_docs))
        scored = model.transform(vectors.where("split = 'val'")).select("label", F.col("prediction").cast("int").alias("prediction"))
        avg = mx.report_averages(mx.confusion_counts(scored)).collect()[0]
        results.append((float(C), float(avg["accuracy"]), float(avg["macro_f1"])))
    return spark.createDataFrame(results, "C double, val_accuracy double, val_macro_f1 double")


def top_model_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k terms pulling the published TF-IDF model most towards REAL and towards FAKE."""
    model = published_model(spark, tables_dir, TFIDF_MODEL)
    terms = model.vocabulary.join(model.weights(), F.col("term_id") == F.col("feature_index")).select("term", "coef")
    real = terms.orderBy(F.desc("coef"), F.asc("term")).limit(k).withColumn("direction", F.lit("REAL"))
    fake = terms.orderBy(F.asc("coef"), F.asc("term")).limit(k).withColumn("direction", F.lit("FAKE"))
    pull = Window.partitionBy("direction").orderBy(F.desc(F.abs("coef")), F.asc("term"))
    # At most 2k rows reach the window.
    return real.unionByName(fake).select("direction", F.row_number().over(pull).cast("int").alias("rank"), "term", "coef")


def class_term_profile(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k terms found in the most documents of each class."""
    per_label = tfidf.document_frequency(corpus_terms(spark, tables_dir), ["label"], min_df=1)
    order = Window.partitionBy("label").orderBy(F.desc("df"), F.asc("term"))
    ranked = per_label.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "term", "df")
