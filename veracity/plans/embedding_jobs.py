"""Word-vector jobs: vector scan, mean embeddings, coverage and the embedding classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators import embeddings as emb
from veracity.operators.linear import fit_logistic_regression
from veracity.operators.neighbours import NEIGHBOURS, nearest_neighbours
from veracity.plans.corpus_jobs import prepare_news_corpus_tables
from veracity.plans.news import DOC_KEYS, distinct_articles, news_corpus
from veracity.plans.scoring import GLOVE_MODEL, VECTOR_DIM, word_vectors
from veracity.plans.tfidf_jobs import DEFAULT_C, held_out_counts, split_quality
from veracity.session import run_dir
from veracity.sources import model_tables as mt
from veracity.sources.word_vectors import WordVectors, word_vector_text_scan

KEYS = list(DOC_KEYS)


def word_vector_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable word vectors (dimension 100) as doubles.

    Writes the rows set aside and a report of the dimension and the counts to
    ``rejected`` and ``report`` in the job's folder.
    """
    return word_vector_scan_run(spark, tables_dir, run_dir(spark, "word_vector_scan"))


def _with_report(found: WordVectors, out_dir: str) -> DataFrame:
    found.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    found.report().write.mode("overwrite").json(f"{out_dir}/report")
    return found.vectors


def word_vector_scan_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return _with_report(word_vectors(spark, tables_dir), out_dir)


def import_word_vectors(spark: SparkSession, text_path: str, out_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Import vectors from a text file ``word v1 v2 ...`` into a Parquet table, ``vectors``, in ``out_dir``.

    ``rejected`` and ``report`` beside it hold the invalid lines and the
    dimension with the counts.
    """
    _with_report(word_vector_text_scan(spark, text_path, dim), out_dir).write.mode("overwrite").parquet(f"{out_dir}/vectors")
    return spark.read.parquet(f"{out_dir}/vectors")


def word_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, dimension and counts of valid and set-aside vector rows."""
    return word_vectors(spark, tables_dir).report()


def mean_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article, the mean vector of its known words (zeros when none is known)."""
    vectors = word_vectors(spark, tables_dir)
    corpus = news_corpus(spark, tables_dir)
    if vectors.vectors.count() * vectors.dim <= emb.VALUES_IN_MEMORY:
        # Copies of an article meet as means, which are smaller than texts.
        docs = emb.with_word_tokens(corpus).select(*KEYS, "tokens")
        means = emb.mean_embedding_in_place(docs, vectors.vectors, vectors.dim).select(*KEYS, "embedding")
        return means.dropDuplicates(KEYS).select("article_id", "embedding")
    docs = emb.with_word_tokens(distinct_articles(corpus)).select(*KEYS, "tokens")
    return emb.document_embeddings(docs, vectors.vectors, KEYS, vectors.dim).select("article_id", "embedding")


def oov_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: tokens, tokens without a vector, their share and rows with no known token."""
    docs = emb.with_word_tokens(news_corpus(spark, tables_dir)).select("label", "tokens")
    out = emb.coverage_by_group(docs, word_vectors(spark, tables_dir).vectors, "label")
    return out.select("label", "tokens", "unknown_tokens", "oov_rate", "empty_docs")


def nearest_words(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` words closest to each word by the cosine of their vectors."""
    return nearest_neighbours(word_vectors(spark, tables_dir).vectors, k)


def _features(docs: DataFrame, vectors: WordVectors) -> DataFrame:
    means = emb.document_embeddings(emb.with_word_tokens(docs).drop("text"), vectors.vectors, ["doc_id"], vectors.dim)
    return means.withColumn("features", array_to_vector("embedding"))


def fit_embedding_classifier(docs: DataFrame, vectors: WordVectors, C: float = DEFAULT_C) -> LogisticRegressionModel:
    """Fit logistic regression on the mean word vectors of ``docs (doc_id, text, label)``."""
    # The fit reads its rows several times.
    folder = run_dir(docs.sparkSession, "train_embeddings")
    _features(docs, vectors).select("features", "label").write.parquet(folder)
    return fit_logistic_regression(docs.sparkSession.read.parquet(folder), C=C, n_examples=float(docs.count()))


def save_embedding_model(spark: SparkSession, model: LogisticRegressionModel, vectors: WordVectors, path: str) -> None:
    """Write the coefficients and intercept, with the name and dimension of the vector set."""
    coef = [(i, float(c)) for i, c in enumerate(model.coefficients.toArray().tolist())] + [(-1, float(model.intercept))]
    weights = spark.createDataFrame(coef, "feature_index int, coef double")
    mt.save_model(spark, mt.LinearModelTables(GLOVE_MODEL, mt.MEAN_EMBEDDING, vectors.dim, weights, None, vectors.name, vectors.dim), path)


def embedding_classifier_run(spark: SparkSession, tables_dir: str, C: float = DEFAULT_C, out_dir: str | None = None) -> DataFrame:
    """Fit logistic regression on mean word vectors of the train split; report val and test quality.

    Writes the model tables and one metrics document per split.
    """
    out_dir = out_dir or run_dir(spark, "embedding_classifier")
    vectors = word_vectors(spark, tables_dir)
    corpus = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus").corpus
    model = fit_embedding_classifier(corpus.where("split = 'train'"), vectors, C)
    save_embedding_model(spark, model, vectors, f"{out_dir}/model")
    scored = model.transform(_features(corpus.where("split <> 'train'"), vectors))
    counts = held_out_counts(scored.select("split", "label", F.col("prediction").cast("int").alias("prediction")))
    return split_quality(counts, f"{out_dir}/metrics")


def embedding_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out per-class quality of logistic regression on mean word vectors (C = 4)."""
    return embedding_classifier_run(spark, tables_dir)


__all__ = ["VECTOR_DIM", "embedding_classifier", "mean_embedding", "oov_rate", "word_vector_scan", "word_vector_report"]
