"""Scoring documents and requests with the published (or freshly fitted) linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators import embeddings as emb
from veracity.operators import tfidf
from veracity.operators.linear import TERMS_IN_MEMORY, lookup_in_place, margins_in_place, sparse_margins, with_predictions
from veracity.session import cut_lineage, run_dir
from veracity.sources import model_tables as mt
from veracity.sources.tables import read_table, table_exists
from veracity.sources.word_vectors import WordVectors, word_vector_scan
from veracity.sources.tables import table_path

TFIDF_MODEL = "tfidf_logreg"
GLOVE_MODEL = "glove_logreg"
VECTOR_DIM = 100
VECTOR_SET = "word_vectors"


def published_model(spark: SparkSession, tables_dir: str, name: str) -> mt.LinearModelTables | None:
    """A model of the published weight table, or None when it has no rows there."""
    if not table_exists(spark, tables_dir, "published_model"):
        return None
    published = read_table(spark, tables_dir, "published_model")
    if published.where(F.col("model") == name).limit(1).count() == 0:
        return None
    if name == GLOVE_MODEL:
        return mt.from_published(published, name, VECTOR_SET, VECTOR_DIM)
    return mt.from_published(published, name)


def word_vectors(spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM) -> WordVectors:
    return word_vector_scan(spark, table_path(tables_dir, "word_vectors"), dim, VECTOR_SET)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that it stays the same."""
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))


def term_lists(model: mt.LinearModelTables) -> tuple[Sequence[str], Sequence[float], Sequence[float]]:
    """The terms of a TF-IDF model in code-point order, with their idf and coefficients."""
    # A term without idf has no weight; one without coefficient counts for the norm only.
    known = model.term_weights().where("term IS NOT NULL AND idf IS NOT NULL")
    rows = known.select("term", "idf", F.coalesce("coef", F.lit(0.0))).orderBy("term").collect()
    return tuple(zip(*rows)) if rows else ([""], [0.0], [0.0])


def tfidf_margins(docs: DataFrame, model: mt.LinearModelTables, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``margin`` of each row's cleaned text under a TF-IDF model.

    Rows are scored where they lie unless the vocabulary is too large for every executor.
    """
    if model.n_features <= TERMS_IN_MEMORY:
        terms, idf, coef = term_lists(model)
        with_terms = tfidf.with_terms(docs, text_col, "_terms")
        return margins_in_place(with_terms, "_terms", terms, coef, model.intercept(), idf).drop("_terms")
    docs = _numbered(docs)
    counts = tfidf.term_counts(tfidf.with_terms(docs.select("_row", text_col), text_col), ["_row"])
    return sparse_margins(docs, counts, model.term_weights(), ["_row"], model.intercept()).drop("_row")


def embedding_margins(docs: DataFrame, model: mt.LinearModelTables, vectors: WordVectors, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``margin`` of the mean word vector of each row's cleaned text.

    The mean of vectors times the weights is the mean of each word's product,
    so a word needs one number. Rows are scored where they lie unless there are too many words for every executor.
    """
    if model.vector_dim is not None and model.vector_dim != vectors.dim:
        raise ValueError(f"model {model.model} expects dimension {model.vector_dim}, vectors have {vectors.dim}")
    if model.vector_set is not None and model.vector_set != vectors.name:
        raise ValueError(f"model {model.model} expects vector set {model.vector_set!r}, not {vectors.name!r}")
    word_scores = emb.word_margins(vectors.vectors, model.dense_weights(), vectors.dim)
    if vectors.vectors.count() <= TERMS_IN_MEMORY:
        words, margins = zip(*word_scores.orderBy("word").collect()) if word_scores.take(1) else ([""], [0.0])
        return margins_in_place(emb.with_word_tokens(docs, text_col, "_words"), "_words", words, margins, model.intercept(), norm=1.0).drop("_words")
    docs = _numbered(docs)
    counts = emb.word_counts(emb.with_word_tokens(docs.select("_row", text_col), text_col), ["_row"])
    return emb.embedding_margins(docs, counts, word_scores, ["_row"], model.intercept()).drop("_row")


def published_margins(spark: SparkSession, tables_dir: str, docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with one margin column per published linear model that exists, and the models' names.

    All models read a text in the same pass.
    """
    names = []
    tfidf_model, glove_model = (published_model(spark, tables_dir, name) for name in (TFIDF_MODEL, GLOVE_MODEL))
    if tfidf_model is not None:
        docs, names = tfidf_margins(docs, tfidf_model).withColumnRenamed("margin", TFIDF_MODEL), [*names, TFIDF_MODEL]
    if glove_model is not None and table_exists(spark, tables_dir, "word_vectors"):
        vectors = word_vectors(spark, tables_dir)
        docs, names = embedding_margins(docs, glove_model, vectors).withColumnRenamed("margin", GLOVE_MODEL), [*names, GLOVE_MODEL]
    return docs, names


def by_model(scored: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``model`` and ``margin``: one row per row of ``scored`` and model."""
    pairs = [F.struct(F.lit(name).alias("model"), F.col(name).alias("margin")) for name in names]
    return scored.select(*keep, F.inline(F.array(*pairs)))


def first_arrival() -> F.Column:
    """Aggregate: the earliest received row of a request; rows received at once are ordered by their values."""
    return F.min(F.struct("received_at", "client_id", "model", "text", "sent_at"))


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id: the payload of its earliest received row.

    Retries and repeated rows of a request normally carry the same payload;
    where two rows of one id disagree, the first to arrive wins, as it does
    in the stream. Each task reduces its rows before the shuffle on request_id.
    """
    requests = read_table(spark, tables_dir, "predict_requests")
    first = requests.groupBy("request_id").agg(first_arrival().alias("_first"))
    return first.select("request_id", "_first.client_id", "_first.model", "_first.text", "_first.sent_at")


def latest_label() -> F.Column:
    """Aggregate: the label that reviewers gave a request last."""
    return F.max(F.struct("labelled_at", "label"))["label"]


def latest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(request_id, label)`` with each request's latest label, which may be null."""
    return read_table(spark, tables_dir, "request_labels").groupBy("request_id").agg(latest_label().alias("label"))


def normalized_model(c: str = "model") -> F.Column:
    """Requested model name trimmed and lower-cased; null means tfidf."""
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("tfidf"))


def vocabulary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the counts of the published TF-IDF vocabulary's terms it contains."""
    model = published_model(spark, tables_dir, TFIDF_MODEL)
    docs = tfidf.with_terms(distinct_requests(spark, tables_dir).select("request_id", "text"))
    vocab = model.vocabulary.select("term", "term_id")
    if model.n_features <= TERMS_IN_MEMORY:
        return lookup_in_place(docs, ["request_id"], "terms", vocab, "term", "tf").select("request_id", "term_id", "tf")
    counts = tfidf.term_counts(docs, ["request_id"])
    return tfidf.vocabulary_lookup(counts, vocab, ["request_id"]).select(
        "request_id", "term_id", F.col("tf").cast("long").alias("tf")
    )


def _tfidf_scored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = published_model(spark, tables_dir, TFIDF_MODEL)
    docs = distinct_requests(spark, tables_dir).select("request_id", "text")
    return with_predictions(tfidf_margins(docs, model))


def linear_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and class of every distinct request under the published TF-IDF model."""
    return _tfidf_scored_requests(spark, tables_dir).select("request_id", "margin", "prediction")


def predict_with_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, class name and the probability of that class for every distinct request."""
    return _tfidf_scored_requests(spark, tables_dir).select("request_id", "prediction", "label_name", "score")


def confidence_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Requests per confidence bin (width 0.5 / bins from 0.5) and predicted class, all cells present."""
    scored = _tfidf_scored_requests(spark, tables_dir)
    width = 0.5 / bins
    binned = scored.select(
        F.least(F.floor((F.col("score") - 0.5) / width), F.lit(bins - 1)).cast("int").alias("bin"), "prediction"
    )
    counts = binned.groupBy("bin", "prediction").agg(F.count(F.lit(1)).alias("requests"))
    grid = spark.range(bins * 2).select(
        (F.col("id") / 2).cast("int").alias("bin"), (F.col("id") % 2).cast("int").alias("prediction")
    )
    return grid.join(counts, ["bin", "prediction"], "left").select(
        "bin", "prediction", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


def score_request_table(
    spark: SparkSession,
    requests: DataFrame,
    tfidf_model: mt.LinearModelTables,
    glove_model: mt.LinearModelTables | None,
    vectors: WordVectors | None,
) -> tuple[DataFrame, DataFrame]:
    """Score distinct requests with the model each asks for: (scored, rejected).

    ``requests`` has one row per request id with client_id, model, text and sent_at.
    Requests for tfidf and glove are scored; any other model is rejected.
    """
    norm = requests.withColumn("model_norm", normalized_model("model"))
    cols = ["request_id", "client_id", "text", "sent_at"]
    tf_docs = norm.where(F.col("model_norm") == "tfidf").select(*cols)
    parts = [with_predictions(tfidf_margins(tf_docs, tfidf_model)).withColumn("model", F.lit("tfidf"))]
    served = ["tfidf"]
    if glove_model is not None and vectors is not None:
        gl_docs = norm.where(F.col("model_norm") == "glove").select(*cols)
        parts.append(with_predictions(embedding_margins(gl_docs, glove_model, vectors)).withColumn("model", F.lit("glove")))
        served.append("glove")
    out = ["request_id", "client_id", "model", "prediction", "label_name", "score", "sent_at"]
    scored = parts[0].select(*out)
    for part in parts[1:]:
        scored = scored.unionByName(part.select(*out))
    rejected = norm.where(~F.col("model_norm").isin(served)).select("request_id", "client_id", F.col("model").alias("requested_model"), "model_norm")
    return scored, rejected


def score_requests_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Score the request table and write predictions (keyed by request id) and rejected requests."""
    scored, rejected = score_request_table(
        spark,
        distinct_requests(spark, tables_dir),
        published_model(spark, tables_dir, TFIDF_MODEL),
        published_model(spark, tables_dir, GLOVE_MODEL),
        word_vectors(spark, tables_dir),
    )
    scored.repartition("request_id").sortWithinPartitions("request_id").write.mode("overwrite").parquet(f"{out_dir}/predictions")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/predictions"), spark.read.parquet(f"{out_dir}/rejected")


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tfidf or glove request scored with its model: class, name and confidence."""
    return score_requests_tables(spark, tables_dir, run_dir(spark, "score_requests"))[0].drop("sent_at")


def word_vector_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, each distinct known word with its count and vector."""
    vectors = word_vectors(spark, tables_dir)
    docs = emb.with_word_tokens(distinct_requests(spark, tables_dir).select("request_id", "text"))
    if vectors.vectors.count() * vectors.dim <= emb.VALUES_IN_MEMORY:
        return lookup_in_place(docs, ["request_id"], "tokens", vectors.vectors, "word", "n").select("request_id", "word", "n", "vector")
    counts = emb.word_counts(docs, ["request_id"])
    return emb.word_vector_lookup(counts, vectors.vectors).select("request_id", "word", F.col("n").cast("long").alias("n"), "vector")
