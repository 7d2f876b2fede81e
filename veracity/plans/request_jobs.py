"""Jobs that help people read the scores of requests: why a request got its class, and how far to trust a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.operators import tfidf
from veracity.operators.calibration import apply_steps, fit_steps
from veracity.operators.linear import TERMS_IN_MEMORY, top_contributions_in_place
from veracity.plans.model_jobs import by_share
from veracity.plans.scoring import (
    GLOVE_MODEL,
    TFIDF_MODEL,
    distinct_requests,
    embedding_margins,
    latest_labels,
    normalized_model,
    published_model,
    term_lists,
    tfidf_margins,
    word_vectors,
)
from veracity.session import run_dir
from veracity.sources import model_tables as mt

TOP_TERMS = 10
TRAINING_PERCENT = 70


def explain_margins(docs: DataFrame, model: mt.LinearModelTables, id_col: str, top: int = TOP_TERMS, text_col: str = "text") -> DataFrame:
    """``(id, rank, term, contribution, margin)``: the ``top`` terms that move each text's margin most.

    Contributions of all terms and the intercept add up to the margin; a
    positive one speaks for class 1. Ids must be unique. Null text is empty,
    and texts without a known term have no rows. Only the top terms leave a
    text's row, unless the vocabulary is too large for every executor.
    """
    with_terms = tfidf.with_terms(docs.select(id_col, text_col), text_col)
    if model.n_features <= TERMS_IN_MEMORY:
        terms, idf, coef = term_lists(model)
        found = top_contributions_in_place(with_terms.select(id_col, "terms"), "terms", terms, coef, model.intercept(), idf, top)
        names = docs.sparkSession.createDataFrame(list(enumerate(terms)), "term_index int, term string")
        ranked = found.select(id_col, "margin", F.posexplode("contributions").alias("_at", "_part"))
        ranked = ranked.select(id_col, "margin", (F.col("_at") + 1).alias("rank"), "_part.*").join(names, "term_index")
        return ranked.select(id_col, "rank", "term", "contribution", "margin")
    weights = model.term_weights().where("idf IS NOT NULL")
    known = tfidf.term_counts(with_terms, [id_col]).join(weights, "term").withColumn("_w", F.col("tf") * F.col("idf"))
    of_text = Window.partitionBy(id_col)
    parts = known.withColumn("contribution", F.col("_w") * F.coalesce("coef", F.lit(0.0)) / F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(of_text)))
    order = of_text.orderBy(F.desc(F.abs("contribution")), "term")
    ranked = parts.select(
        id_col, F.row_number().over(order).alias("rank"), "term", "contribution",
        (F.sum("contribution").over(of_text) + F.lit(model.intercept())).alias("margin"),
    )
    return ranked.where(F.col("rank") <= top)


def prediction_explanations(spark: SparkSession, tables_dir: str, top: int = TOP_TERMS) -> DataFrame:
    """For each request scored with TF-IDF, the terms that pushed the model most towards its decision."""
    requests = distinct_requests(spark, tables_dir).where(normalized_model() == "tfidf")
    return explain_margins(requests, published_model(spark, tables_dir, TFIDF_MODEL), "request_id", top)


def calibrated_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of REAL for later requests, fitted per model to reviewers' labels of earlier ones.

    Days are for training while at most 70 % of the reviewed requests were
    sent on or before them. Writes each model with its ``calibration``, and
    ``errors``: the mean squared error of both probabilities on later reviewed requests.
    """
    out_dir = run_dir(spark, "calibrated_confidence")
    requests = distinct_requests(spark, tables_dir).withColumn("day", F.floor(F.unix_seconds("sent_at") / 86400))
    labels = latest_labels(spark, tables_dir).where("label IN (0, 1)")
    requests = requests.withColumn("model", normalized_model()).select("request_id", "model", "text", "day")
    models = {"tfidf": published_model(spark, tables_dir, TFIDF_MODEL), "glove": published_model(spark, tables_dir, GLOVE_MODEL)}
    vectors = word_vectors(spark, tables_dir)
    for name, model in models.items():
        asked = requests.where(F.col("model") == name)
        scored = tfidf_margins(asked, model) if name == "tfidf" else embedding_margins(asked, model, vectors)
        scored.join(labels, "request_id", "left").select("request_id", "day", "margin", "label").write.parquet(f"{out_dir}/margins/model={name}")

    reviewed = requests.select("request_id", "day").join(labels, "request_id")
    later = by_share(reviewed, "day", (TRAINING_PERCENT,), ("train", "test")).where("split = 'test'")
    first_later_day = later.agg(F.min("day")).collect()[0][0]
    # Without reviewed requests there is nothing to learn from, and every request counts as later.
    is_later = F.lit(True) if first_later_day is None else F.col("day") >= first_later_day

    for name, model in models.items():
        margins = spark.read.parquet(f"{out_dir}/margins/model={name}")
        steps = fit_steps(margins.where(~is_later & F.col("label").isNotNull()))
        mt.save_model(spark, model, f"{out_dir}/models/{name}")
        steps.write.parquet(f"{out_dir}/models/{name}/calibration")
        real_score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
        apply_steps(margins.where(is_later), steps).select("request_id", real_score.alias("real_score"), "calibrated", "label").write.parquet(
            f"{out_dir}/scores/model={name}"
        )
    scores = spark.read.parquet(f"{out_dir}/scores")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("label"), F.lit(2.0)))
    reviewed_later = scores.where("label IS NOT NULL").groupBy("model")
    reviewed_later.agg(F.count(F.lit(1)).alias("requests"), error("real_score").alias("error_before"), error("calibrated").alias("error_after")).write.parquet(f"{out_dir}/errors")
    return scores.select("request_id", "model", "real_score", "calibrated")
