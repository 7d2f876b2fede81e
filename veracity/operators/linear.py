"""Linear models: L2 logistic regression fits and margin-based scoring.

A model whose terms fit in memory scores each row where it lies
(``margins_in_place``). For larger ones, scoring is a join of term counts with
the model's (term, idf, coef) table followed by one aggregation per document:

    margin = sum(tf * idf * coef) / sqrt(sum((tf * idf)^2)) + intercept

which equals the dot product of the L2-normalised TF-IDF vector with the
weights, without materialising the vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions.labels import decode_label
from veracity.functions.scores import margin_confidence, margin_prediction


# Terms that every executor can hold: some 100 MB with their weights.
TERMS_IN_MEMORY = 1_000_000


def count_vectorizer(spark: SparkSession, terms: Sequence[str], input_col: str, output_col: str) -> CountVectorizerModel:
    """A ``CountVectorizerModel`` over ``terms`` (feature i is terms[i]).

    ``CountVectorizerModel.from_vocabulary`` sends the terms to the JVM one
    gateway call each, which takes seconds for a 100,000-term vocabulary.
    Terms never hold a line feed, so they go over as one joined string and
    are split into the Java array on the JVM side.
    """
    if any("\n" in t for t in terms):
        return CountVectorizerModel.from_vocabulary(list(terms), inputCol=input_col, outputCol=output_col)
    jvm = spark.sparkContext._jvm
    java_terms = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms))
    model = CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms))
    return model.setInputCol(input_col).setOutputCol(output_col)


def lookup_in_place(docs: DataFrame, keep: Sequence[str], terms_col: str, table: DataFrame, term: str, count: str) -> DataFrame:
    """``keep``, ``count`` and a row of ``table``, for every row of ``docs`` and row of ``table`` whose ``term`` it holds.

    Terms are looked up and counted where the row lies, so unknown ones are
    never written. Every executor holds ``table``.
    """
    spark = docs.sparkSession
    terms = [r[0] for r in table.select(term).where(F.col(term).isNotNull()).distinct().collect()] or [""]
    numbered = spark.createDataFrame(list(enumerate(terms)), f"_index int, `{term}` string")
    counted = count_vectorizer(spark, terms, terms_col, "_counts").transform(docs).select(*keep, F.unwrap_udt("_counts").alias("_counts"))
    pairs = F.arrays_zip(F.col("_counts.indices").alias("_index"), F.col("_counts.values").cast("array<long>").alias(count))
    return counted.select(*keep, F.inline(pairs)).join(F.broadcast(table.join(numbered, term)), "_index").drop("_index")


def linear_model(spark: SparkSession, weights: Sequence[float], intercept: float) -> LogisticRegressionModel:
    """A binary model with the given weights, as if it had been fitted."""
    jvm = spark.sparkContext._jvm
    made = jvm.org.apache.spark.ml.classification.LogisticRegressionModel("linear_model", _py2java(spark.sparkContext, Vectors.dense(weights)), float(intercept))
    return LogisticRegressionModel(made)


def margins_in_place(
    docs: DataFrame,
    terms_col: str,
    terms: Sequence[str],
    weights: Sequence[float],
    intercept: float,
    scale: Sequence[float] | None = None,
    norm: float = 2.0,
) -> DataFrame:
    """``docs`` with the ``margin`` of each row's ``terms_col``; no row moves.

    Counts of known terms are multiplied by ``scale``, divided by their
    ``norm`` and weighed. Rows without known terms get the intercept.
    """
    spark = docs.sparkSession
    vectors = count_vectorizer(spark, terms, terms_col, "_counts").transform(docs)
    if scale is not None:
        vectors = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="_counts", outputCol="_scaled").transform(vectors)
    normed = Normalizer(p=norm, inputCol="_counts" if scale is None else "_scaled", outputCol="_features").transform(vectors)
    model = linear_model(spark, weights, intercept).setFeaturesCol("_features").setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(normed).withColumn("margin", vector_to_array("_raw")[1]).select(*docs.columns, "margin")


def top_contributions_in_place(
    docs: DataFrame, terms_col: str, terms: Sequence[str], weights: Sequence[float], intercept: float, scale: Sequence[float], top: int
) -> DataFrame:
    """``docs`` with the ``margin`` and the ``top`` terms of each row that move it most; no row moves.

    ``contributions`` holds ``(term_index, contribution)`` with the largest
    absolute contribution first, ties by index; it is empty without known terms.
    """
    vectors = count_vectorizer(docs.sparkSession, terms, terms_col, "_counts").transform(docs)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="_counts", outputCol="_scaled").transform(vectors)
    normed = Normalizer(p=2.0, inputCol="_scaled", outputCol="_features").transform(scaled)
    weighed = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="_features", outputCol="_weighed").transform(normed)
    # A sparse vector lists only the terms that the row holds.
    sparse = weighed.select(*docs.columns, F.unwrap_udt("_weighed").alias("_sparse"))
    parts = F.zip_with("_sparse.indices", "_sparse.values", lambda i, x: F.struct((-F.abs(x)).alias("size"), i.alias("term_index"), x.alias("contribution")))
    largest = F.transform(F.slice(F.sort_array(parts), 1, top), lambda p: F.struct(p["term_index"].alias("term_index"), p["contribution"].alias("contribution")))
    margin = F.aggregate("_sparse.values", F.lit(float(intercept)), lambda total, x: total + x)
    return sparse.select(*docs.columns, margin.alias("margin"), largest.alias("contributions"))


def sparse_margins(
    docs: DataFrame,
    counts: DataFrame,
    weights: DataFrame,
    doc_cols: Sequence[str],
    intercept: float,
) -> DataFrame:
    """Margins of a TF-IDF linear model for every row of ``docs``.

    ``counts`` holds (doc, term, tf); ``weights`` holds (term, idf, coef).
    A document without known terms has the zero vector and gets the intercept.
    """
    w = F.col("tf") * F.col("idf")
    per_doc = (
        counts.join(weights, "term", "inner")
        .groupBy(*doc_cols)
        .agg(F.sum(w * F.col("coef")).alias("_dot"), F.sqrt(F.sum(w * w)).alias("_norm"))
    )
    scaled = F.coalesce(F.try_divide(F.col("_dot"), F.col("_norm")), F.lit(0.0))
    return docs.join(per_doc, list(doc_cols), "left").withColumn("margin", scaled + F.lit(float(intercept))).drop("_dot", "_norm")


def with_predictions(df: DataFrame, margin_col: str = "margin") -> DataFrame:
    """Add prediction (1 when the margin is positive), label_name and score (confidence)."""
    return (
        df.withColumn("prediction", margin_prediction(F.col(margin_col)))
        .withColumn("label_name", decode_label(F.col("prediction")))
        .withColumn("score", margin_confidence(F.col(margin_col)))
    )


# Examples per training partition, as long as there are cores for all partitions.
EXAMPLES_PER_PARTITION = 10_000


def training_partitions(n_examples: float, per_partition: int = EXAMPLES_PER_PARTITION) -> int:
    """Partitions for an iterative fit: about ``per_partition`` examples each."""
    return max(1, math.ceil(n_examples / per_partition))


def fit_logistic_regression(
    df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
    C: float = 4.0,
    max_iter: int = 5000,
    tol: float = 1e-6,
    n_examples: float | None = None,
) -> LogisticRegressionModel:
    """Binary L2 logistic regression minimising C * sum(log loss) + 0.5 * ||w||^2.

    MLlib minimises mean(log loss) + regParam / 2 * ||w||^2 over the weighted
    examples, so regParam = 1 / (C * n) with n the total weight, with no
    standardisation and an unpenalised intercept. The L-BFGS gradient sums
    run on the executors; the driver holds only the weight vector.
    """
    if C <= 0:
        raise ValueError("C must be positive")
    if n_examples is None:
        total = F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))
        n_examples = float(df.agg(total).collect()[0][0] or 0.0)
    if n_examples <= 0:
        raise ValueError("no training examples")
    # The fit keeps its own copy of the vectors, so they need not be shuffled first.
    # In every iteration each partition shuffles a gradient with one number per feature,
    # so there are no more partitions than cores, however many examples there are.
    df = df.coalesce(min(training_partitions(n_examples), df.sparkSession.sparkContext.defaultParallelism))
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=1.0 / (C * n_examples),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr.fit(df)
