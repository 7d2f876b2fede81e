"""Fitted linear models stored as tables.

A model lives in a folder with three Parquet tables:

* ``metadata``: one row with the model's name, feature kind
  (``tfidf`` or ``mean_embedding``), feature count, and for vector models
  the word-vector set and its dimension;
* ``coefficients``: ``(feature_index, coef)``, with the intercept at index -1;
* ``vocabulary`` (TF-IDF models only): ``(term, term_id, idf)``, plus ``df``
  when the model was fitted here.

Loading checks the stored metadata against what the caller expects, so a
vector model cannot silently be scored with a different vector set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TFIDF = "tfidf"
MEAN_EMBEDDING = "mean_embedding"

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("feature_kind", T.StringType(), False),
        T.StructField("n_features", T.LongType(), False),
        T.StructField("vector_set", T.StringType(), True),
        T.StructField("vector_dim", T.IntegerType(), True),
    ]
)


@dataclass
class LinearModelTables:
    """A linear model as tables: metadata plus coefficient and vocabulary tables."""

    model: str
    feature_kind: str
    n_features: int
    coefficients: DataFrame
    vocabulary: DataFrame | None = None
    vector_set: str | None = None
    vector_dim: int | None = None

    def intercept(self) -> float:
        row = self.coefficients.where(F.col("feature_index") == -1).select("coef").collect()
        return float(row[0][0]) if row else 0.0

    def weights(self) -> DataFrame:
        """(feature_index, coef) without the intercept."""
        return self.coefficients.where(F.col("feature_index") >= 0)

    def term_weights(self) -> DataFrame:
        """(term, idf, coef) for a TF-IDF model: the table sparse scoring joins to."""
        if self.vocabulary is None:
            raise ValueError(f"model {self.model} has no vocabulary")
        return self.vocabulary.join(self.weights(), self.vocabulary["term_id"] == F.col("feature_index")).select(
            "term", "idf", "coef"
        )

    def dense_weights(self) -> list[float]:
        """The weight vector of a vector model, ordered by feature index (at most its dimension)."""
        rows = self.weights().orderBy("feature_index").collect()
        coef = [0.0] * self.n_features
        for r in rows:
            coef[int(r["feature_index"])] = float(r["coef"])
        return coef


def from_published(published: DataFrame, model: str, vector_set: str | None = None, vector_dim: int | None = None) -> LinearModelTables:
    """One model of a published weight table ``(model, feature_index, feature, idf, coef)``."""
    rows = published.where(F.col("model") == model)
    coefficients = rows.select(F.col("feature_index").cast("int").alias("feature_index"), F.col("coef").cast("double").alias("coef"))
    has_terms = rows.where(F.col("feature").isNotNull() & (F.col("feature_index") >= 0)).limit(1).count() > 0
    n_features = rows.where(F.col("feature_index") >= 0).count()
    if has_terms:
        vocabulary = rows.where(F.col("feature_index") >= 0).select(
            F.col("feature").alias("term"), F.col("feature_index").cast("int").alias("term_id"), F.col("idf").cast("double").alias("idf")
        )
        return LinearModelTables(model, TFIDF, n_features, coefficients, vocabulary)
    return LinearModelTables(model, MEAN_EMBEDDING, n_features, coefficients, None, vector_set, vector_dim or n_features)


def to_published(tables: LinearModelTables) -> DataFrame:
    """The model back in the published layout ``(model, feature_index, feature, idf, coef)``."""
    coef = tables.coefficients
    if tables.vocabulary is not None:
        vocab = tables.vocabulary.select(F.col("term_id").alias("feature_index"), F.col("term").alias("feature"), "idf")
        joined = coef.join(vocab, "feature_index", "left")
    else:
        joined = coef.withColumn("feature", F.lit(None).cast("string")).withColumn("idf", F.lit(None).cast("double"))
    return joined.select(
        F.lit(tables.model).alias("model"),
        F.col("feature_index").cast("int").alias("feature_index"),
        "feature",
        F.col("idf").cast("double").alias("idf"),
        F.col("coef").cast("double").alias("coef"),
    )


def save_model(spark: SparkSession, tables: LinearModelTables, path: str) -> None:
    """Write the model's metadata, coefficient and vocabulary tables under ``path``."""
    meta = spark.createDataFrame(
        [(tables.model, tables.feature_kind, int(tables.n_features), tables.vector_set, tables.vector_dim)], METADATA_SCHEMA
    )
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")
    tables.coefficients.write.mode("overwrite").parquet(f"{path}/coefficients")
    if tables.vocabulary is not None:
        tables.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")


def load_model(
    spark: SparkSession,
    path: str,
    expect_vector_set: str | None = None,
    expect_dim: int | None = None,
) -> LinearModelTables:
    """Read a model saved by ``save_model``; refuse one whose vector set or dimension differs."""
    meta = spark.read.parquet(f"{path}/metadata").collect()
    if len(meta) != 1:
        raise ValueError(f"{path}: expected one metadata row, found {len(meta)}")
    m = meta[0]
    if m["feature_kind"] == MEAN_EMBEDDING:
        if expect_vector_set is not None and m["vector_set"] != expect_vector_set:
            raise ValueError(f"{path}: model expects vector set {m['vector_set']!r}, not {expect_vector_set!r}")
        if expect_dim is not None and m["vector_dim"] != expect_dim:
            raise ValueError(f"{path}: model expects dimension {m['vector_dim']}, not {expect_dim}")
    coefficients = spark.read.parquet(f"{path}/coefficients")
    n_weights = coefficients.where(F.col("feature_index") >= 0).count()
    if n_weights != int(m["n_features"]):
        raise ValueError(f"{path}: {n_weights} weights for {m['n_features']} features")
    vocabulary = spark.read.parquet(f"{path}/vocabulary") if m["feature_kind"] == TFIDF else None
    return LinearModelTables(
        m["model"], m["feature_kind"], int(m["n_features"]), coefficients, vocabulary, m["vector_set"], m["vector_dim"]
    )
