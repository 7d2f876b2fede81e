"""Pretrained word vectors as a table ``(word, vector)``.

The vectors are a supplied asset: a Parquet table, or a text file with one
word and its values per line. Rows whose vector does not have the expected
dimension, or holds a null or non-finite value, are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class WordVectors:
    """Usable vectors, the rows set aside, and the set's name and dimension."""

    name: str
    dim: int
    vectors: DataFrame
    rejected: DataFrame

    def report(self) -> DataFrame:
        """One row: name, dimension and the counts of valid and invalid rows."""
        valid = self.vectors.agg(F.count(F.lit(1)).alias("valid"))
        invalid = self.rejected.agg(F.count(F.lit(1)).alias("invalid"))
        return valid.crossJoin(invalid).select(F.lit(self.name).alias("name"), F.lit(self.dim).alias("dim"), "valid", "invalid")


def _valid(vector: Column, dim: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) == dim) & finite


def validate_vectors(raw: DataFrame, dim: int, name: str = "word_vectors") -> WordVectors:
    """Split ``(word, vector)`` rows into usable vectors (as doubles) and rejected rows."""
    checked = raw.select("word", "vector", _valid(F.col("vector"), dim).alias("_ok"))
    vectors = checked.where(F.col("_ok") & F.col("word").isNotNull()).select(
        "word", F.col("vector").cast("array<double>").alias("vector")
    )
    rejected = checked.where(~(F.col("_ok") & F.col("word").isNotNull())).select(
        "word", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("size")
    )
    return WordVectors(name=name, dim=dim, vectors=vectors, rejected=rejected)


def word_vector_scan(spark: SparkSession, path: str, dim: int, name: str | None = None) -> WordVectors:
    """Load a Parquet vector table ``(word, vector array<float>)``."""
    return validate_vectors(spark.read.parquet(path).select("word", "vector"), dim, name or path.rstrip("/").split("/")[-1].removesuffix(".parquet"))


def word_vector_text_scan(spark: SparkSession, path: str, dim: int, name: str | None = None) -> WordVectors:
    """Load vectors from text lines ``word v1 v2 ... vd`` separated by spaces; only a line feed ends a line."""
    parts = spark.read.option("lineSep", "\n").text(path).select(F.split(F.col("value"), " ").alias("_p"))
    raw = parts.select(
        F.col("_p")[0].alias("word"),
        F.transform(F.slice(F.col("_p"), 2, F.size("_p")), lambda x: x.try_cast("float")).alias("vector"),
    )
    return validate_vectors(raw, dim, name or path.rstrip("/").split("/")[-1])
