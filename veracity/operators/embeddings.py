"""Word-vector features: per-document word counts, vector lookup and mean embeddings.

Words are counted within each row before the lookup, so each distinct
(document, word) pair joins once. Means are taken where the rows lie, as long
as every worker can hold the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.functions.text import clean_text, whitespace_tokens
from veracity.operators.linear import TERMS_IN_MEMORY, count_vectorizer
from veracity.operators.ranking import counts_in_place
from veracity.session import cut_lineage


# Vector values that every Python worker can hold: 200 MB.
VALUES_IN_MEMORY = 50_000_000


def with_word_tokens(df: DataFrame, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Add the whitespace tokens of the cleaned text."""
    return df.withColumn(tokens_col, whitespace_tokens(clean_text(F.col(text_col))))


def word_counts(docs: DataFrame, doc_cols: Sequence[str], tokens_col: str = "tokens") -> DataFrame:
    """One row per row of ``docs`` and distinct word with ``n``, its number of occurrences."""
    return counts_in_place(docs, doc_cols, tokens_col, "word", "n")


def word_vector_lookup(counts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Word counts joined to their vectors; unknown words are dropped."""
    return counts.join(vectors, "word", "inner")


def mean_embedding(
    docs: DataFrame,
    known: DataFrame,
    doc_cols: Sequence[str],
    dim: int,
    out_col: str = "embedding",
) -> DataFrame:
    """Element-wise mean of the known words' vectors per document, repeats counted.

    ``known`` is ``word_vector_lookup`` output. Documents of ``docs`` without
    a known word get ``dim`` zeros.
    """
    sums = [F.sum(F.col("vector")[i] * F.col("n")).alias(f"_s{i}") for i in range(dim)]
    per_doc = known.groupBy(*doc_cols).agg(F.sum("n").alias("_n"), *sums)
    mean = F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(dim)])
    means = per_doc.select(*doc_cols, mean.alias(out_col))
    zeros = F.array_repeat(F.lit(0.0), dim)
    return docs.join(means, list(doc_cols), "left").withColumn(out_col, F.coalesce(F.col(out_col), zeros))


def mean_embedding_in_place(docs: DataFrame, vectors: DataFrame, dim: int, tokens_col: str = "tokens", out_col: str = "embedding") -> DataFrame:
    """``docs`` with the mean vector of each row's known words, as in ``mean_embedding``; no row moves.

    Every Python worker holds all vectors.
    """
    spark = docs.sparkSession
    table = vectors.select("word", F.transform("vector", lambda x: x.cast("float")).alias("vector")).toPandas()
    at, words = pd.factorize(table["word"])
    # Sums of vectors, and behind them the number of vectors: a word may have several.
    sums = np.zeros((max(1, len(words)), dim + 1), np.float32)
    if len(words):
        np.add.at(sums, at, np.column_stack([np.stack(table["vector"]), np.ones(len(table), np.float32)]))
    shared = spark.sparkContext.broadcast(sums)

    @F.pandas_udf("array<double>")
    def mean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = shared.value
        for words, counts in batches:
            totals = [n @ known[i] if len(i) else np.zeros(dim + 1) for i, n in zip(words, counts)]
            yield pd.Series([total[:-1] / max(total[-1], 1) for total in totals], dtype=object)

    counted = count_vectorizer(spark, words.tolist() or [""], tokens_col, "_counts").transform(docs).withColumn("_sparse", F.unwrap_udt("_counts"))
    return counted.withColumn(out_col, mean("_sparse.indices", "_sparse.values")).drop("_counts", "_sparse")


def document_embeddings(docs: DataFrame, vectors: DataFrame, doc_cols: Sequence[str], dim: int, tokens_col: str = "tokens") -> DataFrame:
    """``docs`` without its tokens, with the mean vector of each row as ``embedding``.

    Rows stay where they lie unless there are too many vectors for every worker;
    then words are joined with their vectors, and ``doc_cols`` must tell all rows apart.
    """
    if vectors.count() * dim <= VALUES_IN_MEMORY:
        return mean_embedding_in_place(docs, vectors, dim, tokens_col).drop(tokens_col)
    known = word_vector_lookup(word_counts(docs, doc_cols, tokens_col), vectors)
    return mean_embedding(docs.drop(tokens_col), known, doc_cols, dim)


def word_margins(vectors: DataFrame, coef: Sequence[float], dim: int) -> DataFrame:
    """Each word's vector dotted with ``coef``: its contribution to a linear model's margin."""
    if len(coef) != dim:
        raise ValueError(f"model has {len(coef)} weights for vectors of dimension {dim}")
    dot = sum((F.col("vector")[i] * F.lit(float(w)) for i, w in enumerate(coef)), F.lit(0.0))
    return vectors.select("word", dot.alias("word_margin"))


def embedding_margins(
    docs: DataFrame,
    counts: DataFrame,
    word_scores: DataFrame,
    doc_cols: Sequence[str],
    intercept: float,
) -> DataFrame:
    """Margin of a linear model on mean embeddings: mean of known words' margins plus intercept.

    The mean of vectors dotted with the weights equals the mean of each
    word's dot product, so documents carry one number per word, not a vector.
    """
    per_doc = (
        counts.join(word_scores, "word", "inner")
        .groupBy(*doc_cols)
        .agg((F.sum(F.col("word_margin") * F.col("n")) / F.sum("n")).alias("_mean_margin"))
    )
    return docs.join(per_doc, list(doc_cols), "left").withColumn(
        "margin", F.coalesce(F.col("_mean_margin"), F.lit(0.0)) + F.lit(float(intercept))
    ).drop("_mean_margin")


def known_token_counts(docs: DataFrame, vectors: DataFrame, tokens_col: str = "tokens", out_col: str = "known") -> DataFrame:
    """``docs`` with the number of each row's tokens that have a vector.

    Tokens are counted where the row lies unless there are too many words for every executor.
    """
    if vectors.count() <= TERMS_IN_MEMORY:
        words = [r[0] for r in vectors.select("word").collect()] or [""]
        counted = count_vectorizer(docs.sparkSession, words, tokens_col, "_counts").transform(docs)
        total = F.aggregate(F.unwrap_udt("_counts")["values"], F.lit(0.0), lambda n, x: n + x)
        return counted.withColumn(out_col, total.cast("long")).drop("_counts")
    docs = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    known = word_counts(docs, ["_row"], tokens_col).join(vectors.select("word"), "word").groupBy("_row").agg(F.sum("n").alias(out_col))
    return docs.join(known, "_row", "left").withColumn(out_col, F.coalesce(out_col, F.lit(0))).drop("_row")


def coverage_by_group(docs: DataFrame, vectors: DataFrame, group_col: str, tokens_col: str = "tokens") -> DataFrame:
    """Tokens, tokens without a vector, their share and rows without a known token, per group."""
    counted = known_token_counts(docs, vectors, tokens_col)
    size = F.size(tokens_col).cast("long")
    sums = counted.groupBy(group_col).agg(
        F.sum(size).alias("tokens"), F.sum(size - F.col("known")).alias("unknown_tokens"), F.count_if(F.col("known") == 0).alias("empty_docs")
    )
    return sums.withColumn("oov_rate", F.coalesce(F.try_divide(F.col("unknown_tokens").cast("double"), F.col("tokens")), F.lit(0.0)))
