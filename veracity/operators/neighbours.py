"""The nearest words of each word in a set of word vectors, by exact cosine similarity.

Words are dealt into blocks of bounded size. Each task multiplies one block
with another and hands on the best few of each word, so neither a task nor the
shuffle ever holds all similarities. The work grows with the square of the
number of words, which for vocabularies of up to some million words is a few
seconds of matrix products per core of a large cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.session import cut_lineage, ship_library

NEIGHBOURS = 10
BLOCK_WORDS = 4096
# Similarities that agree to this many decimals are ties.
TIE_DECIMALS = 12
RESULT = {"word": object, "neighbour": object, "similarity": float}


def _unit_rows(words: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Words in code-point order, with their vectors scaled to length 1."""
    words = words.sort_values("word")
    vectors = np.stack(words["vector"].to_numpy()).astype(float)
    # Scaled by the largest entry first, so that no square over- or underflows.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return words["word"].tolist(), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _as_frame(found: dict[str, list]) -> pd.DataFrame:
    # Arrow takes empty columns as plain objects only.
    return pd.DataFrame({name: pd.Series(found[name], dtype=kind) for name, kind in RESULT.items()})


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """``(word, neighbour, similarity)``: the ``k`` words of ``block`` closest to each of ``queries``, itself left out."""
    words, left = _unit_rows(queries)
    others, right = _unit_rows(block)
    place = {word: at for at, word in enumerate(others)}
    found: dict[str, list] = {name: [] for name in RESULT}
    similarities = left @ right.T
    for word, row in zip(words, similarities):
        if word in place:
            row[place[word]] = -np.inf
        ranked = np.round(row, TIE_DECIMALS)
        bound = np.partition(ranked, -k)[-k] if k < len(ranked) else -np.inf
        near = np.flatnonzero((ranked >= bound) & (ranked > -np.inf))
        near = near[np.argsort(-ranked[near], kind="stable")][:k]
        found["word"] += [word] * len(near)
        found["neighbour"] += [others[at] for at in near]
        found["similarity"] += row[near].tolist()
    return _as_frame(found)


def nearest_neighbours(vectors: DataFrame, k: int = NEIGHBOURS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, rank, neighbour, similarity)`` for unique words of ``vectors (word, vector)``.

    Ties go to the neighbour that comes first in code-point order. A vector of
    zeros has no neighbours and is none; a word has fewer than ``k`` if there are no more.
    """
    ship_library(vectors.sparkSession)
    usable = cut_lineage(vectors.where(F.exists("vector", lambda x: x != 0)).select("word", "vector"))
    blocks = max(1, math.ceil(usable.count() / block_words))
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = usable.withColumn("_own", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
    queries = dealt.select(F.col("_own").alias("_query"), F.explode(numbers).alias("_block"), "word", "vector")
    # Columns of their own: a cogroup of two frames that share columns loses those of one side.
    fresh = [F.col(c).alias(c) for c in ("word", "vector")]
    others = dealt.select(F.explode(numbers).alias("_query"), F.col("_own").alias("_block"), *fresh)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _as_frame({name: [] for name in RESULT})
        return best_in_block(left, right, k)

    pairs = queries.groupBy("_query", "_block").cogroup(others.groupBy("_query", "_block"))
    best = pairs.applyInPandas(compare, "word string, neighbour string, similarity double")
    order = Window.partitionBy("word").orderBy(F.desc(F.round("similarity", TIE_DECIMALS)), "neighbour")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("word", "rank", "neighbour", "similarity")
