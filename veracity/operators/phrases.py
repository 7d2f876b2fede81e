"""Fixed phrases: neighbouring words that occur together far more often than by chance, joined round by round.

A text is an array of units; a unit is a word or a phrase. Each round counts
units and neighbouring pairs, decides which pairs join, and joins them from
left to right where the text lies. Only counts are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.session import run_dir

MIN_PAIRS = 10
MIN_ASSOCIATION = 0.5
# The most frequent units, whose counts every worker knows.
RANKED_UNITS = 200_000


def _neighbours(units: str, of: str) -> Column:
    """An array with ``of`` (an expression of ``a`` and ``b``) for each unit ``a`` and the next one, ``b``."""
    return F.expr(f"zip_with(slice({units}, 1, greatest(size({units}) - 1, 0)), slice({units}, 2, size({units})), (a, b) -> {of})")


def _frequent(single: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Codes of frequent units in ascending order with their counts, and the largest count of any other unit."""
    ranked = single.orderBy(F.desc("n"), "code").limit(RANKED_UNITS).toPandas()
    order = np.argsort(ranked["code"].to_numpy(np.int64))
    return ranked["code"].to_numpy(np.int64)[order], ranked["n"].to_numpy(np.int64)[order], int(ranked["n"].min()) if len(ranked) else 0


def joining_pairs(texts: DataFrame, min_pairs: int = MIN_PAIRS, min_association: float = MIN_ASSOCIATION) -> DataFrame:
    """``(a, b)``: codes of neighbouring units seen at least ``min_pairs`` times with enough normalised pointwise mutual information.

    ``texts`` has the array ``units``. A pair occurs at most as often as its
    rarer unit, so most pairs with a very frequent word are ruled out before they are counted.
    """
    spark = texts.sparkSession
    codes = texts.select(F.transform("units", lambda unit: F.xxhash64(unit)).alias("codes"))
    folder = run_dir(spark, "unit_counts")
    codes.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    single = spark.read.parquet(folder)
    total = single.agg(F.sum("n")).first()[0] or 1
    shared = spark.sparkContext.broadcast(_frequent(single))

    @F.pandas_udf("array<boolean>")
    def possible(rows: pd.Series) -> pd.Series:
        known, counts, others = shared.value
        flat = np.concatenate([*rows, np.zeros(1, np.int64)])
        at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
        most = np.log(np.where(known[at] == flat, counts[at], others)) if len(known) else np.zeros(len(flat))
        low, high = np.minimum(most[:-1], most[1:]), np.maximum(most[:-1], most[1:])
        # Rounding must not lose a pair.
        fits = (low >= math.log(max(1, min_pairs)) - 1e-9) & (high <= min_association * low + (1 - min_association) * math.log(total) + 1e-9)
        ends = np.cumsum(rows.map(len).to_numpy())
        return pd.Series(np.split(fits, ends)[: len(rows)], dtype=object)

    near = codes.withColumn("fits", possible("codes") if 0 <= min_association <= 1 else F.transform("codes", lambda _: F.lit(True)))
    numbered = near.withColumn("pairs", _neighbours("codes", "struct(a, b)"))
    pairs = numbered.select(F.inline(F.filter("pairs", lambda _, i: F.get("fits", i)))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_pairs)
    counted = pairs.join(single.toDF("a", "n_a"), "a").join(single.toDF("b", "n_b"), "b")
    both = F.col("both").cast("double")
    gain = F.log(both * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b")))
    # A pair that makes up the whole text has no logarithm to divide by, and nothing to tell.
    return counted.where(F.try_divide(gain, F.log(F.lit(float(total)) / both)) >= min_association).select("a", "b")


def join_units(texts: DataFrame, min_pairs: int = MIN_PAIRS, min_association: float = MIN_ASSOCIATION) -> DataFrame:
    """One round: ``texts`` with joining neighbours in ``units`` made one unit, read from left to right.

    Every worker holds eight bytes for each joining pair.
    """
    pairs = joining_pairs(texts, min_pairs, min_association).select(F.xxhash64("a", "b").alias("pair")).toPandas()
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(pairs["pair"].to_numpy(np.int64)))

    @F.pandas_udf("array<boolean>")
    def starts(rows: pd.Series) -> pd.Series:
        joining = shared.value
        flat, lengths = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), rows.map(len).to_numpy()
        at = np.minimum(np.searchsorted(joining, flat), len(joining) - 1)
        joins = joining[at] == flat if len(joining) else np.zeros(len(flat), bool)
        place, ends = np.arange(len(flat)), np.cumsum(lengths)
        # In a run of units that each join the next one, every second unit starts a new phrase.
        breaks = np.maximum.accumulate(np.concatenate([[-1], np.where(joins, -1, place)]))[:-1]
        before = np.maximum(breaks, np.repeat(ends - lengths, lengths) - 1)
        return pd.Series(np.split(joins & ((place - before) % 2 == 1), ends)[: len(rows)], dtype=object)

    coded = texts.withColumn("_pairs", _neighbours("units", "xxhash64(xxhash64(a), xxhash64(b))"))
    placed = coded.withColumn("_starts", starts("_pairs"))
    joined = F.transform(
        "units",
        lambda unit, i: F.when(F.get("_starts", i), F.concat_ws(" ", unit, F.get("units", i + 1))).when(~F.coalesce(F.get("_starts", i - 1), F.lit(False)), unit),
    )
    return placed.withColumn("units", F.filter(joined, lambda unit: unit.isNotNull())).drop("_pairs", "_starts")


def find_phrases(texts: DataFrame, rounds: int = 2, tokens_col: str = "tokens", min_pairs: int = MIN_PAIRS, min_association: float = MIN_ASSOCIATION) -> DataFrame:
    """``(row, pos, unit, ...)`` of all texts after ``rounds`` rounds; each row of ``texts`` is a text of its own."""
    others = [c for c in texts.columns if c != tokens_col]
    units = texts.select(*others, F.col(tokens_col).alias("units"))
    for _ in range(rounds):
        # A round reads its texts three times.
        folder = run_dir(texts.sparkSession, "units")
        units.write.parquet(folder)
        units = join_units(texts.sparkSession.read.parquet(folder), min_pairs, min_association)
    numbered = units.withColumn("row", F.monotonically_increasing_id())
    return numbered.select("row", *others, F.posexplode("units").alias("pos", "unit"))
