"""Exact, reproducible samples and train/val/test splits.

Rows are ordered by a seeded 64-bit hash of their id, so the same seed gives
the same rows under any partitioning. Sizes are exact. The ids alone say at
which one a class passes from one part to the next; every other row then
gets its part from a column expression, where it lies. Only the rows of the
few ids at the cuts are gathered, since a cut can fall between copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.operators.ranking import expand_copies, hash_bucket, seeded_hash

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
SPLITS = ("train", "val", "test")
# Ids are counted in 2^16 hash buckets per class, and only buckets that hold a cut are looked at closely.
BUCKET_BITS = 16


def largest_remainder(counts: Mapping[int, int], total: int) -> dict[int, int]:
    """Share ``total`` among classes in proportion to ``counts``.

    Each class gets floor(n_c * total / n); the rest goes one each to the
    classes with the largest remainders, ties to the higher class. Exact
    integer arithmetic, so equal remainders compare equal.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (k * total) // n for c, k in counts.items()}
    remainder = {c: (k * total) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-remainder[c], -c))[:left]:
        base[c] += 1
    return base


def split_sizes(n: int, val_size: float = 0.15, test_size: float = 0.15) -> tuple[int, int, int]:
    """(train, val, test) sizes: holdout = ceil((val + test) n), test = ceil(test / (val + test) holdout)."""
    holdout_share = val_size + test_size
    if not 0.0 < holdout_share < 1.0:
        raise ValueError("val_size + test_size must lie strictly between 0 and 1")
    holdout = math.ceil(holdout_share * n)
    test = math.ceil(test_size / holdout_share * holdout)
    return n - holdout, holdout - test, test


def class_quotas(counts: Mapping[int, int], val_size: float = 0.15, test_size: float = 0.15) -> dict[int, tuple[int, int, int]]:
    """Per class (train, val, test) quotas of the two-stage stratified split."""
    n = sum(counts.values())
    train, val, _ = split_sizes(n, val_size, test_size)
    train_c = largest_remainder(counts, train)
    holdout_c = {c: counts[c] - train_c[c] for c in counts}
    val_c = largest_remainder(holdout_c, val)
    return {c: (train_c[c], val_c[c], holdout_c[c] - val_c[c]) for c in counts}


@dataclass(frozen=True)
class _Cut:
    """The id at which a class reaches a row number: ``before`` rows of the class precede its copies."""

    class_: int
    hash: int
    id: Any
    before: int


def _find_cuts(keys: DataFrame, counts: Mapping[int, Mapping[int, int]], ends: Mapping[int, Sequence[int]]) -> list[_Cut]:
    """The ids that hold the ``ends``-th rows of each class, from ``keys (_class, _h, _id)``."""
    wanted = []
    for c, buckets in counts.items():
        before = 0
        for bucket in sorted(buckets):
            through = before + buckets[bucket]
            wanted += [(c, bucket, before, end) for end in ends[c] if before < end <= through]
            before = through
    if not wanted:
        return []
    spark = keys.sparkSession
    # At most two rows per class.
    targets = spark.createDataFrame(wanted, "_class int, _bucket long, _before long, _end long")
    near = keys.withColumn("_bucket", hash_bucket("_h", BUCKET_BITS)).join(
        F.broadcast(targets.select("_class", "_bucket").distinct()), ["_class", "_bucket"]
    )
    ids = near.groupBy("_class", "_bucket", "_h", "_id").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("_class", "_bucket").orderBy("_h", "_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ids.withColumn("_through", F.sum("_n").over(order))
    through = F.col("_before") + F.col("_through")
    hit = ranked.join(F.broadcast(targets), ["_class", "_bucket"]).where((through >= F.col("_end")) & (through - F.col("_n") < F.col("_end")))
    rows = hit.select("_class", "_h", "_id", (through - F.col("_n")).alias("_start")).distinct().collect()
    return sorted((_Cut(*row) for row in rows), key=lambda cut: (cut.class_, cut.before))


def _parted(df: DataFrame, class_: Column, id_col: str, salt: str, seed: int, sizes, names: Sequence[str], part_col: str) -> DataFrame:
    """Add ``part_col``: per class, ``sizes(class counts)[class][i]`` rows get ``names[i]``, in hash order of their id."""
    h = seeded_hash(seed, salt, id_col)
    keys = df.select(class_.cast("int").alias("_class"), h.alias("_h"), F.col(id_col).alias("_id"))
    counts: dict[int, dict[int, int]] = {}
    # At most 2^16 rows per class.
    for c, bucket, n in keys.groupBy("_class", hash_bucket("_h", BUCKET_BITS)).count().collect():
        counts.setdefault(c, {})[bucket] = n
    totals = {c: sum(buckets.values()) for c, buckets in counts.items()}
    quotas = sizes(totals)
    ends = {c: [sum(quotas[c][: i + 1]) for i in range(len(names) - 1)] for c in counts}
    cuts = _find_cuts(keys, counts, ends)

    def part(position: Column, c: int) -> Column:
        """The name of a row of class ``c`` with ``position`` rows before it."""
        return reduce(lambda rest, end: F.when(position < end[0], end[1]).otherwise(rest), reversed(list(zip(ends[c], names))), F.lit(names[-1]))

    key = F.struct(h.alias("h"), F.col(id_col).alias("id"))
    typed_id = lambda cut: F.lit(cut.id).cast(df.schema[id_col].dataType)
    name = F.lit(None).cast("string")
    for c, total in totals.items():
        # All rows between two cuts share a part: that of the last row before the later cut.
        found = part(F.lit(total - 1), c)
        for cut in reversed([cut for cut in cuts if cut.class_ == c]):
            cut_key = F.struct(F.lit(cut.hash).cast("long").alias("h"), typed_id(cut).alias("id"))
            found = F.when(key < cut_key, part(F.lit(cut.before - 1), c)).otherwise(found)
        name = F.when(class_ == c, found).otherwise(name)
    if not cuts:
        return df.withColumn(part_col, name)

    is_at = lambda cut: (class_ == cut.class_) & F.col(id_col).eqNullSafe(typed_id(cut))
    at_cut = reduce(lambda a, b: a | b, map(is_at, cuts))
    whole = df.where(~at_cut).withColumn(part_col, name)
    # Copies of one id are mostly equal rows, so they travel as one row with a count.
    copies = df.where(at_cut).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    before = Window.partitionBy(class_, id_col).orderBy(*df.columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = copies.withColumn("_first", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    position = F.col("_first") + F.col("_copy")
    name = reduce(lambda rest, cut: F.when(is_at(cut), part(position + cut.before, cut.class_)).otherwise(rest), cuts, F.lit(None).cast("string"))
    return whole.unionByName(expand_copies(placed, "_copies", "_copy").withColumn(part_col, name).select(*df.columns, part_col))


def stratified_split(
    df: DataFrame,
    label_col: str = "label",
    id_col: str = "doc_id",
    val_size: float = 0.15,
    test_size: float = 0.15,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` (train, val, test) with exact per-class sizes that keep the class shares.

    Labels must be non-null integers. Rows may share an id; copies of a row
    are told apart only where a split ends between them.
    """
    sizes = lambda counts: class_quotas(counts, val_size, test_size)
    return _parted(df, F.col(label_col), id_col, SPLIT_SALT, seed, sizes, SPLITS, split_col)


def random_split(
    df: DataFrame,
    id_col: str = "doc_id",
    val_size: float = 0.15,
    test_size: float = 0.15,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` with exact sizes and no strata."""
    sizes = lambda counts: {c: split_sizes(n, val_size, test_size) for c, n in counts.items()}
    return _parted(df, F.lit(0), id_col, SPLIT_SALT, seed, sizes, SPLITS, split_col)


def sample_n(df: DataFrame, n: int | None, id_col: str = "doc_id", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement; ``None`` or 0 keeps every row.

    Rows with the smallest seeded hashes are drawn.
    """
    if not n:
        return df
    sizes = lambda counts: {c: (min(n, rows), rows - min(n, rows)) for c, rows in counts.items()}
    return _parted(df, F.lit(0), id_col, SAMPLE_SALT, seed, sizes, ("drawn", "left"), "_part").where("_part = 'drawn'").drop("_part")
