"""Distributed numbering: copy numbers, global offsets and seeded hash orders.

Spark rows have no order, and a window without ``partitionBy`` moves a whole
table into one task. These helpers number rows exactly while keeping every
task bounded:

* copies of one row are collapsed map-side, and very many copies are expanded
  again in chunks spread over many tasks;
* global offsets come from per-bucket counts (a table with one row per
  bucket) plus a window inside each bucket, with buckets cut at approximate
  quantiles so they hold similar numbers of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per window task that the bucket counts aim for.
ROWS_PER_BUCKET = 1_000_000
# Copies of one row that are expanded together.
COPY_CHUNK = 100_000


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` under ``seed`` and ``salt``: a reproducible random order."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column | str, bits: int) -> Column:
    """The top ``bits`` bits of a signed 64-bit hash; monotone in the hash."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 64 - bits)


def collapse_copies(df: DataFrame, keys: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """One row per key with the number of rows it had; rows that share a key must be equal.

    The aggregation is partial on the map side, so a key that holds a large
    share of the table reaches the shuffle as one row per input partition.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col), *[F.first(c).alias(c) for c in others])


def counts_in_place(df: DataFrame, keep: Sequence[str], items_col: str, item: str, count: str) -> DataFrame:
    """One row per row of ``df`` and distinct value of its array ``items_col``, with the number of times it occurs there.

    Equal values lie side by side once sorted, so a task holds one row's array and nothing is aggregated.
    """
    ordered = df.select(*keep, F.sort_array(items_col).alias("_items"))
    marked = F.transform("_items", lambda value, i: F.when(~value.eqNullSafe(F.get("_items", i - 1)), i))
    begun = ordered.withColumn("_starts", F.filter(marked, lambda i: i.isNotNull()))
    end = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_items"))
    counted = F.transform("_starts", lambda at, k: F.struct(F.get("_items", at).alias(item), (end(k) - at).cast("long").alias(count)))
    return begun.select(*keep, F.inline(counted))


def expand_copies(groups: DataFrame, copies_col: str = "copies", copy_col: str = "copy_no", chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy, numbered 0 to copies - 1, from rows with a count.

    Copies are made in chunks that are spread over tasks, so no task emits an unbounded group.
    """
    copies, start = F.col(copies_col), F.col("_start")
    chunks = groups.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(chunk).cast("long"))))
    numbers = F.sequence(start, F.least(copies, start + chunk) - 1)
    return chunks.repartition("_start").withColumn(copy_col, F.explode(numbers)).drop("_start")


def _quantile_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(column, probabilities, 1.0 / (4 * buckets)) if buckets > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})
    if not inner:
        inner = [0.0]
    return [-math.inf, *inner, math.inf]


def with_global_offsets(
    df: DataFrame,
    order: Sequence[str],
    weight_col: str | None = None,
    offset_col: str = "offset",
    rows: int | None = None,
) -> DataFrame:
    """Add ``offset_col``: the total weight of all rows that sort strictly before each row.

    ``order`` must be unique per row and its first column numeric; weights
    default to 1, so the offset is then the 0-based global row number. The
    table is bucketed at approximate quantiles of the first order column;
    offsets of buckets come from a table with one row per bucket, and a
    window within each bucket finishes the count.
    """
    if rows is None:
        rows = df.count()
    buckets = max(1, math.ceil(rows / ROWS_PER_BUCKET))
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    keyed = df.withColumn("_ord", F.col(order[0]).cast("double"))
    splits = _quantile_splits(keyed, "_ord", buckets)
    bucketed = Bucketizer(splits=splits, inputCol="_ord", outputCol="_bucket").transform(keyed).drop("_ord")
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_bucket_weight"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = per_bucket.select(
        "_bucket", F.coalesce(F.sum("_bucket_weight").over(before), F.lit(0)).cast("long").alias("_bucket_offset")
    )
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # bucket_offsets has one row per bucket, at most len(splits) - 1 rows.
    return (
        bucketed.join(F.broadcast(bucket_offsets), "_bucket")
        .withColumn(offset_col, (F.col("_bucket_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0))).cast("long"))
        .drop("_bucket", "_bucket_offset")
    )
