"""Cut a table into consecutive ranges of an id column, with plain expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(table: DataFrame, column: str, parts: int) -> list[int]:
    """The first value of each of about ``parts`` ranges that hold similar numbers of rows.

    Only ``column`` is read and shuffled. The driver gets one value per range.
    Nulls are left out; a table without values has no ranges.
    """
    values = table.select(column).where(F.col(column).isNotNull()).repartitionByRange(parts, column)
    numbered = values.select(column, F.spark_partition_id().alias("part"))
    return sorted(row[1] for row in numbered.groupBy("part").agg(F.min(column)).collect())


def range_number(value: Column, starts: list[int]) -> Column:
    """The number of the range that holds ``value``; 0 for nulls and for values below the first start."""
    if len(starts) < 2:
        return F.lit(0)
    known, steps = F.lit(starts), [1 << bit for bit in range(len(starts).bit_length() - 1, -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda low, step: F.when(F.try_element_at(known, low + step + 1) <= value, low + step).otherwise(low),
    )
