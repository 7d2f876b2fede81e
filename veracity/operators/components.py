"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    below = links.groupBy(F.col("dst").alias("src")).agg(F.min("src").alias("low"))
    return links.join(below, "src", "left").select(F.coalesce("low", "src").alias("src"), "dst").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lows = links.groupBy("dst").agg(F.min("src").alias("low"))
    moved = links.join(lows, "dst").where("low < src").select(F.col("low").alias("src"), F.col("src").alias("dst"))
    return moved.unionByName(lows.select(F.col("low").alias("src"), "dst")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links (src, dst)``; ``root`` is the component's smallest node.

    Alternates two rewirings that keep components and never add links until
    every component is a star. Each step writes its links to the shared
    checkpoint folder, so a lost executor costs one step and plans stay short.
    """
    ordered = links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).where("src < dst")
    current = ordered.distinct().checkpoint()
    state = _state(current)
    while True:
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        before, state = state, _state(current)
        if before == state:
            return current.select(F.col("dst").alias("node"), F.col("src").alias("root")).unionByName(
                current.select(F.col("src").alias("node"), F.col("src").alias("root")).distinct()
            )
