"""Order-free fingerprints of texts that can be updated and compared.

A text is a multiset of paragraph pieces (paragraphs, cut at sentence ends).
Each piece gives a vector of ``WORDS`` words, each hashed with a seed of its own,
and the fingerprint is the sum of these vectors modulo 2^60. Hence:

* the order of the pieces doesn't matter, and equal texts have equal fingerprints;
* adding or removing a piece adds or subtracts its vector;
* a word holds three lanes that count pieces with a certain hash bit. Read as
  random signs, the difference of two fingerprints estimates how many pieces
  the texts do not share.

Everything is built from SQL functions and runs on the rows in place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.llm.ordering import range_number, range_starts

WORDS = 20
LANE_BITS = 20
LANES = 3
WORD_BITS = LANE_BITS * LANES
HEX_DIGITS = WORD_BITS // 4
PIECE_END = r"(?<=[.!?])\s+|[\r\n]+"
# Text bytes of one range of documents, which a task reads in order.
RANGE_BYTES = 32_000_000

_LANE = (1 << LANE_BITS) - 1
_LOWEST_BITS = sum(1 << LANE_BITS * lane for lane in range(LANES))
_WORD = (1 << WORD_BITS) - 1


def fingerprint(text: Column) -> Column:
    """The number of pieces of ``text``, then the summed words; all zero for null and blank texts."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END), lambda piece: piece != "")
    hashes = F.transform(pieces, lambda piece: F.xxhash64(piece))
    # The one-element array binds the hashes to a name, so that a text is split and hashed once.
    return F.flatten(F.transform(F.array(hashes), _summed))


def _summed(hashes: Column) -> Column:
    def word(seed: Column) -> Column:
        lanes = lambda h: F.xxhash64(seed, h).bitwiseAND(F.lit(_LOWEST_BITS))
        total = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + lanes(h))
        return total.bitwiseAND(F.lit(_WORD))

    return F.concat(F.array(F.size(hashes).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), word))


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' pieces together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_WORD)))


def taken_out(a: Column, b: Column) -> Column:
    """The fingerprint of ``a``'s pieces without those of ``b``, all of which must be in ``a``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_WORD)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hex digits."""
    return F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.lower(F.hex(word)), HEX_DIGITS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two texts have in common, from 0 to 1 (twice the shared over all pieces).

    Exactly 1 for equal fingerprints. Unrelated texts give 0 to about 0.2.
    """

    def signs(word: Column, lane: int, count: Column) -> Column:
        return 2 * F.shiftright(word, lane * LANE_BITS).bitwiseAND(F.lit(_LANE)) - count

    def squares(x: Column, y: Column) -> Column:
        pairs = [(signs(x, lane, a[0]).cast("double"), signs(y, lane, b[0]).cast("double")) for lane in range(LANES)]
        both = sum((s * s + t * t for s, t in pairs), F.lit(0.0))
        return F.struct(sum((s * t for s, t in pairs), F.lit(0.0)).alias("shared"), both.alias("both"))

    sums = F.aggregate(
        F.zip_with(F.slice(a, 2, WORDS), F.slice(b, 2, WORDS), squares),
        F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("both")),
        lambda total, s: F.struct((total["shared"] + s["shared"]).alias("shared"), (total["both"] + s["both"]).alias("both")),
        lambda total: F.greatest(F.lit(0.0), F.coalesce(F.try_divide(2 * total["shared"], total["both"]), F.lit(0.0))),
    )
    return F.when(a == b, 1.0).otherwise(F.least(sums, F.lit(1.0)))


def with_next(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, fingerprint, next_text, next_fingerprint)``: each text beside the one after it.

    Documents follow each other by ascending ``doc_id`` (equal ids by text),
    and after the last comes the first. Null ids have no place in this order
    and are left out. A null text counts as empty.

    Texts are shuffled once, by consecutive ranges of ids. The first document
    of a range also goes to the range before it, where it closes the order.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    starts = range_starts(documents, "doc_id", max(1, math.ceil(size / RANGE_BYTES)))
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = max(1, len(starts))
    number = range_number(F.col("doc_id"), starts)
    place = lambda part, borrowed: F.struct(part.cast("int").alias("part"), F.lit(borrowed).alias("borrowed"))
    placed = texts.withColumn("fingerprint", fingerprint(F.col("text"))).withColumn("number", number)
    opens = F.col("doc_id") == F.try_element_at(F.lit(starts or [0]), F.col("number") + 1)
    own, before = place(F.col("number"), False), place((F.col("number") + count - 1) % count, True)
    spread = placed.withColumn("place", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("place.part").orderBy("place.borrowed", "doc_id", "text")
    following = spread.select(
        "doc_id", "text", "fingerprint", "place.borrowed",
        F.lead("text").over(order).alias("next_text"), F.lead("fingerprint").over(order).alias("next_fingerprint"),
    )
    return following.where("NOT borrowed").drop("borrowed")
