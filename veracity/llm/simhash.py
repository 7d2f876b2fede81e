"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes the majority, bit by bit, of the hashes of its
word shingles. Two fingerprints are linked when they differ in at most
``max_distance`` bits, and linked documents form components.

Fingerprints that close also agree in most of their eight bytes: ``k``
differing bits touch at most ``k`` bytes, so at least ``8 - k`` byte
positions match. An inverted index on byte positions finds such pairs. The
shared positional bytes of each pair in a posting list are counted, pairs below
that minimum are dropped, and the bits of the others are compared.

Postings of single bytes would hold 1/256 of the corpus each. The bytes are
therefore taken in ``k + 2`` groups of neighbours. At most ``k`` groups can
differ, so any close pair shares two whole groups, and posting lists are keyed
by the values of two groups at once.

* Equal fingerprints collapse into one row before anything is compared, with
  map-side aggregation, so a text with any number of copies costs one row.
* A posting has 32 bits of key for two differing bits, so lists stay short.
* A list yields a spanning forest of its verified links, at most one row per
  member, never all pairs. Components stay the same.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.llm.word_ids import give_back_memory
from veracity.operators.components import connected_components

HASH_SEED = 42
BYTES = 8
# Shingles whose bits are unpacked at once.
VOTE_ROWS = 65_536


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no words.

    A-Z are lower-cased and words split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return _majority(np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    return _majority(np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count))


def _majority(hashes: np.ndarray) -> int:
    """Each bit that is set in over half of ``hashes``."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTE_ROWS):
        octets = hashes[at : at + VOTE_ROWS].astype(">u8").view(np.uint8).reshape(-1, BYTES)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of ``text`` as a long with the same 64 bits; 0 for null and blank texts."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        give_back_memory()
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def posting_keys(fingerprint: Column, max_distance: int) -> Column:
    """One struct ``(positions, shared)`` for each choice of two groups of byte positions.

    ``positions`` numbers the choice, and ``shared`` is the fingerprint with all other bytes cleared.
    """
    groups = np.array_split(np.arange(BYTES), max_distance + 2)
    postings = []
    for number, kept in enumerate(combinations(groups, 2)):
        mask = reduce(lambda bits, position: bits | 0xFF << 8 * int(position), np.concatenate(kept), 0)
        signed = mask - (1 << 64) if mask >> 63 else mask
        postings.append(F.struct(F.lit(number).alias("positions"), fingerprint.bitwiseAND(F.lit(signed)).alias("shared")))
    return F.array(*postings)


def shared_bytes(differing: np.ndarray) -> np.ndarray:
    """How many byte positions agree, for the differing bits of each pair."""
    return (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)


def spanning_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the members that differ in at most ``max_distance`` bits.

    Breadth-first: each newly reached member is compared with those not yet
    reached, so memory stays linear in the list. Pairs that share fewer than
    ``8 - max_distance`` positional bytes are dropped by their tally.
    """
    left = np.sort(members.view(np.uint64))
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differing = left ^ at
            near = shared_bytes(differing) >= BYTES - max_distance
            near[near] = np.bitwise_count(differing[near]) <= max_distance
            new = left[near]
            links += [(int(at), int(x)) for x in new]
            reached += list(new)
            left = left[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(src, dst)`` links that join all distinct ``fingerprint`` values within ``max_distance`` bits.

    The links connect exactly what all such pairs would connect.
    """
    if not 0 < max_distance < 4:
        raise ValueError("max_distance must be 1, 2 or 3")

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def verified(lists: pd.Series) -> pd.Series:
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        return lists.map(
            lambda m: [{"src": signed(a), "dst": signed(b)} for a, b in spanning_links(np.array(m, np.int64), max_distance)]
        )

    postings = fingerprints.select("fingerprint", F.explode(posting_keys(F.col("fingerprint"), max_distance)).alias("key"))
    lists = postings.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return lists.select(F.explode(verified("members")).alias("link")).select("link.src", "link.dst").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Only ``doc_id`` and ``text`` are read, so other columns cannot
    clash. Null and blank texts share fingerprint 0. Repeated rows stay and
    get the same component; rows with a null ``doc_id`` stay and do not lend
    their component an id. An empty table gives an empty result.
    """
    hashed = documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    # The texts are read and hashed once; what follows reads 16 bytes per document.
    hashed = hashed.checkpoint()
    classes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    # Few fingerprints have links; each of the others is its own component.
    rooted = classes.join(members.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(roots, "root").select("fingerprint", "component_id")
    # A fingerprint may stand for a third of all rows; the left join lets Spark split such a partition.
    return hashed.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
