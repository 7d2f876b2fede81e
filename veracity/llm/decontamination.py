"""Find benchmark items in documents, exact or with a few edits.

An item of ``n`` characters may differ from its copy by up to
``max_edit_rate * n`` edits. Cut into one piece more than that budget, at
least one piece must then occur unchanged (the pigeonhole principle). One
Aho-Corasick pass finds all pieces of all items in a text. Around each hit, a
bit-parallel edit distance (Myers) decides. The same principle holds for any
run of pieces, so the run of two or three around a hit is compared first, and
chance hits end there.

Documents are scanned where they are, without a shuffle. The benchmark goes to
every task in blocks of about ``BLOCK_CHARS`` characters, and the documents are
read once for each block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDIT_RATE = 0.1
BLOCK_CHARS = 4_000_000
LEAK_TYPE = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def comparable(text: str) -> str:
    """``text`` in lower case with each white-space character as a blank; offsets stay."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lowered.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\xa0", " ")


def piece_cuts(length: int, budget: int) -> list[int]:
    """Where an item of ``length`` characters is cut into ``budget + 1`` nearly equal pieces."""
    return [length * i // (budget + 1) for i in range(budget + 2)]


def runs_around(piece: int, pieces: int) -> list[tuple[int, int]]:
    """Runs of pieces ``(first, end)`` around ``piece``, from the smallest to all, by repeated halving.

    If an item matches within its budget of ``pieces - 1`` edits, then for some
    piece each of these runs matches with fewer edits than it has pieces.
    """
    first, end, runs = 0, pieces, []
    while end - first > 1:
        runs.append((first, end))
        middle = (first + end) // 2
        first, end = (first, middle) if piece < middle else (middle, end)
    return runs[::-1] or [(0, 1)]


def closest_end(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance from ``pattern`` to a part of ``text``, and the first end where it occurs.

    The part may start anywhere, or only at the start of ``text`` if ``anchored``.
    """
    masks: dict[str, int] = defaultdict(int)
    for row, char in enumerate(pattern):
        masks[char] |= 1 << row
    full, top, carry = (1 << len(pattern)) - 1, 1 << len(pattern) - 1, int(anchored)
    up, down, distance = full, 0, len(pattern)
    best, best_end = distance, 0
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full | carry, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best:
            best, best_end = distance, end
    return best, best_end


class BenchmarkIndex:
    """The pieces of a block of benchmark items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], max_edit_rate: float = MAX_EDIT_RATE):
        self.items = [(item_id, comparable(text).strip()) for item_id, text in items if text and text.strip()]
        self.max_edit_rate = max_edit_rate
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _pieces(self):
        if self._automaton is None:
            import ahocorasick

            places = defaultdict(list)
            for number, (_, item) in enumerate(self.items):
                cuts = piece_cuts(len(item), int(len(item) * self.max_edit_rate))
                for piece in range(len(cuts) - 1):
                    runs = [(cuts[a], cuts[b], b - a - 1) for a, b in runs_around(piece, len(cuts) - 1)]
                    places[item[cuts[piece] : cuts[piece + 1]]].append((number, cuts[piece], runs))
            self._automaton = ahocorasick.Automaton()
            for piece, found in places.items():
                self._automaton.add_word(piece, (len(piece), found))
            self._automaton.make_automaton()
        return self._automaton

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of every item in ``text``, in order of position.

        Copies of one item that overlap are reported once.
        """
        if not text or not self.items:
            return []
        text = comparable(text)
        found, done = [], defaultdict(int)
        for last, (length, places) in self._pieces().iter(text):
            for number, offset, runs in places:
                if last < done[number]:
                    continue
                item_id, item = self.items[number]
                start = last + 1 - length - offset
                for a, b, budget in runs:
                    low = max(done[number], start + a - budget)
                    window = text[low : max(0, start + b + budget)]
                    edits, end = closest_end(item[a:b], window)
                    if edits > budget:
                        break
                else:
                    _, back = closest_end(item[::-1], window[:end][::-1], anchored=True)
                    found.append((item_id, low + end - back, low + end, edits))
                    done[number] = low + end
        return sorted(found, key=lambda leak: leak[1:])


def benchmark_blocks(benchmark: DataFrame, max_edit_rate: float = MAX_EDIT_RATE) -> Iterator[BenchmarkIndex]:
    """``benchmark (item_id, text)`` in blocks that fit into every task; blank items are left out."""
    items = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([tuple(row) for row in rows], max_edit_rate)


def leaks_in(text: Column, index: BenchmarkIndex) -> Column:
    """The leaked items of ``text`` as an array; empty for null and empty texts."""

    @F.pandas_udf(LEAK_TYPE)
    def search(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "end", "edits")
        return texts.map(lambda t: [dict(zip(names, leak)) for leak in index.leaks(t)])

    return search(text)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, max_edit_rate: float = MAX_EDIT_RATE) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark item found in ``documents``.

    Offsets count code points of the text, ``end`` exclusive. Documents
    without a leak have no row; an empty benchmark gives an empty result.
    Repeated rows and repeated items are each reported.
    """
    found = None
    for index in benchmark_blocks(benchmark, max_edit_rate):
        leaks = documents.select("doc_id", F.explode(leaks_in(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edit_rate: float = MAX_EDIT_RATE) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark, max_edit_rate):
        documents = documents.where(F.size(leaks_in(F.col("text"), index)) == 0)
    return documents
