"""Remove lines and long passages that already occurred earlier in the corpus.

Every line is normalised (case and white space) and hashed. Per digest, the
occurrence with the smallest ``(doc_id, start)`` stays; all others are cut out
of their texts, and their original offsets are returned. Inside the document
where it first occurs, a line may come again as a refrain or a list entry. There
it goes only if the lines around it are repeated with it.

A passage may also recur inside lines that differ as a whole. Long lines are
therefore cut into pieces of a few words, at places that depend only on the
words nearby. Each run of pieces with ``PASSAGE_WORDS`` words or more is
hashed like a line, so a shared passage gives the same digests wherever it
stands. A few words at its edges can stay.

Most digests occur only once. A first pass counts them, and those that come
again are marked in a bitmap of fixed size. The second pass hands on only
lines and passages whose digest is marked there. The bitmap can let others
through, which costs time but changes nothing, since the digests that it lets
through are then grouped exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.word_ids import give_back_memory, text_slices

PASSAGE_WORDS = 20
# A piece ends where a hash of two words is lowest among those of so many places to either side.
PIECE_REACH = 2
# Text bytes that are hashed at once.
SLICE_BYTES = 1_000_000
# The bitmap of repeated digests has 2^27 bits (16 MB), in parts that tasks fill on their own.
BITMAP_BITS, BITMAP_PARTS_BITS = 27, 6
UNIT_TYPES = "doc_id long, version long, start int, end int, digest long, check long, repeats_form boolean"
BLANKS = re.compile(r"[^\S\r\n]*")

BREAK, SPACE = 1, 2
# What each byte is: line breaks, other white space, or part of a word.
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[[*b"\r\n"]], BYTE_KINDS[[*b" \t\v\f\x1c\x1d\x1e\x1f"]] = BREAK, SPACE
# Odd factors whose powers weigh the words of a line; two digests of 64 bits each.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread evenly."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class RunDigests:
    """Two 64-bit digests of any run of consecutive hashes, the same wherever it stands.

    A run's digest is its hashes' sum weighed by powers of an odd factor. Running
    sums give it for any place, and a power of the factor's inverse takes the place out.
    """

    def __init__(self, hashes: list[np.ndarray]):
        self._halves = []
        for factor, own in zip(FACTORS, hashes):
            powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(own), base, np.uint64)), dtype=np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(own * powers(factor)[:-1], dtype=np.uint64))
            self._halves.append((sums, powers(pow(factor, -1, 1 << 64))))

    def of(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Both digests of each run from ``first`` up to ``last``."""
        return [(sums[last] - sums[first]) * undo[first] + (last - first).astype(np.uint64) for sums, undo in self._halves]


class Words:
    """All words of some texts with their places; ``digests(first, last)`` names any run of words by its content."""

    def __init__(self, texts: pa.Array):
        lowered = pc.utf8_lower(texts)
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(lowered), dtype=np.int64)))
        octets, text_starts = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[: bounds[-1]], bounds[:-1]
        kinds = BYTE_KINDS[octets]
        opens = kinds == 0
        # A word ends at white space and at the end of its text.
        before = np.concatenate(([False], opens[:-1]))[: len(opens)]
        before[text_starts[text_starts < len(opens)]] = False
        starts = np.flatnonzero(opens & ~before)
        closes = np.append(~opens, True)
        closes[text_starts] = True
        gaps = np.flatnonzero(closes)
        ends = gaps[np.searchsorted(gaps, starts, "right")]
        self.count = len(starts)
        self.text = np.searchsorted(text_starts, starts, "right") - 1
        breaks = np.cumsum(np.append(kinds == BREAK, False))
        # Words in the same line of the same text follow each other without a break.
        fresh = np.ones(self.count, bool)
        fresh[1:] = (np.diff(self.text) > 0) | (np.diff(breaks[starts]) > 0)
        self.line_starts = np.flatnonzero(fresh)
        self.line_ends = np.append(self.line_starts, self.count)[1:]
        # Offsets in code points count the bytes that begin a character.
        points = np.concatenate(([0], np.cumsum(octets & 0xC0 != 0x80)))
        text_points = points[text_starts][self.text]
        self.start, self.end = points[starts] - text_points, points[ends] - text_points
        letters = [mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(factor)) for factor in FACTORS]
        self.hashes = [mixed(half) for half in RunDigests([own[octets] for own in letters]).of(starts, ends)]
        self.digests = RunDigests(self.hashes).of

    def piece_ends(self) -> np.ndarray:
        """Numbers of words before which a piece begins or ends; the lines' own bounds are among them."""
        marks = self.hashes[0].copy()
        marks[1:] += self.hashes[0][:-1] * np.uint64(31)
        marks = marks * np.uint64(FACTORS[0]) >> np.uint64(24)
        # The first word of a line has no word before it.
        marks[self.line_starts] = self.hashes[0][self.line_starts] >> np.uint64(24)
        lowest = np.ones(self.count, bool)
        line = np.repeat(np.arange(len(self.line_starts)), self.line_ends - self.line_starts)
        for reach in range(1, PIECE_REACH + 1):
            near = line[reach:] == line[:-reach]
            lowest[reach:] &= ~near | (marks[reach:] <= marks[:-reach])
            lowest[:-reach] &= ~near | (marks[:-reach] <= marks[reach:])
        ends = np.zeros(self.count + 1, bool)
        ends[1:] = lowest
        ends[self.line_starts] = ends[self.line_ends] = True
        return np.flatnonzero(ends)


def line_units(words: Words) -> tuple[np.ndarray, ...]:
    """``(first, last, repeats_form)`` of every line that is not blank.

    ``repeats_form`` marks lines that had stood between the same two lines before in their text.
    """
    first, last = words.line_starts, words.line_ends
    digest = words.digests(first, last)[0]
    text = words.text[first]
    new = np.append(True, np.diff(text) > 0)[: len(text)]
    above = np.where(new, 0, np.roll(digest, 1))
    below = np.where(np.append(new[1:], True)[: len(text)], 0, np.roll(digest, -1))
    around = pd.DataFrame({"text": text, "above": above, "line": digest, "below": below})
    return first, last, around.duplicated().to_numpy()


def passage_units(words: Words) -> tuple[np.ndarray, ...]:
    """``(first, last, True)`` of every shortest run of pieces with ``PASSAGE_WORDS`` words within a longer line."""
    cuts = words.piece_ends()
    reach = np.searchsorted(cuts, cuts + PASSAGE_WORDS)
    first, last = cuts[reach < len(cuts)], cuts[reach[reach < len(cuts)]]
    line = np.searchsorted(words.line_starts, first, "right") - 1
    start, end = words.line_starts[line], words.line_ends[line]
    inside = (last <= end) & (end - start > PASSAGE_WORDS)
    return first[inside], last[inside], np.ones(inside.sum(), bool)


def units(ids: list[pa.Array], texts: pa.Array) -> pa.RecordBatch:
    """Lines and passages of some texts, as in ``UNIT_TYPES``; ``ids`` are the columns that name a text."""
    words = Words(texts)
    first, last, repeats_form = map(np.concatenate, zip(line_units(words), passage_units(words)))
    digest, check = words.digests(first, last)
    text = pa.array(words.text[first])
    columns = [*(column.take(text) for column in ids), words.start[first].astype(np.int32), words.end[last - 1].astype(np.int32)]
    names = [field.split()[0] for field in UNIT_TYPES.split(", ")]
    return pa.RecordBatch.from_arrays([*map(pa.array, [*columns, digest.view(np.int64), check.view(np.int64), repeats_form])], names)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], pa.Array]]:
    """The columns before the text, and the texts, in parts of about ``SLICE_BYTES``."""
    for batch in batches:
        *ids, texts = batch.columns
        for start, part in text_slices(texts, SLICE_BYTES):
            yield [column[start : start + len(part)] for column in ids], part
        give_back_memory()


def _repeated_digests(documents: DataFrame) -> np.ndarray:
    """A bitmap, as bytes, in which the digests that occur more than once are set."""

    def digests(batches):
        for ids, texts in _slices(batches):
            yield units(ids, texts).select(["digest"])

    part_bytes = 1 << BITMAP_BITS - BITMAP_PARTS_BITS - 3

    def fill(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = np.asarray(batch.column(0)).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            for part in np.unique(bits // (8 * part_bytes)).tolist():
                own = bits[bits // (8 * part_bytes) == part] % (8 * part_bytes)
                at = parts.setdefault(part, np.zeros(part_bytes, np.uint8))
                np.bitwise_or.at(at, own // 8, (1 << own % 8).astype(np.uint8))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(list(parts)), pa.array([p.tobytes() for p in parts.values()])], ["part", "bits"])

    again = documents.mapInArrow(digests, "digest long").groupBy("digest").count().where("count > 1").select("digest")
    # Digests of one part of the bitmap meet in one task, so the driver gets each part once.
    by_part = again.repartition(F.shiftrightunsigned("digest", 64 - BITMAP_PARTS_BITS))
    bitmap = np.zeros(part_bytes << BITMAP_PARTS_BITS, np.uint8)
    for part, bits in by_part.mapInArrow(fill, "part long, bits binary").toLocalIterator():
        bitmap[part * part_bytes : (part + 1) * part_bytes] |= np.frombuffer(bits, np.uint8)
    return bitmap


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, version, start, end, first_doc_id, first_start)`` for every line or passage but the earliest of its kind.

    Passages can overlap each other and lie in repeated lines. Rows with a null
    id or text have none. All rows with one id count as one document;
    ``version``, a hash of the text, tells to which of its texts the offsets belong.
    """
    known = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    bitmap = documents.sparkSession.sparkContext.broadcast(_repeated_digests(known))

    def candidates(batches):
        for ids, texts in _slices(batches):
            found = units(ids, texts)
            bits = np.asarray(found["digest"]).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            yield found.filter(pa.array(bitmap.value[bits // 8] >> (bits % 8).astype(np.uint8) & 1 > 0))

    found = known.mapInArrow(candidates, UNIT_TYPES)
    place = F.struct("doc_id", "start", "end")
    firsts = found.groupBy("digest", "check").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    # In its own document, a passage cannot repeat itself before it has ended.
    later = found.join(firsts.drop("places"), ["digest", "check"]).where(
        "first.doc_id < doc_id OR first.doc_id = doc_id AND first.end <= start AND repeats_form"
    )
    return later.select("doc_id", "version", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def joined_spans(text: str, rows: list[dict]) -> list[dict]:
    """``rows`` in order, with those that overlap or have only blanks between them joined within each line."""
    joined = []
    for row in sorted(rows, key=lambda row: (row["start"], -row["end"])):
        if joined and row["start"] <= BLANKS.match(text, joined[-1]["end"]).end():
            joined[-1]["end"] = max(joined[-1]["end"], row["end"])
            first = min(joined[-1], row, key=lambda r: (r["first_doc_id"], r["first_start"]))
            joined[-1] |= {name: first[name] for name in ("first_doc_id", "first_start")}
        else:
            joined.append(dict(row))
    return joined


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans.

    A whole line goes with the line break behind it (or before it, at the
    end), and a part of a line with the blanks on one side.
    """
    kept, at = [], 0
    for start, end in sorted(spans):
        before, after = text[at:start], BLANKS.match(text, end).end()
        closes = after == len(text) or text[after] in "\r\n"
        trimmed = before.rstrip(" \t") if closes else before
        if closes and (trimmed[-1:] in ("\r", "\n") or not trimmed and (at == 0 or text[at - 1] in "\r\n")):
            after += 2 if text[after : after + 2] == "\r\n" else 1
        kept.append(trimmed)
        at = after
    rest = text[at:]
    return "".join(kept) + rest if rest else "".join(kept).rstrip("\r\n")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents that lose a line or passage: ``(doc_id, text, removed)``.

    ``text`` is what remains. ``removed`` lists the cut lines and passages in
    order, with their offsets in the original text and the place where the
    occurrence that stays begins. Passages that touch are listed as one, with
    the earliest place. All other documents are unchanged and have no row.
    """

    @F.pandas_udf("text string, removed array<struct<start:int,end:int,first_doc_id:long,first_start:int>>")
    def remaining(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        spans = [joined_spans(text, rows) for text, rows in zip(texts, removed)]
        left = [cut_out(text, [(row["start"], row["end"]) for row in rows]) for text, rows in zip(texts, spans)]
        return pd.DataFrame({"text": pd.Series(left, dtype=object), "removed": pd.Series(spans, dtype=object)})

    place = F.struct("start", "end", "first_doc_id", "first_start")
    removed = repeated_lines(documents).groupBy("doc_id", "version").agg(F.collect_set(place).alias("removed"))
    changed = documents.select("doc_id", F.xxhash64("text").alias("version"), "text").join(removed, ["doc_id", "version"])
    return changed.select("doc_id", remaining("text", "removed").alias("left")).select("doc_id", "left.*")
