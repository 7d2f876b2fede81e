"""Write the token ids of documents to packed binary files, and read them back.

Layout of a file, little-endian:

* the magic ``TOKIDS01``;
* 64-bit Simple-8b words (see ``simple8b``), one block after another; a block
  holds one document's ids and starts at a word boundary;
* four columns with one entry per document: id (int64), whether the id is
  known (uint8), number of ids (int64), offset of its first word (int64);
* the number of documents and of words (two int64).

Files hold consecutive ranges of ``doc_id``, so a reader finds the global
position of any document from the sizes of the files before it. A task writes
each file under a name of its own and reports it when complete. A repeated
task therefore leaves at most an unlisted file, never a torn or double one.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.llm import simple8b
from veracity.llm.ordering import range_number, range_starts
from veracity.llm.word_ids import ID_BYTES, Words, concatenated, gathered, give_back_memory, in_groups, text_slices

MAGIC = b"TOKIDS01"
# Text bytes that go into one file.
FILE_TEXT_BYTES = 16_000_000
# Text bytes that are encoded and packed at once.
SLICE_BYTES = 4_000_000
# Ids that a reader hands on at once.
READ_IDS = 1_000_000
FILES_SCHEMA = "part int, path string, documents long, ids long"

# Characters that Python's split() takes for white space and Unicode does not.
_ODD_SPACES = "[\x1c-\x1f]"
_PROBE = "One word, two words: it's 3 o'clock—été!"
_LETTERS = ["word", "a", "thequickbrownfoxjumpsoverthelazydog", "zyx"]
# A word of its own between words that are encoded in one call.
_MARK = "\x01"
_WORDS_PER_CALL = 1000
_CALLS_AT_ONCE = 32
# Punctuation that often follows a word.
_TAILS = ".,;:!?)%&$"


class TextEncoder:
    """Encodes whole texts with a tokenizer file's content.

    If the tokenizer drops white space, texts are encoded by word. If it also
    parts letters from punctuation, each run of letters is encoded once for all
    the punctuation that follows it.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._mark_ids = self._encode([_MARK])[0]
        self._by_word = sum(self._encode(_PROBE.split()), []) == self._encode([_PROBE.replace(" ", " \n ")])[0]
        parted, joined = self._encode(["word", *_TAILS]), self._encode([f"word{tail}" for tail in _TAILS])
        self._parts_tails = joined == [parted[0] + tail for tail in parted[1:]]
        # Lower-case ASCII letters pass the tokenizer's own preparation unchanged, so its model can take them directly.
        self._plain = Tokenizer.from_str(tokenizer_json)
        self._plain.normalizer, self._plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        if self._encode(_LETTERS, self._plain) != self._encode(_LETTERS):
            self._plain = self._tokenizer
        self._ignores_case = self._encode([word.upper() for word in _LETTERS]) == self._encode(_LETTERS)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str], tokenizer=None) -> list[list[int]]:
        return [e.ids for e in (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of ids of each."""
        if not self._parts_tails:
            return self._encode_marked(words.to_pylist())
        # Words fall into letters and a tail. The ids of each distinct part are looked up by number.
        stems = pc.utf8_rtrim(words, _TAILS)
        stems = pc.if_else(pc.utf8_is_alpha(stems), stems, "")
        tail_numbers, tails = np.zeros(len(words), np.int64), {"": 0}
        with_tail = np.flatnonzero(pc.not_equal(pc.binary_length(words), pc.binary_length(stems)))
        parts = zip(words.take(pa.array(with_tail)).to_pylist(), stems.take(pa.array(with_tail)).to_pylist())
        tail_numbers[with_tail] = [tails.setdefault(word[len(stem) :], len(tails)) for word, stem in parts]
        if self._ignores_case:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        stems = stems.dictionary_encode()
        plain = pc.and_(pc.string_is_ascii(stems.dictionary), pc.ascii_is_lower(stems.dictionary))
        found = [
            self._encode_letters(stems.dictionary.filter(plain).to_pylist(), self._plain),
            self._encode_letters(stems.dictionary.filter(pc.invert(plain)).to_pylist()),
            self._encode_marked(list(tails)),
        ]
        ids, counts = (np.concatenate(column) for column in zip(*found))
        place = np.empty(len(plain), np.int64)
        place[np.argsort(~np.asarray(plain), kind="stable")] = np.arange(len(plain))
        wanted = np.column_stack((place[stems.indices], tail_numbers + len(plain))).ravel()
        return gathered(ids, counts, wanted), counts[wanted].reshape(-1, 2).sum(axis=1)

    def _encode_letters(self, words: list[str], tokenizer=None) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_words``, for words of letters, from few calls: the ids that close a word cut the result."""
        found = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        calls = [words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)]
        for at in range(0, len(calls), _CALLS_AT_ONCE):
            some = calls[at : at + _CALLS_AT_ONCE]
            for call, ids in zip(some, self._encode([" ".join(call) for call in some], tokenizer)):
                ids = np.array(ids, np.uint32)
                ends = np.flatnonzero(self._closes_word[ids]) + 1
                # Every word closes at least once, so equal numbers mean that each closes once.
                known = len(ends) == len(call) and "" not in call
                found.append((ids, np.diff(ends, prepend=0)) if known else self._encode_marked(call))
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_words``, for any words, from few calls: words are joined by a mark and its id cuts the result."""
        if len(self._mark_ids) != 1 or any(_MARK in word for word in words):
            return concatenated(self._encode(words))
        found = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for at in range(0, len(words), _WORDS_PER_CALL):
            ids = np.array(self._encode([f" {_MARK} ".join([*words[at : at + _WORDS_PER_CALL], ""])])[0], np.uint32)
            marks = np.flatnonzero(ids == self._mark_ids[0])
            found.append((np.delete(ids, marks), np.diff(marks, prepend=-1) - 1))
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the number of ids of each."""
        found = [concatenated([])]
        for whole, group in in_groups(texts, pc.match_substring_regex(texts, _ODD_SPACES)):
            if self._by_word and not whole:
                words = Words(group)
                found.append(words.ids(*self._encode_words(words.distinct)))
            else:
                found.append(concatenated(self._encode(group.to_pylist())))
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)


@cache
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process. Spark runs one worker per core, so the library's own threads would only compete."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def _file_system(uri: str):
    """The file system of ``uri`` and the path in it, for anything that pyarrow.fs can open."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def file_bytes(doc_ids: list[int | None], packed: list[bytes], counts: list[int]) -> bytes:
    """The content of one file."""
    words = np.array([len(p) // 8 for p in packed], "<i8")
    known = np.array([i is not None for i in doc_ids], np.uint8)
    ids = np.array([i or 0 for i in doc_ids], "<i8")
    columns = [ids, known, np.array(counts, "<i8"), np.cumsum(words) - words, np.array([len(ids), words.sum()], "<i8")]
    return MAGIC + b"".join(packed) + b"".join(c.tobytes() for c in columns)


def parse_file(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each document, in the order of the file."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    documents, words = np.frombuffer(content, "<i8", 2, len(content) - 16)
    values, first = simple8b.unpack(np.frombuffer(content, "<u8", words, len(MAGIC)))
    at = len(MAGIC) + 8 * int(words)
    ids = np.frombuffer(content, "<i8", documents, at)
    known = np.frombuffer(content, np.uint8, documents, at := at + 8 * int(documents))
    counts = np.frombuffer(content, "<i8", documents, at := at + int(documents))
    offsets = np.frombuffer(content, "<i8", documents, at + 8 * int(documents))
    for doc_id, is_known, count, start in zip(ids.tolist(), known, counts.tolist(), first[offsets].tolist()):
        yield (doc_id if is_known else None), values[start : start + count].astype("<u4")


def encoded(documents: DataFrame, tokenizer_json: str, end_id: int | None) -> DataFrame:
    """``(doc_id, packed, count)``: each text's ids, closed by ``end_id``, in Simple-8b words."""

    def encode(batches):
        encoder = text_encoder(tokenizer_json)
        for batch in batches:
            for start, texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, counts = encoder(texts)
                if end_id is not None:
                    ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                words, lengths = simple8b.pack(ids, counts)
                bounds = np.concatenate(([0], 8 * np.cumsum(lengths))).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(words)])
                doc_ids = batch.column(0)[start : start + len(texts)]
                yield pa.RecordBatch.from_arrays([doc_ids, packed, pa.array(counts)], ["doc_id", "packed", "count"])
            give_back_memory()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, packed binary, count long")


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode ``documents (doc_id, text)`` into token files under ``folder``; returns the list of files.

    Documents come in ascending ``doc_id``; null ids come first, and repeated
    ids stay, in the order of their packed ids. A null text counts as empty.
    An empty table gives no file. ``folder`` must be reachable from every
    executor. The result ``(part, path, documents, ids)`` has one row per
    file, in order of ``part``, and is already computed.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    starts = range_starts(documents, "doc_id", max(1, math.ceil(size / FILE_TEXT_BYTES)))

    def write(frames):
        part, rows = None, []
        for frame in frames:
            for row in frame.itertuples(index=False):
                if rows and row.part != part:
                    yield _write_file(folder, part, rows)
                    rows = []
                part = row.part
                rows.append((None if pd.isna(row.doc_id) else int(row.doc_id), row.packed, row.count_))
        if rows:
            yield _write_file(folder, part, rows)

    placed = encoded(documents, tokenizer_json, end_id).withColumn("part", range_number(F.col("doc_id"), starts))
    ordered = placed.repartition(max(1, len(starts)), "part").sortWithinPartitions("part", "doc_id", "packed")
    return ordered.select("part", "doc_id", "packed", F.col("count").alias("count_")).mapInPandas(write, FILES_SCHEMA).checkpoint()


def _write_file(folder: str, part: int, rows: list[tuple]) -> pd.DataFrame:
    doc_ids, packed, counts = zip(*rows)
    path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.tok"
    store, name = _file_system(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(file_bytes(list(doc_ids), list(packed), list(counts)))
    return pd.DataFrame({"part": [part], "path": [path], "documents": [len(rows)], "ids": [sum(counts)]})


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` from the list of files that ``write_token_files`` returned.

    ``start`` is the number of ids of all documents before this one; ``ids``
    holds unsigned 32-bit little-endian integers.
    """

    def read(frames):
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                store, name = _file_system(path)
                with store.open_input_file(name) as file:
                    content = file.read()
                rows, size = [], 0
                for doc_id, ids in parse_file(content):
                    rows.append((doc_id, start, ids.tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size >= READ_IDS:
                        yield _frame(rows)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows)

    # One row per file, so the running sum is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return placed.select("path", "start").repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    doc_ids, starts, ids = zip(*rows)
    return pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": starts, "ids": ids})
