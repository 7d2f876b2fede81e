"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protocol buffer with the pieces and their scores, and the
normaliser's settings. From these a tokenizer is rebuilt: normaliser, blank
marker, unigram scores or ranked merges, and byte fallback. Ids of every
distinct word are compared with SentencePiece's own; where they differ, the
text is marked.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from veracity.llm.word_ids import Words, concatenated, give_back_memory, in_groups, text_slices

BLANK = "▁"
# New words are encoded in batches of texts of so many words each; both numbers bound a batch's memory.
WORDS_PER_TEXT = 1000
TEXTS_PER_BATCH = 8
# Text bytes that are encoded at once.
SLICE_BYTES = 3_000_000
# In such texts, ids are not those of the words in turn: blanks at an end or side by side, their marker, or nothing at all.
BLANKS_COUNT = f"^$|^ | $|  |{BLANK}|\\x00"
UNIGRAM, BPE = 1, 2
THREADS = 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(number, value)`` of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


class PieceModel:
    """What a SentencePiece model file says: pieces, model type and normaliser settings."""

    def __init__(self, content: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        self.kind, self.byte_fallback = UNIGRAM, False
        self.char_map, self.opening_blank, self.single_blanks = b"", True, True
        for number, value in _fields(content):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                self.kind, self.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                normaliser = dict(_fields(value))
                self.char_map = normaliser.get(2, b"")
                self.opening_blank, self.single_blanks = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))

    @property
    def unknown_id(self) -> int:
        return next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)

    def words_stand_alone(self) -> bool:
        """Whether no piece spans the end of a word, so that words can be encoded one by one."""
        plain = not self.char_map and not self.single_blanks and self.opening_blank
        return plain and not any(BLANK in piece.lstrip(BLANK) for piece, _, kind in self.pieces if kind != BYTE)

    def merges(self) -> list[tuple[str, str]]:
        """All pairs of pieces that form a piece, best-scored result first."""
        usable = {piece: score for piece, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        ranked = sorted(usable, key=usable.get, reverse=True)
        return [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]

    def tokenizer(self):
        """The same model in the tokenizers library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        if self.kind == BPE:
            ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
            unknown = self.pieces[self.unknown_id][0]
            model = models.BPE(ids, self.merges(), unk_token=unknown, fuse_unk=True, byte_fallback=self.byte_fallback)
        elif self.kind == UNIGRAM:
            scores = [(piece, score) for piece, score, _ in self.pieces]
            model = models.Unigram(scores, self.unknown_id, self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        if self.single_blanks:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(BLANK)] if self.opening_blank else []
        made = Tokenizer(model)
        made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
        if self.words_stand_alone():
            made.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}+[^{BLANK}]*"), "isolated")
        ends = [decoders.Strip(" ", 1, 0)] if self.opening_blank else []
        made.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
        return made


class Coded(NamedTuple):
    """Ids of some texts in turn and their number in each, and which texts have wrong ids or don't come back."""

    ids: np.ndarray
    counts: np.ndarray
    differs: np.ndarray
    lost: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Coded:
        return cls(*concatenated(lists), np.zeros(len(lists), bool), np.zeros(len(lists), bool))

    @classmethod
    def joined(cls, parts: list[Coded]) -> Coded:
        return cls(*map(np.concatenate, zip(*parts)))

    def apart(self) -> list[np.ndarray]:
        """The ids of each text."""
        ends = np.cumsum(self.counts)
        return [self.ids[start:end] for start, end in zip(ends - self.counts, ends)]

    def as_rows(self) -> pa.Array:
        """A struct ``(ids, parity, restored)`` for each text."""
        bounds = np.concatenate(([0], np.cumsum(self.counts))).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.ids.view(np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array(~self.differs), pa.array(~self.lost)], ["ids", "parity", "restored"])


class PieceCodec:
    """Encodes and decodes whole texts, with every distinct word's ids checked against SentencePiece."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = PieceModel(content)
        self._tokenizer, self._by_word = model.tokenizer(), model.words_stand_alone()
        self._own = SentencePieceProcessor(model_proto=content)
        self._opens_word = np.array([piece.startswith(BLANK) for piece, _, _ in model.pieces])
        self._strings = [self._piece_bytes(piece, kind) for piece, _, kind in model.pieces]
        self._opening_blank = model.opening_blank

    @staticmethod
    def _piece_bytes(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == UNKNOWN:
            return " ⁇ ".encode()
        return b"" if kind == CONTROL else piece.replace(BLANK, " ").encode()

    def _whole(self, texts: list[str]) -> Coded:
        """Texts encoded as they are; the tokenizers library spreads a batch over its threads."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        differs = np.array([a != b for a, b in zip(found, self._own.encode(texts, num_threads=1))], bool)
        ids, counts = concatenated(found)
        lost = np.array([self.decode(np.array(i, int)) != text for i, text in zip(found, texts)], bool)
        return Coded(ids, counts, differs, lost)

    def _words(self, words: list[str]) -> Coded:
        """Words from few texts: only a word's first piece begins with the blank marker."""
        groups = [words[at : at + WORDS_PER_TEXT] for at in range(0, len(words), WORDS_PER_TEXT)]
        found = [Coded.of([])]
        for at in range(0, len(groups), TEXTS_PER_BATCH):
            batch = groups[at : at + TEXTS_PER_BATCH]
            coded = self._whole([" ".join(group) for group in batch])
            for group, ids, wrong in zip(batch, coded.apart(), coded.differs | coded.lost):
                starts = np.flatnonzero(self._opens_word[ids])
                if wrong or len(starts) != len(group):
                    found.append(self._whole(group))
                else:
                    none = np.zeros(len(group), bool)
                    found.append(Coded(ids, np.diff(np.append(starts, len(ids))), none, none))
        return Coded.joined(found)

    def encode(self, texts: pa.Array) -> Coded:
        """The ids of each text by the rebuilt tokenizer, and where they differ from SentencePiece's or lose text."""
        found = [Coded.of([])]
        for whole, group in in_groups(texts, pc.match_substring_regex(texts, BLANKS_COUNT)):
            if self._by_word and not whole:
                words = Words(group, " ")
                coded = self._words(words.distinct.to_pylist())
                wrong = [words.per_text(flags) > 0 for flags in (coded.differs, coded.lost)]
                found.append(Coded(*words.ids(coded.ids, coded.counts), *wrong))
            else:
                found.append(self._whole(group.to_pylist()))
        return Coded.joined(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._strings.__getitem__, ids.tolist()))
        return text[self._opening_blank and text[:1] == b" " :].decode("utf-8", "replace")


@cache
def piece_codec(content: bytes) -> PieceCodec:
    """One codec per worker process; batches are encoded on ``THREADS`` threads of each."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    return PieceCodec(content)


def encoded_pieces(text: Column, model: bytes) -> Column:
    """``(ids, parity, restored)`` of ``text`` under the model file's content.

    ``ids`` come from the tokenizers library. ``parity``: SentencePiece gives
    the same. ``restored``: decoding them gives the text back. Null and empty
    texts have no ids and count as both.
    """

    @F.arrow_udf("ids array<int>, parity boolean, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model)
        for batch in batches:
            parts = [codec.encode(texts).as_rows() for _, texts in text_slices(batch, SLICE_BYTES)]
            yield pa.concat_arrays([Coded.of([]).as_rows(), *parts])
            give_back_memory()

    return encode(text)


def decoded_pieces(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda ids: None if ids is None else piece_codec(model).decode(np.asarray(ids)))

    return decode(ids)
