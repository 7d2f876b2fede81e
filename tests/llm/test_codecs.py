"""Packed integers, token files, SentencePiece and page rendering: exact round trips and small cases."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veracity.llm import piece_codec, simple8b, token_files
from veracity.llm.page_text import visible_text

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [None, "", " ", "a\x1cb c", "Two  blanks\n and don't stop", "<|endoftext|> é ь 日本語 \U0001f600", "word " * 3000, "\x01 mark \x01x", "▁ a\0b"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 70_000), st.integers(0, 2**64 - 1), st.integers(0, 1)), max_size=150), max_size=5))
def test_packed_blocks_come_back(blocks):
    lengths = np.array([len(b) for b in blocks], int)
    words, used = simple8b.pack(np.array(sum(blocks, []), np.uint64), lengths)
    values, first = simple8b.unpack(words)
    starts = np.cumsum(used) - used
    assert [values[first[at] : first[at] + n].tolist() for at, n in zip(starts, lengths)] == blocks


def test_token_files_hold_every_text_in_order(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 4000)
    tokenizer = (TOKENIZERS / "word_bpe_49k.json").read_text()
    own = Tokenizer.from_str(tokenizer)
    rows = [(100 - 7 * i, text) for i, text in enumerate(TEXTS)] + [(None, "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    files = token_files.write_token_files(docs, tokenizer, tempfile.mkdtemp(prefix="token-files-"), 2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert files.count() > 1
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), tokenizer, tempfile.mkdtemp(), 2)).count() == 0


def test_pieces_equal_sentencepiece_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    own = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").withColumn("c", piece_codec.encoded_pieces(F.col("text"), model))
    for row in docs.withColumn("back", piece_codec.decoded_pieces(F.col("c.ids"), model)).collect():
        text = row["text"] or ""
        assert row["c"]["ids"] == own.encode(text) and row["c"]["restored"] == (row["back"] == text)
        assert row["c"]["restored"] or "▁" in text


PAGES = {
    "<p>one<p>two <b>bold</b>": "one\n\ntwo bold",
    "<ul><li>a<li>b<ol><li>c</ol></ul>": "- a\n- b\n  1. c",
    "<table><tr><th>Name<th>Qty<tr><td>apple<td>10</table>": "Name   Qty\napple  10",
    "<title>t</title><div hidden>x</div><p style='display:none'>y</p><script>'</p>'</script>z": "z",
    "<pre> a\n  b</pre>x &amp; y<br>z": " a\n  b\n\nx & y\nz",
    "a<b <c> <!-- no": "a",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\nd",
    "<table><tr><td>x<td rowspan=0 colspan=2>y<tr><td>zz<td>w</table>": "x   y\nzz      w",
    "<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>": "yes",
    "<ol start=3><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n8. c",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_visible_text(html):
    assert visible_text(html) == PAGES[html]


def test_broken_and_deep_pages():
    assert visible_text(None) == "" and visible_text("<div>" * 30_000 + "deep") == "deep"
    assert visible_text("<table><td colspan=999999999>a<td colspan=x>b").split() == ["a", "b"]


def test_hidden_parts_stay_hidden_at_any_depth():
    for depth in (10, 250, 20_000):
        page = "<div>" + "<b>" * depth + "seen<script>var unseen;</script><i hidden>unseen</i><p>more</p></div>last"
        assert visible_text(page) == "seen\n\nmore\n\nlast"
