"""Long texts on their way to the transformer."""

from __future__ import annotations

import numpy as np

from veracity.operators import encoder as enc
from veracity.sources.tables import read_table

from conftest import plan_of


def test_ids_of_long_texts_are_those_of_the_whole_text(spark, tiny_dir):
    vocab = read_table(spark, tiny_dir, "wordpiece_vocab")
    # Made-up texts: plain, without spaces, and with few words among the first characters.
    texts = ["the report said so, again. " * 100, "a.b" * 900, " " * 900 + "the end " * 90, "x" * 700 + " the end" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    ids = lambda length: {r.id: r.input_ids for r in enc.wordpiece_ids(spark, docs, "text", vocab, length).collect()}
    whole, short = ids(10_000), ids(32)
    assert all(short[i] == (row if len(row) <= 32 else [*row[:31], enc.SEP_ID]) for i, row in whole.items())


def test_texts_stay_out_of_the_model_step(spark):
    docs = spark.createDataFrame([("made up", [1, 2], [1, 1]), ("also", [3], [1])], "text string, input_ids array<int>, attention_mask array<int>")
    scored = enc.batch_inference(docs, lambda: lambda ids, mask: np.stack([ids.sum(1), mask.sum(1)], axis=1))
    assert "MapInPandas" not in plan_of(scored)
    assert [r.logits for r in scored.collect()] == [[3, 2], [3, 1]]


def test_only_the_words_that_give_the_ids_leave_a_long_text(spark):
    # Made-up texts; the second has no space, and the third too few words with a letter or digit.
    texts = ["the report said so, again. " * 100, "a.b" * 900, "é . " * 900, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    needed = {r.id: r.needed for r in docs.select("id", enc.needed_text(docs.text, 12).alias("needed")).collect()}
    assert needed == {0: "the report said so, again. " * 2, 1: texts[1], 2: texts[2], 3: None}
