"""Transformer path as Spark jobs: WordPiece ids, padded batches and batched inference.

Tokenisation and inference need Python libraries, so they run in Arrow
batches (``pandas_udf``); the vocabulary is broadcast once
and each Python worker builds its tokenizer and model once, then reuses them.
Padding and masks are native array expressions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.operators.ranking import with_global_offsets
from veracity.session import ship_library

PAD_ID, UNK_ID, CLS_ID, SEP_ID, MASK_ID = 0, 100, 101, 102, 103
DEFAULT_MAX_LENGTH = 64
# Characters of a C category, other than those that count as white space.
OTHER_CHARACTERS = r"[^\P{C}\t\n\r]"

# Ids are cut short, so a text is first encoded up to this many characters for each id.
CHARACTERS_PER_ID = 10
# Texts encoded together: the tokenizer keeps some hundred bytes for every piece it finds.
TEXTS_AT_ONCE = 500

# What each Python worker has built, by the job's own key.
_TOKENIZERS: dict[str, object] = {}
_MODELS: dict[str, object] = {}


def load_vocabulary(vocab: DataFrame) -> dict[str, int]:
    """``token -> token_id`` of a vocabulary table ``(token_id, token)``."""
    return {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}


def _tokenizer(key: str, vocab: dict[str, int], max_length: int):
    tok = _TOKENIZERS.get(key)
    if tok is None:
        from tokenizers import BertWordPieceTokenizer

        tok = BertWordPieceTokenizer(
            vocab=vocab, clean_text=True, handle_chinese_chars=True, strip_accents=True, lowercase=True,
            unk_token="[UNK]", sep_token="[SEP]", cls_token="[CLS]", pad_token="[PAD]", mask_token="[MASK]",
        )
        tok.enable_truncation(max_length=max_length)
        # A marker's name in a text, such as [SEP], is ordinary text.
        tok._tokenizer.encode_special_tokens = True
        _TOKENIZERS[key] = tok
    return tok


def first_words(text: str, characters: int) -> str:
    """The whole words among the first ``characters`` of ``text``; all of it if no space lies there."""
    end = text.rfind(" ", 0, characters) if len(text) > characters else -1
    return text if end < 0 else text[:end]


def needed_text(text: Column, max_length: int) -> Column:
    """The start of ``text`` that its first ``max_length`` ids come from; all of it if that isn't certain.

    Every word with an ASCII letter or digit has one piece at least.
    """
    words = max_length - 2
    if words < 1:
        return text
    start = F.regexp_extract(text, f"^(?:[^A-Za-z0-9]*+[A-Za-z0-9][^ ]*+ ){{{words}}}", 0)
    return F.when(start == "", text).otherwise(start)


def wordpiece_ids(spark: SparkSession, df: DataFrame, text_col: str, vocab: DataFrame, max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Add ``input_ids`` ([CLS] pieces [SEP], at most ``max_length``) and an all-ones ``attention_mask``.

    Raw text is used (null as empty): stripped, control characters dropped,
    whitespace normalised, CJK characters split, accents stripped,
    lower-cased, split on spaces and punctuation, then greedy longest-match
    WordPiece with [UNK] for words without a cover or over 100 characters.
    No piece spans a space, so the first words tell the ids of a long text,
    and mostly only these go to Python.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(load_vocabulary(vocab))
    key = uuid.uuid4().hex

    # Not an iterator of batches, so that a model can read the ids in the same Python worker.
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        import regex

        other = regex.compile(OTHER_CHARACTERS)
        tok = _tokenizer(key, shared.value, max_length)
        ids = lambda texts: [np.asarray(e.ids, dtype=np.int32) for e in tok.encode_batch([other.sub("", text).strip() for text in texts])]
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.iloc[at : at + TEXTS_AT_ONCE].fillna("").tolist()
            starts = [first_words(text, CHARACTERS_PER_ID * max_length) for text in some]
            for text, start, row in zip(some, starts, ids(starts)):
                found.append(row if len(row) == max_length or len(start) == len(text) else ids([text])[0])
        return pd.Series(found, dtype=object)

    with_ids = df.withColumn("input_ids", encode(needed_text(F.col(text_col), max_length)))
    return with_ids.withColumn("attention_mask", F.array_repeat(F.lit(1), F.size("input_ids")))


def pad_batches(encoded: DataFrame, order_col: str, batch_size: int = 4) -> DataFrame:
    """Batches of ``batch_size`` consecutive rows in ``order_col`` order, right-padded with [PAD].

    Row positions come from global offsets over quantile buckets, so no
    task holds the whole table; each batch's longest length is a window over
    its few rows.
    """
    ranked = with_global_offsets(encoded, [order_col], offset_col="_pos")
    batched = ranked.withColumn("batch_id", F.floor(F.col("_pos") / batch_size).cast("long")).drop("_pos")
    longest = F.max(F.size("input_ids")).over(Window.partitionBy("batch_id"))
    padded = batched.withColumn("_len", F.size("input_ids")).withColumn("_pad", longest - F.col("_len"))
    return (
        padded.withColumn("input_ids", F.concat(F.col("input_ids"), F.array_repeat(F.lit(PAD_ID), F.col("_pad"))))
        .withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), F.col("_len")), F.array_repeat(F.lit(0), F.col("_pad"))))
        .drop("_len", "_pad")
    )


ModelFactory = Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def batch_inference(
    df: DataFrame,
    model_factory: ModelFactory,
    out_col: str = "logits",
    out_dim: int = 2,
    batch_size: int = 64,
    ids_col: str = "input_ids",
    mask_col: str | None = "attention_mask",
) -> DataFrame:
    """Run a caller-supplied model over encoded rows, ``batch_size`` rows per call.

    ``model_factory()`` builds the model once per Python worker; the model
    maps padded ``(ids, mask)`` int arrays of shape (rows, length) to an
    array of shape (rows, ``out_dim``). Each call pads to its own longest row.
    Only ids and masks go to Python. Without ``mask_col`` all of a row's ids
    count, and ids that a Python function makes stay in its worker.
    """
    ship_library(df.sparkSession)
    factory_key = uuid.uuid4().hex

    def infer(all_ids: pd.Series, all_masks: pd.Series | None) -> pd.Series:
        model = _MODELS.get(factory_key)
        if model is None:
            model = model_factory()
            _MODELS[factory_key] = model
        outs = []
        for start in range(0, len(all_ids), batch_size):
            some = list(all_ids.iloc[start : start + batch_size])
            masks = [np.ones(len(row)) for row in some] if all_masks is None else all_masks.iloc[start : start + batch_size]
            width = max(len(row_ids) for row_ids in some)
            ids = np.zeros((len(some), width), dtype=np.int64)
            mask = np.zeros((len(some), width), dtype=np.int64)
            for i, (row_ids, row_mask) in enumerate(zip(some, masks)):
                ids[i, : len(row_ids)] = row_ids
                mask[i, : len(row_mask)] = row_mask
            outs.extend(np.asarray(model(ids, mask), dtype=np.float64).reshape(len(some), out_dim))
        return pd.Series(outs, dtype=object)

    @F.pandas_udf("array<double>")
    def run(ids: pd.Series, masks: pd.Series) -> pd.Series:
        return infer(ids, masks)

    @F.pandas_udf("array<double>")
    def run_unmasked(ids: pd.Series) -> pd.Series:
        return infer(ids, None)

    return df.withColumn(out_col, run_unmasked(ids_col) if mask_col is None else run(ids_col, mask_col))
