"""TF-IDF: term counts, document frequencies, the capped vocabulary, idf and vectors.

All tables are long: ``(doc, term, tf)``,
``(term, df, cf)``, ``(term, term_id, df, idf)`` and ``(doc, term_id, weight)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions.text import clean_text, ngrams, tfidf_tokens
from veracity.operators.ranking import counts_in_place, with_global_offsets
from veracity.session import run_dir, ship_library

DEFAULT_MAX_FEATURES = 100_000
DEFAULT_MIN_DF = 2


def with_terms(
    df: DataFrame,
    text_col: str = "text",
    terms_col: str = "terms",
    n_min: int = 1,
    n_max: int = 2,
    clean: bool = True,
) -> DataFrame:
    """Add the 1-2-gram ``terms`` of the (cleaned) text; tokens get their own projection first."""
    source = clean_text(F.col(text_col)) if clean else F.lower(F.coalesce(F.col(text_col), F.lit("")))
    with_tokens = df.withColumn("_tokens", tfidf_tokens(source) if clean else F.regexp_extract_all(source, F.lit("[\\p{L}\\p{N}_]{2,}"), 0))
    return with_tokens.withColumn(terms_col, ngrams(F.col("_tokens"), n_min, n_max)).drop("_tokens")


def term_counts(docs: DataFrame, doc_cols: Sequence[str], terms_col: str = "terms", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs`` and distinct term with ``tf``, its count in the row."""
    return counts_in_place(docs, [*doc_cols, *keep], terms_col, "term", "tf")


def document_frequency(docs: DataFrame, by: Sequence[str] = (), terms_col: str = "terms", min_df: int | float = DEFAULT_MIN_DF, n_docs: int | None = None) -> DataFrame:
    """``df`` (rows of ``docs`` holding the term) and ``cf`` (occurrences) per ``by`` and term, ``df >= min_df``.

    Each row's terms are sorted, so a term's first occurrence in the row is
    known in place and one aggregation by term gives both counts. An integer
    ``min_df`` is a document count; a float is a share of ``n_docs``.
    """
    if isinstance(min_df, float) and n_docs is None:
        raise ValueError("a fractional min_df needs n_docs")
    ordered = docs.select(*by, F.sort_array(terms_col).alias("_terms"))
    marked = F.transform("_terms", lambda term, i: F.struct(term.alias("term"), (~term.eqNullSafe(F.get("_terms", i - 1))).alias("first")))
    counted = ordered.select(*by, F.inline(marked)).groupBy(*by, "term").agg(
        F.count_if("first").alias("df"), F.count(F.lit(1)).alias("cf")
    )
    return counted.where(F.col("df") >= F.lit(min_df * n_docs if isinstance(min_df, float) else min_df))


def _count_ngrams(words: pa.ListArray) -> pa.RecordBatch:
    """``term``, ``df`` and ``cf`` of the 1- and 2-grams of some rows' words."""
    rows = len(words)
    coded = words.flatten().dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(rows), np.diff(words.offsets.to_numpy()))
    # A term is its first word and one more than its second, or 0 for a single word; its row comes last.
    base = len(coded.dictionary) + 1
    in_row = row[1:] == row[:-1]
    pairs = (word[:-1] * base + word[1:] + 1)[in_row] * rows + row[1:][in_row]
    places = np.concatenate([word * base * rows + row, pairs])
    places.sort()
    in_rows = np.flatnonzero(np.diff(places, prepend=-1))
    terms = places[in_rows] // max(1, rows)
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    first, second = np.divmod(terms[starts], base)
    left, right = coded.dictionary.take(pa.array(first)), coded.dictionary.take(pa.array(np.maximum(second - 1, 0)))
    named = pc.if_else(pa.array(second == 0), left, pc.binary_join_element_wise(left, right, " "))
    df, cf = np.diff(starts, append=len(in_rows)), np.diff(in_rows[starts], append=len(places))
    return pa.RecordBatch.from_arrays([named, pa.array(df), pa.array(cf)], ["term", "df", "cf"])


def ngram_frequency(docs: DataFrame, words_col: str = "words", min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """``document_frequency`` of the 1-2-grams of each row's words, which hold no spaces.

    Words are numbered and counted in batches, so a term is written out and
    aggregated once for each batch instead of once for each occurrence.
    """
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_ngrams(batch.column(0))

    counted = docs.select(words_col).mapInArrow(count, "term string, df long, cf long")
    return counted.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")).where(F.col("df") >= min_df)


def vocabulary_top_k(stats: DataFrame, max_features: int | None = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Keep the ``max_features`` terms with the highest ``cf`` (ties by term) and number them by term.

    A histogram of ``cf`` values (one row per distinct value) gives the cut
    value first, so only terms at or above it reach the final ordering, and
    the numbering window runs over at most ``max_features`` rows.
    """
    if max_features is None:
        return number_terms(stats, bounded=False)
    # Two passes follow: the cut, then the ordering.
    folder = run_dir(stats.sparkSession, "term_stats")
    stats.write.parquet(folder)
    stats = stats.sparkSession.read.parquet(folder)
    by_cf = stats.groupBy("cf").agg(F.count(F.lit(1)).alias("_terms"))
    above = Window.orderBy(F.desc("cf")).rowsBetween(Window.unboundedPreceding, 0)
    # by_cf has one row per distinct cf value.
    cut = (
        by_cf.withColumn("_running", F.sum("_terms").over(above))
        .where(F.col("_running") >= max_features)
        .agg(F.max("cf").alias("_cut"))
        .collect()[0]["_cut"]
    )
    candidates = stats if cut is None else stats.where(F.col("cf") >= F.lit(int(cut)))
    kept = candidates.orderBy(F.desc("cf"), F.asc("term")).limit(int(max_features))
    return number_terms(kept, bounded=True)


def term_prefix_key(term: str = "term") -> F.Column:
    """A non-negative long that orders like the first 7 UTF-8 bytes of ``term``."""
    prefix = F.hex(F.substring(F.encode(F.col(term), "UTF-8"), 1, 7))
    return F.conv(F.rpad(prefix, 14, "0"), 16, 10).cast("long")


def number_terms(terms: DataFrame, bounded: bool) -> DataFrame:
    """``term_id`` 0, 1, ... in ascending term order (UTF-8 byte order, which is code-point order).

    ``bounded`` says the table is capped (at most ``max_features`` rows), so
    one ordered window suffices; otherwise terms are numbered by global
    offsets over buckets of their byte prefix.
    """
    if bounded:
        return terms.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    keyed = terms.withColumn("_prefix", term_prefix_key("term"))
    numbered = with_global_offsets(keyed, ["_prefix", "term"], offset_col="term_id")
    return numbered.withColumn("term_id", F.col("term_id").cast("int")).drop("_prefix")


def idf_weights(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed idf: ln((1 + N) / (1 + df)) + 1."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def vocabulary_lookup(counts: DataFrame, vocab: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Term counts mapped to ``term_id``; terms outside the vocabulary are dropped."""
    return counts.join(vocab.select("term", *[c for c in vocab.columns if c != "term"]), "term", "inner")


def tfidf_vectors(known: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """``weight = tf * idf`` divided by the document's L2 norm over vocabulary terms."""
    raw = known.withColumn("_w", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(*doc_cols).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norms, list(doc_cols)).select(*doc_cols, "term_id", (F.col("_w") / F.col("_norm")).alias("weight"))
