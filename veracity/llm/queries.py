"""Jobs over the ``documents``, ``pages`` and ``benchmark`` tables, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.llm import (
    decontamination,
    fingerprints,
    language_id,
    license_scan,
    line_dedup,
    page_text,
    personal_data,
    piece_codec,
    secret_scan,
    simhash,
    spans,
    token_files,
)
from veracity.session import run_dir, shared_dir, ship_library
from veracity.sources.tables import read_table


WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _prepared(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """The table, after setting up what its operators need: shared storage and this library on the workers."""
    shared_dir(spark)
    ship_library(spark)
    return read_table(spark, tables_dir, table)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a digest of those of the base kinds."""
    found = _prepared(spark, tables_dir).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        spans.digest(spans.of_kinds(F.col("found"), secret_scan.BASE_KINDS)).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the language models' fitting: one in four, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models fitted on the labelled documents that are not held out."""
    documents = _prepared(spark, tables_dir)
    models = language_id.known_language_models(documents.where(~held_out(F.col("doc_id"))))
    named = documents.select("doc_id", "text").withColumn("found", language_id.identified_language(F.col("text"), models))
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_prepared(spark, tables_dir), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans, and a digest of those of the base kinds."""
    documents = read_table(spark, tables_dir, "documents")
    classifier = personal_data.fit_span_classifier(documents)
    found = documents.select("doc_id", personal_data.personal_spans(F.col("text"), classifier).alias("found"))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        spans.digest(spans.of_kinds(F.col("found"), personal_data.BASE_KINDS)).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edit of it, and how alike they and the next document's are.

    The edit replaces the second half of a text by the opening of the next one.
    """
    pairs = fingerprints.with_next(read_table(spark, tables_dir, "documents"))
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    edit = F.concat(F.substring("text", F.lit(1), chars - half), F.substring("next_text", F.lit(1), half))
    edited = pairs.select("doc_id", chars.cast("long").alias("n_chars"), F.col("fingerprint").alias("own"), "next_fingerprint", edit.alias("edited"))
    printed = edited.withColumn("changed", fingerprints.fingerprint(F.col("edited")))
    own, changed = F.col("own"), F.col("changed")
    return printed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.written(own).alias("fingerprint"),
        fingerprints.written(changed).alias("edited_fingerprint"),
        fingerprints.likeness(own, changed).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, exact or with a few edits, with their offsets."""
    documents = _prepared(spark, tables_dir)
    return decontamination.benchmark_leaks(documents, read_table(spark, tables_dir, "benchmark"))


def tokenize_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files; returns each one's place and checksum, read from the files."""
    documents = _prepared(spark, tables_dir)
    tokenizer = tokenizer_file(WORD_TOKENIZER).read_text()
    files = token_files.write_token_files(documents, tokenizer, run_dir(spark, "token_files"), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / token_files.ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, whether both libraries agree on them, and whether they decode to its text."""
    documents = _prepared(spark, tables_dir)
    model = tokenizer_file(PIECE_MODEL).read_bytes()
    coded = documents.select("doc_id", piece_codec.encoded_pieces(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.*")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each web page, with its layout."""
    pages = _prepared(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that repeat lines of earlier ones: what remains of them, and which lines went."""
    return line_dedup.without_repeated_lines(_prepared(spark, tables_dir))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document: places of the base phrases, labels, and how sure the best finding is."""
    documents = _prepared(spark, tables_dir)
    scanned = documents.select("doc_id", license_scan.licenses(F.col("text")).alias("scan"))
    found, base = F.col("scan.found"), F.filter("scan.found", lambda f: f["base"])
    starts = F.transform(base, lambda f: f["first_word"])
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda f: f["label"]))), ",")
    return scanned.select(
        "doc_id",
        F.col("scan.words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["weight"])), F.lit(0.0)).alias("score"),
    )
