"""Turn raw documents into training input, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Its result is written to the session's shared folder and read
back, so a failure repeats one stage at most. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.llm import decontamination, language_id, personal_data, piece_codec, simhash
from veracity.llm.queries import PIECE_MODEL, tokenizer_file
from veracity.session import run_dir, shared_dir, ship_library
from veracity.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that fit no known language, and fill in missing language labels.

    If no document is labelled, no language is known. All texts with a letter
    then stay, labelled ``und``.
    """
    ship_library(spark)
    models = language_id.known_language_models(docs)
    fits = F.col("_found.accepted") if models.languages else F.col("text").rlike(r"\p{L}")
    found = docs.withColumn("_found", language_id.identified_language(F.col("text"), models)).where(fits)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    shared_dir(spark)
    ship_library(spark)
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    ship_library(spark)
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    classifier = personal_data.fit_span_classifier(docs)
    found = docs.withColumn("_spans", personal_data.personal_spans(F.col("text"), classifier))
    masked = found.withColumn("text", personal_data.masked(F.col("text"), F.col("_spans"))).drop("_spans")
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each text, with the document's id, language and source."""
    ship_library(spark)
    coded = docs.withColumn("_coded", piece_codec.encoded_pieces(F.col("text"), tokenizer_file(PIECE_MODEL).read_bytes()))
    return coded.select("doc_id", "lang", "source", F.size("_coded.ids").cast("long").alias("n_tokens"), "_coded.ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
