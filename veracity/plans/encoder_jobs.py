"""Transformer-path jobs: WordPiece encoding of requests, padded batches, inference and a trained head."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators import encoder as enc
from veracity.operators import metrics as mx
from veracity.operators.linear import fit_logistic_regression
from veracity.plans.corpus_jobs import prepare_news_corpus_tables
from veracity.plans.scoring import distinct_requests
from veracity.plans.tfidf_jobs import DEFAULT_C, KEYS
from veracity.session import run_dir
from veracity.sources.tables import read_table


def encoded_requests(spark: SparkSession, tables_dir: str, max_length: int = enc.DEFAULT_MAX_LENGTH) -> DataFrame:
    vocab = read_table(spark, tables_dir, "wordpiece_vocab")
    docs = distinct_requests(spark, tables_dir).select("request_id", "text")
    return enc.wordpiece_ids(spark, docs, "text", vocab, max_length).select("request_id", "input_ids", "attention_mask")


def subword_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WordPiece ids with [CLS] and [SEP] (at most 64) and masks for every distinct request."""
    return encoded_requests(spark, tables_dir)


def pad_batches(spark: SparkSession, tables_dir: str, batch_size: int = 4) -> DataFrame:
    """Encoded requests in batches of four by request id, padded to each batch's longest."""
    padded = enc.pad_batches(encoded_requests(spark, tables_dir), "request_id", batch_size)
    return padded.select("request_id", "batch_id", "input_ids", "attention_mask")


def batch_inference_run(spark: SparkSession, tables_dir: str, model_factory: enc.ModelFactory, batch_size: int = 64) -> DataFrame:
    """Two logits per distinct request from a caller-supplied sequence classifier."""
    scored = enc.batch_inference(encoded_requests(spark, tables_dir), model_factory, "logits", 2, batch_size)
    return scored.select("request_id", "logits")


def encoder_head_fit_run(
    spark: SparkSession,
    tables_dir: str,
    encoder_factory: enc.ModelFactory,
    pooled_dim: int,
    C: float = DEFAULT_C,
    max_length: int = enc.DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Train a logistic-regression head on a frozen encoder's pooled output; report val and test.

    The encoder maps padded ids and masks to ``pooled_dim`` features per row;
    the head is fitted on the train split only.
    """
    out_dir = run_dir(spark, "encoder_head")
    prepared = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus")
    vocab = read_table(spark, tables_dir, "wordpiece_vocab")

    # The fit reads its rows several times, so the encoder's output is written once.
    ids = enc.wordpiece_ids(spark, prepared.corpus, "text", vocab, max_length)
    enc.batch_inference(ids, encoder_factory, "pooled", pooled_dim).select("split", "label", "pooled").write.parquet(f"{out_dir}/pooled")
    features = spark.read.parquet(f"{out_dir}/pooled").withColumn("features", array_to_vector("pooled"))
    model = fit_logistic_regression(features.where("split = 'train'").select("features", "label"), C=C)
    scored = model.transform(features.where("split <> 'train'")).select(
        "split", "label", F.col("prediction").cast("int").alias("prediction")
    )
    counts = mx.confusion_counts(scored, ["split"])
    return mx.classification_report(counts, ["split"], with_accuracy=True).select(
        "split", "class", "class_name", "precision", "recall", "f1", "support", "accuracy"
    )


__all__ = ["KEYS", "batch_inference_run", "encoder_head_fit_run", "pad_batches", "subword_encode"]
