"""Edge cases of labels, sinks, saved models, encoding and the shared folder. All texts are made up."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from veracity.functions.labels import mapped_label
from veracity.operators.encoder import wordpiece_ids
from veracity.plans import embedding_jobs
from veracity.session import shared_dir
from veracity.sources import model_tables, sinks


def test_only_exact_decimals_are_classes(spark):
    cells = {"0": 0, "0.0": 0, "-0": 0, ".0": 0, "1": 1, "1.": 1, "+01.00": 1, "0.99999999999999999999": None, "1\n": None, "0\n": None, "-1": None, "10": None, " 1": None, ".": None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", mapped_label("c")).collect()
    assert {r[0]: r[1] for r in rows} == cells


def test_metrics_documents_keep_their_keys(spark, tmp_path):
    docs = spark.createDataFrame([("007", '{"a": 1}'), ("1e3", '{"a": 2}'), ('q"x', "{}")], "run_id string, metrics string")
    sinks.write_metrics_documents(docs.where("run_id <> 'q\"x'"), f"{tmp_path}/runs", "run_id")
    back = {r["run_id"]: json.loads(r["metrics"]) for r in sinks.read_metrics_documents(spark, f"{tmp_path}/runs", "run_id").collect()}
    assert back == {"007": {"a": 1}, "1e3": {"a": 2}}
    sinks.write_metrics_summary(docs, f"{tmp_path}/summary", "run_id")
    [row] = spark.read.text(f"{tmp_path}/summary").collect()
    assert json.loads(row[0]) == {"007": {"a": 1}, "1e3": {"a": 2}, 'q"x': {}}


def test_a_model_with_missing_weights_is_refused(spark, tmp_path):
    weights = spark.createDataFrame([(-1, 0.5), (0, 1.0)], "feature_index int, coef double")
    tables = model_tables.LinearModelTables("m", model_tables.MEAN_EMBEDDING, 100, weights, None, "set", 100)
    model_tables.save_model(spark, tables, str(tmp_path))
    with pytest.raises(ValueError, match="1 weights for 100 features"):
        model_tables.load_model(spark, str(tmp_path), "set", 100)


def test_marker_names_in_a_text_are_ordinary_text(spark, tiny_dir):
    vocab = spark.read.parquet(f"{tiny_dir}/wordpiece_vocab.parquet")
    texts = spark.createDataFrame([(0, "a [SEP] b"), (1, "a͸ b"), (2, "a b"), (3, None)], "i int, text string")
    ids = {r["i"]: r["input_ids"] for r in wordpiece_ids(spark, texts, "text", vocab).collect()}
    assert ids[0].count(102) == 1 and ids[1] == ids[2] and ids[3] == [101, 102]


def test_rejected_vectors_and_report_are_written(spark, tiny_dir, tmp_path):
    valid = embedding_jobs.word_vector_scan_run(spark, tiny_dir, str(tmp_path))
    report = spark.read.json(f"{tmp_path}/report").first()
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert report["dim"] == 100 and report["valid"] == valid.count() and report["invalid"] == rejected.count() > 0
    assert rejected.where(F.col("size") == 100).count() == 0


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: {}, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
