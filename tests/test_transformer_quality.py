"""The transformer against a plain version and numeric gradients; ranking quality and intervals against plain counts."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from conftest import plan_of
from veracity.operators.encoder import wordpiece_ids
from veracity.operators.transformer import Classifier, load_weights, weights_table
from veracity.plans import transformer_jobs
from veracity.plans.scoring import distinct_requests
from veracity.sources.tables import read_table


def plain_logits(w: dict, ids: list[int]) -> np.ndarray:
    """One text at a time, position by position and head by head."""

    def norm(name, rows):
        out = []
        for x in rows:
            centred = x - sum(x) / len(x)
            out.append(centred / math.sqrt(sum(centred**2) / len(x) + 1e-12) * w[f"{name}.weight"] + w[f"{name}.bias"])
        return out

    linear = lambda name, x: np.array([row @ x for row in w[f"{name}.weight"]]) + w[f"{name}.bias"]
    gelu = np.vectorize(lambda v: v * (1 + math.erf(v / math.sqrt(2))) / 2)
    x = norm("embeddings.LayerNorm", [w["embeddings.word_embeddings.weight"][t] + w["embeddings.position_embeddings.weight"][i] for i, t in enumerate(ids)])
    for layer in ("transformer.layer.0", "transformer.layer.1"):
        q, k, v = ([linear(f"{layer}.attention.{part}_lin", row) for row in x] for part in "qkv")
        mixed = []
        for i in range(len(x)):
            heads = []
            for at in range(0, 32, 8):
                weights = np.array([math.exp(q[i][at : at + 8] @ other[at : at + 8] / math.sqrt(8)) for other in k])
                heads.append(sum(share * other[at : at + 8] for share, other in zip(weights / weights.sum(), v)))
            mixed.append(np.concatenate(heads))
        x = norm(f"{layer}.sa_layer_norm", [a + linear(f"{layer}.attention.out_lin", m) for a, m in zip(x, mixed)])
        x = norm(f"{layer}.output_layer_norm", [a + linear(f"{layer}.ffn.lin2", gelu(linear(f"{layer}.ffn.lin1", a))) for a in x])
    return linear("classifier", np.maximum(linear("pre_classifier", x[0]), 0))


def test_requests_are_scored_as_by_a_plain_version(spark, odd_dir):
    weights = load_weights(read_table(spark, odd_dir, "published_encoder"))
    asked = F.lower(F.trim("model")) == "bert"
    requests = wordpiece_ids(spark, distinct_requests(spark, odd_dir).where(asked), "text", read_table(spark, odd_dir, "wordpiece_vocab"))
    expected = {r.request_id: plain_logits(weights, r.input_ids) for r in requests.orderBy("request_id").limit(40).collect()}
    found = {r.request_id: r for r in transformer_jobs.score_bert_requests(spark, odd_dir).collect()}
    assert len(found) == requests.count() and len(expected) > 10
    for request_id, logits in expected.items():
        row, gap = found[request_id], abs(logits[1] - logits[0])
        assert math.isclose(row.score, 1 / (1 + math.exp(-gap)), rel_tol=1e-9)
        assert (row.prediction, row.label_name) == ((1, "REAL") if logits[1] > logits[0] else (0, "FAKE"))


def small_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"embeddings.word_embeddings.weight": (30, 16), "embeddings.position_embeddings.weight": (9, 16), "pre_classifier.weight": (16, 16), "classifier.weight": (2, 16)}
    layer = "transformer.layer.0"
    shapes |= {f"{layer}.attention.{part}_lin.weight": (16, 16) for part in ("q", "k", "v", "out")}
    shapes |= {f"{layer}.ffn.lin1.weight": (24, 16), f"{layer}.ffn.lin2.weight": (16, 24)}
    shapes |= {name.replace("weight", "bias"): shape[:1] for name, shape in shapes.items() if "embeddings" not in name}
    norms = ["embeddings.LayerNorm", f"{layer}.sa_layer_norm", f"{layer}.output_layer_norm"]
    shapes |= {f"{name}.{part}": (16,) for name in norms for part in ("weight", "bias")}
    return {name: rng.normal(size=shape) / 2 for name, shape in shapes.items()}


def test_gradients_equal_differences_and_padding_changes_nothing():
    rng = np.random.default_rng(4)
    weights = small_weights(rng)
    ids, mask, labels = rng.integers(1, 30, (3, 9)), np.ones((3, 9), bool), np.array([0, 1, 1])
    ids[1, 5:], mask[1, 5:] = 0, False
    model = Classifier(weights)
    slopes = model.gradients(ids, mask, labels)[1]
    assert set(slopes) == set(weights) and np.allclose(model(ids, mask)[1], model(ids[1:2, :5], mask[1:2, :5])[0], atol=1e-12)
    for name, matrix in weights.items():
        for _ in range(3):
            place = tuple(rng.integers(0, size) for size in matrix.shape)
            kept, losses = matrix[place], []
            for step in (1e-5, -1e-5):
                matrix[place] = kept + step
                losses.append(model.gradients(ids, mask, labels)[0])
            matrix[place] = kept
            assert math.isclose((losses[0] - losses[1]) / 2e-5, slopes[name][place], abs_tol=1e-8)


def test_fine_tuning_learns_and_weights_come_back(spark):
    rng = np.random.default_rng(6)
    weights = small_weights(rng)
    rows = [(i, [1, *rng.integers(3, 30, 6).tolist(), 2], i % 2) for i in range(900)]
    rows = [(i, [*ids[:3], 5 if label else 6, *ids[4:]], label) for i, ids, label in rows]
    train = spark.createDataFrame(rows, "doc_id long, input_ids array<int>, label int")
    ids, labels = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    loss = lambda w: Classifier(w).gradients(ids, ids > 0, labels)[0]
    tuned = transformer_jobs.fine_tuned(train, weights, epochs=1, learning_rate=3e-3, workers=2)
    assert loss(tuned) < loss(weights) / 2
    back = load_weights(weights_table(spark, tuned))
    assert all(np.allclose(back[name], matrix, rtol=1e-6) for name, matrix in tuned.items())


def test_a_task_gives_one_model_for_all_its_workers(spark, monkeypatch):
    merged = []
    merge = type(spark.range(0)).mapInPandas
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", lambda df, *args: merged.append(df.rdd.getNumPartitions()) or merge(df, *args))
    weights = small_weights(np.random.default_rng(6))
    train = spark.createDataFrame([(i, [1, 5 + i % 2, 2], i % 2) for i in range(400)], "doc_id long, input_ids array<int>, label int")
    tuned = transformer_jobs.fine_tuned(train, weights, learning_rate=3e-3, workers=20)
    assert max(merged) <= spark.sparkContext.defaultParallelism
    assert any(not np.allclose(tuned[name], matrix) for name, matrix in weights.items())


def test_classifier_reports_the_held_out_splits(spark, tiny_dir):
    rows = transformer_jobs.transformer_classifier(spark, tiny_dir).collect()
    assert sorted((r.split, r["class"]) for r in rows) == [("test", 0), ("test", 1), ("val", 0), ("val", 1)]
    assert all(r.accuracy > 0.5 and r.support > 0 for r in rows)


def test_texts_are_encoded_and_scored_in_one_python_worker(spark, tiny_dir):
    texts = spark.createDataFrame([(1, "Stocks rise today"), (2, None)], "i int, text string")
    scored = transformer_jobs.published_logits(spark, tiny_dir, texts)
    assert plan_of(scored.select("i", "logits")).count("ArrowEvalPython") == 1
    assert [len(r["logits"]) for r in scored.collect()] == [2, 2]
