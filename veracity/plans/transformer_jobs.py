"""Jobs with the published transformer: scoring of texts and requests, and fine-tuning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions.labels import decode_label
from veracity.functions.scores import logits_argmax, softmax_top_probability
from veracity.operators import encoder as enc
from veracity.operators.linear import training_partitions
from veracity.operators.transformer import Classifier, Weights, load_weights, weights_table
from veracity.plans.corpus_jobs import prepare_news_corpus_tables
from veracity.plans.scoring import distinct_requests, normalized_model
from veracity.plans.tfidf_jobs import held_out_counts, split_quality
from veracity.session import run_dir, ship_library
from veracity.sources.tables import read_table

BERT_MODEL = "bert"
LEARNING_RATE, WEIGHT_DECAY, WARM_UP = 2e-5, 0.01, 0.1
ROWS_PER_STEP = 4
# After each part of an epoch, the workers' models are averaged.
PARTS_PER_EPOCH = 5
DECAYS = (0.9, 0.999)


def with_logits(docs: DataFrame, vocabulary: DataFrame, weights: Weights, text_col: str = "text") -> DataFrame:
    """``docs`` with the transformer's two ``logits`` for each row's uncleaned text; no row moves.

    Each task encodes and scores in one Python worker.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)
    encoded = enc.wordpiece_ids(spark, docs, text_col, vocabulary)
    classify = lambda: Classifier(shared.value)
    return enc.batch_inference(encoded, lambda: lambda ids, mask: classify()(ids, mask > 0), mask_col=None).drop("input_ids", "attention_mask")


def published_logits(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` with the published transformer's ``logits``."""
    return with_logits(docs, read_table(spark, tables_dir, "wordpiece_vocab"), load_weights(read_table(spark, tables_dir, "published_encoder")))


def score_bert_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request for the transformer, scored: class, name and probability; written by request id."""
    requests = distinct_requests(spark, tables_dir).where(normalized_model("model") == BERT_MODEL)
    scored = published_logits(spark, tables_dir, requests.select("request_id", "client_id", "text"))
    named = scored.select("request_id", "client_id", logits_argmax("logits").alias("prediction"), softmax_top_probability("logits").alias("score"))
    out = f"{run_dir(spark, 'score_bert_requests')}/predictions"
    columns = ["request_id", "client_id", "prediction", decode_label("prediction").alias("label_name"), "score"]
    named.select(*columns).repartition("request_id").sortWithinPartitions("request_id").write.parquet(out)
    return spark.read.parquet(out)


class AdamW:
    """The optimiser's state: step count and running moments, with weight decay apart from the gradient."""

    def __init__(self, weights: Weights):
        self.first = {name: np.zeros_like(w) for name, w in weights.items()}
        self.second = {name: np.zeros_like(w) for name, w in weights.items()}

    def apply(self, weights: Weights, gradients: Weights, rate: float, step: int) -> None:
        a, b = DECAYS
        for name, slope in gradients.items():
            self.first[name] = a * self.first[name] + (1 - a) * slope
            self.second[name] = b * self.second[name] + (1 - b) * slope**2
            unbiased = self.first[name] / (1 - a**step), self.second[name] / (1 - b**step)
            decay = 0 if name.endswith("bias") or "norm" in name.lower() else WEIGHT_DECAY
            weights[name] = weights[name] - rate * (unbiased[0] / (np.sqrt(unbiased[1]) + 1e-8) + decay * weights[name])


def _flat(parts: list[Weights]) -> np.ndarray:
    return np.concatenate([part[name].ravel() for part in parts for name in sorted(part)])


def _unflat(flat: np.ndarray, parts: list[Weights]) -> None:
    at = 0
    for part in parts:
        for name in sorted(part):
            size = part[name].size
            part[name], at = flat[at : at + size].reshape(part[name].shape), at + size


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(row) for row in rows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = np.concatenate(rows)
    return ids, mask


def fine_tuned(train: DataFrame, weights: Weights, epochs: int = 1, learning_rate: float = LEARNING_RATE, workers: int | None = None) -> Weights:
    """Adjust all weights to ``train (doc_id, input_ids, label)``, each row once per epoch.

    Each worker takes its own rows in small steps, as many workers at a time
    as there are cores. After each fifth of an epoch their weights and moments
    are averaged by number of rows, so a lost executor repeats one fifth at most.
    A task adds up the models of its workers as it goes, so it holds two at a time.
    """
    spark = train.sparkSession
    ship_library(spark)
    folder = run_dir(spark, "fine_tuning")
    train.select("doc_id", "input_ids", F.col("label").cast("int")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    count = rows.count()
    if not count:
        raise ValueError("no training rows")
    workers = workers or training_partitions(count, 1000)
    tasks = min(workers, spark.sparkContext.defaultParallelism)
    steps = max(1, math.ceil(epochs * count / (ROWS_PER_STEP * workers)))
    weights, state = dict(weights), AdamW(weights)
    done = 0

    def rate(step: int) -> float:
        warm = max(1, WARM_UP * steps)
        return learning_rate * min(step / warm, max(0.0, (steps - step) / max(1, steps - warm)))

    def average(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, taken, longest = 0, 0, 0
        for frame in frames:
            for values, own, own_steps in frame.itertuples(index=False):
                total, taken, longest = total + own * np.frombuffer(values), taken + own, max(longest, own_steps)
        if taken:
            yield pd.DataFrame({"values": [(total / taken).tobytes()], "taken": [taken], "steps": [longest]})

    def learnt_by(model: Classifier, state: AdamW, taken: int, steps: int) -> pd.DataFrame:
        return pd.DataFrame({"values": [_flat([model.weights, state.first, state.second]).tobytes()], "taken": [taken], "steps": [steps]})

    schema = "values binary, taken long, steps long"
    for epoch in range(epochs):
        for part in range(PARTS_PER_EPOCH):
            shared = spark.sparkContext.broadcast((weights, state, done))

            def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                start, moments, before = shared.value

                def finished() -> Iterator[pd.DataFrame]:
                    """The model of each worker whose rows lie here, one after the other."""
                    worker = None
                    for frame in frames:
                        for name, own in frame.groupby("worker", sort=False):
                            if name != worker:
                                if worker is not None:
                                    yield learnt_by(model, own_state, taken, step - before)
                                worker, step, taken = name, before, 0
                                model, own_state = Classifier(dict(start)), AdamW(start)
                                own_state.first, own_state.second = dict(moments.first), dict(moments.second)
                            for at in range(0, len(own), ROWS_PER_STEP):
                                some = own[at : at + ROWS_PER_STEP]
                                step, taken = step + 1, taken + len(some)
                                slopes = model.gradients(*_padded(list(some["input_ids"])), some["label"].to_numpy())[1]
                                own_state.apply(model.weights, slopes, rate(step), step)
                    if worker is not None:
                        yield learnt_by(model, own_state, taken, step - before)

                yield from average(finished())

            order = F.xxhash64(F.lit(epoch), "doc_id")
            some = rows.where(F.pmod(order, F.lit(PARTS_PER_EPOCH)) == part).withColumn("worker", F.pmod(F.hash(order), F.lit(workers)))
            dealt = some.repartitionById(tasks, F.col("worker") % tasks).sortWithinPartitions("worker", order)
            learnt = dealt.select("worker", "input_ids", "label").mapInPandas(learn, schema)
            # Averages of averages, so that the driver gets few models.
            merged = learnt.repartition(math.ceil(math.sqrt(tasks))).mapInPandas(average, schema).toPandas()
            for values, _, taken_steps in average(iter([merged])).__next__().itertuples(index=False) if len(merged) else ():
                _unflat(np.frombuffer(values), [weights, state.first, state.second])
                done += taken_steps
    return weights


def transformer_classifier_run(
    spark: SparkSession, tables_dir: str, epochs: int = 1, learning_rate: float = LEARNING_RATE, out_dir: str | None = None
) -> DataFrame:
    """Fine-tune the published transformer on the train split; report val and test quality of the saved model."""
    out_dir = out_dir or run_dir(spark, "transformer_classifier")
    corpus = prepare_news_corpus_tables(spark, tables_dir, f"{out_dir}/corpus").corpus
    vocabulary = read_table(spark, tables_dir, "wordpiece_vocab")
    train = enc.wordpiece_ids(spark, corpus.where("split = 'train'"), "text", vocabulary)
    weights = fine_tuned(train, load_weights(read_table(spark, tables_dir, "published_encoder")), epochs, learning_rate)
    weights_table(spark, weights).write.parquet(f"{out_dir}/model")
    saved = load_weights(spark.read.parquet(f"{out_dir}/model"))
    scored = with_logits(corpus.where("split <> 'train'").select("split", "label", "text"), vocabulary, saved)
    counts = held_out_counts(scored.select("split", "label", logits_argmax("logits").alias("prediction")))
    return split_quality(counts, f"{out_dir}/metrics")


def transformer_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out per-class quality of the transformer after one epoch of fine-tuning."""
    return transformer_classifier_run(spark, tables_dir)
