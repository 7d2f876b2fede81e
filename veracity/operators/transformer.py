"""A small transformer classifier (DistilBERT layout) in NumPy: inference and gradients.

Weights are a dictionary of matrices named as in the published weight table.
The number of layers and all sizes follow from it; a head has 8 dimensions.
Texts come as rows of token ids with a mask.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

HEAD_DIM = 8
NORM_EPSILON = 1e-12
HIDDEN = -1e30

Weights = dict[str, np.ndarray]


def load_weights(table: DataFrame) -> Weights:
    """The weights of a table ``(tensor, row_index, weights)``; vectors have one row. The model must fit the driver."""
    found: dict[str, dict[int, np.ndarray]] = {}
    for tensor, row, values in table.select("tensor", "row_index", "weights").toLocalIterator():
        found.setdefault(tensor, {})[row] = np.array(values, float)
    matrices = {name: np.stack([rows[i] for i in sorted(rows)]) for name, rows in found.items()}
    return {name: m[0] if name.endswith("bias") or "norm" in name.lower() else m for name, m in matrices.items()}


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """The table that ``load_weights`` reads."""
    rows = [(name, i, row.tolist()) for name, matrix in weights.items() for i, row in enumerate(np.atleast_2d(matrix))]
    return spark.createDataFrame(rows, "tensor string, row_index long, weights array<float>")


# The error function is smooth, so a cubic between close points is exact to about 1e-12.
_STEP = 1 / 512
_GRID = np.arange(-6, 6 + 2 * _STEP, _STEP)
_ERF = np.array([math.erf(x) for x in _GRID])
_SLOPE = 2 / np.sqrt(np.pi) * np.exp(-(_GRID**2)) * _STEP


def erf(x: np.ndarray) -> np.ndarray:
    """The error function."""
    place = (np.clip(x, -6, 6) + 6) / _STEP
    at = place.astype(np.int64)
    t = place - at
    a, b, slope_a, slope_b = _ERF[at], _ERF[at + 1], _SLOPE[at], _SLOPE[at + 1]
    return a + t * (slope_a + t * (3 * (b - a) - 2 * slope_a - slope_b + t * (2 * (a - b) + slope_a + slope_b)))


class Classifier:
    """Maps padded ``(ids, mask)`` to two logits per row, and gives the gradients of the cross-entropy."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.layers = 1 + max(int(name.split(".")[2]) for name in weights if name.startswith("transformer.layer."))

    def _linear(self, name: str, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[f"{name}.weight"].T + self.weights[f"{name}.bias"]

    def _norm(self, name: str, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        centred = x - x.mean(axis=-1, keepdims=True)
        scale = 1 / np.sqrt((centred**2).mean(axis=-1, keepdims=True) + NORM_EPSILON)
        unit = centred * scale
        return unit * self.weights[f"{name}.weight"] + self.weights[f"{name}.bias"], (unit, scale)

    def _forward(self, ids: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        w = self.weights
        x = w["embeddings.word_embeddings.weight"][ids] + w["embeddings.position_embeddings.weight"][: ids.shape[1]]
        x, seen = self._norm("embeddings.LayerNorm", x)
        steps: list = [seen]
        rows, length, width = x.shape
        heads = lambda v: v.reshape(rows, length, width // HEAD_DIM, HEAD_DIM).transpose(0, 2, 1, 3)
        hidden = np.where(mask, 0.0, HIDDEN)[:, None, None, :]
        for layer in range(self.layers):
            at = f"transformer.layer.{layer}"
            q, k, v = (heads(self._linear(f"{at}.attention.{part}_lin", x)) for part in "qkv")
            scores = q @ k.transpose(0, 1, 3, 2) / np.sqrt(HEAD_DIM) + hidden
            share = np.exp(scores - scores.max(axis=-1, keepdims=True))
            share /= share.sum(axis=-1, keepdims=True)
            mixed = (share @ v).transpose(0, 2, 1, 3).reshape(rows, length, width)
            y, first = self._norm(f"{at}.sa_layer_norm", x + self._linear(f"{at}.attention.out_lin", mixed))
            wide = self._linear(f"{at}.ffn.lin1", y)
            normal = (1 + erf(wide / np.sqrt(2))) / 2
            out, second = self._norm(f"{at}.output_layer_norm", y + self._linear(f"{at}.ffn.lin2", wide * normal))
            steps.append((x, q, k, v, share, mixed, first, y, wide, normal, second))
            x = out
        pooled = self._linear("pre_classifier", x[:, 0])
        steps.append((x, pooled))
        return self._linear("classifier", np.maximum(pooled, 0)), steps

    def __call__(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._forward(ids, mask)[0]

    def gradients(self, ids: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
        """Mean cross-entropy of the labels, and its gradient for every weight."""
        logits, steps = self._forward(ids, mask)
        logits = logits - logits.max(axis=1, keepdims=True)
        share = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        rows = np.arange(len(labels))
        loss = float(-np.log(np.maximum(share[rows, labels], 1e-300)).mean())
        found: Weights = {}

        def linear(name: str, x: np.ndarray, slope: np.ndarray) -> np.ndarray:
            flat = slope.reshape(-1, slope.shape[-1])
            found[f"{name}.weight"], found[f"{name}.bias"] = flat.T @ x.reshape(-1, x.shape[-1]), flat.sum(axis=0)
            return slope @ self.weights[f"{name}.weight"]

        def norm(name: str, seen: tuple, slope: np.ndarray) -> np.ndarray:
            unit, scale = seen
            found[f"{name}.weight"], found[f"{name}.bias"] = (slope * unit).sum(axis=(0, 1)), slope.sum(axis=(0, 1))
            inner = slope * self.weights[f"{name}.weight"]
            return scale * (inner - inner.mean(axis=-1, keepdims=True) - unit * (inner * unit).mean(axis=-1, keepdims=True))

        share[rows, labels] -= 1
        x, pooled = steps.pop()
        slope = linear("classifier", np.maximum(pooled, 0), share / len(labels)) * (pooled > 0)
        dx = np.zeros_like(x)
        dx[:, 0] = linear("pre_classifier", x[:, 0], slope)
        heads = lambda v, like: v.reshape(*v.shape[:2], like.shape[1], HEAD_DIM).transpose(0, 2, 1, 3)
        flat = lambda v: v.transpose(0, 2, 1, 3).reshape(v.shape[0], v.shape[2], -1)
        for layer in reversed(range(self.layers)):
            at = f"transformer.layer.{layer}"
            x, q, k, v, share, mixed, first, y, wide, normal, second = steps.pop()
            dy = norm(f"{at}.output_layer_norm", second, dx)
            bell = np.exp(-(wide**2) / 2) / np.sqrt(2 * np.pi)
            dwide = linear(f"{at}.ffn.lin2", wide * normal, dy) * (normal + wide * bell)
            dx = norm(f"{at}.sa_layer_norm", first, dy + linear(f"{at}.ffn.lin1", y, dwide))
            dmixed = heads(linear(f"{at}.attention.out_lin", mixed, dx), q)
            dshare = dmixed @ v.transpose(0, 1, 3, 2)
            dscores = share * (dshare - (dshare * share).sum(axis=-1, keepdims=True)) / np.sqrt(HEAD_DIM)
            for part, slope in (("q", dscores @ k), ("k", dscores.transpose(0, 1, 3, 2) @ q), ("v", share.transpose(0, 1, 3, 2) @ dmixed)):
                dx = dx + linear(f"{at}.attention.{part}_lin", x, flat(slope))
        dx = norm("embeddings.LayerNorm", steps.pop(), dx)
        for name, places in (("word", ids), ("position", np.broadcast_to(np.arange(ids.shape[1]), ids.shape))):
            full = f"embeddings.{name}_embeddings.weight"
            found[full] = np.zeros_like(self.weights[full])
            np.add.at(found[full], places, dx)
        return loss, found
