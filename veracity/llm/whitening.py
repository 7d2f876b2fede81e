"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

The covariance matrix is summed on the executors. Its eigenvectors are first
found in single precision and then corrected by iterations that consist of
matrix products in extended precision (Ogita and Aishima's method). Each
iteration squares the error. Eigenvalues that are too close to be told apart
that way are separated by solving the small problem of their own subspace.

Vectors that are null, hold null or non-finite entries, or are not as long as
most others are left out. A table without usable vectors has no components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each step squares the error, so single precision needs about two; close eigenvalues take a few more.
LEAST_STEPS, MAX_STEPS = 4, 20
# Components whose variance is not above this share of the largest are numerically zero.
LEAST_SHARE = 1e-12


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction: ``(vectors, eigenvalues, groups, change)``; ``groups`` numbers runs of close eigenvalues."""
    lack = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    product = vectors.T @ (matrix @ vectors)
    product = (product + product.T) / 2
    values = np.diag(product) / (1 - np.diag(lack))
    norm = np.linalg.norm
    limit = 2 * (norm((product - np.diag(values)).astype(float)) + norm(matrix.astype(float)) * norm(lack.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > limit
    change = np.where(apart, (product + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    order = np.argsort(-values)
    groups = np.empty(len(values), int)
    groups[order] = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) < -limit)
    return vectors + vectors @ change, values, groups, float(np.abs(change).max())


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """``vectors`` with each group of close eigenvalues turned into the eigenvectors of its subspace."""
    vectors = vectors.copy()
    for group in np.flatnonzero(np.bincount(groups) > 1):
        own = np.flatnonzero(groups == group)
        # What remains without the mean eigenvalue is small, so double precision resolves the differences.
        shifted = matrix @ vectors[:, own] - values[own].mean() * vectors[:, own]
        small = (vectors[:, own].T @ shifted).astype(float)
        vectors[:, own] = vectors[:, own] @ np.linalg.eigh((small + small.T) / 2)[1].astype(matrix.dtype)
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, exact to double precision.

    The largest entry of each vector is positive.
    """
    scale = float(np.abs(matrix).max()) or 1.0
    exact = (np.asarray(matrix, float) / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for step in range(MAX_STEPS):
        vectors, values, groups, change = _corrected(exact, vectors)
        if change < np.finfo(float).eps / 8 or step >= LEAST_STEPS and change > before / 2:
            break
        before = change
        if groups.max() + 1 < len(groups):
            vectors = _separated(exact, vectors, values, groups)
    order = np.argsort(-values, kind="stable")
    values, vectors = (values[order] * scale).astype(float), vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values, (vectors * np.sign(largest) / np.sqrt((vectors**2).sum(axis=0))).astype(float)


@dataclass
class Moments:
    """Number of vectors, exact sum of each dimension, and covariance (divided by the number)."""

    count: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums], float)


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """The moments of all usable vectors; None if there are none.

    Sums have the type that Spark gives them: exact for whole numbers. The
    mean is taken off before anything is multiplied. The driver gets one
    value per pair of dimensions.
    """
    usable = vectors.where(is_usable(F.col(column))).select(F.col(column).alias("v"))
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size = sizes["size"]
    usable = usable.where(F.size("v") == size)
    count, *sums = usable.agg(F.count("*"), *[F.sum(F.col("v")[i]) for i in range(size)]).first()
    mean = np.array([total / count for total in sums], float)

    def products(frames):
        total = np.zeros((size, size))
        for frame in frames:
            if len(frame):
                centred = np.stack(frame["v"]).astype(float) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    cells = usable.mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    covariance = np.zeros(size * size)
    covariance[cells["cell"]] = cells["value"] / count
    return Moments(count, sums, covariance.reshape(size, size))


@dataclass
class Whitening:
    """A fitted transformation: ``variances`` and ``directions`` (one column each) of the kept components."""

    moments: Moments
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.moments.covariance)

    def whitened(self, vector: Column) -> Column:
        """The components of a vector as an array of doubles; null for vectors that the fit leaves out."""
        mean, matrix = self.moments.mean, self.directions / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def project(rows: pd.Series) -> pd.Series:
            known = rows.dropna()
            found = iter((np.stack(known).astype(float) - mean) @ matrix if len(known) else [])
            return pd.Series([None if row is None else next(found) for row in rows], dtype=object)

        fits = is_usable(vector) & (F.size(vector) == len(mean))
        return project(F.when(fits, vector))


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Fit on all usable vectors; keeps the ``components`` of largest variance, without those that have none."""
    found = moments(vectors, column)
    if found is None:
        return None
    variances, directions = eigenvectors(found.covariance)
    keep = int((variances[:components] > LEAST_SHARE * variances[0]).sum()) if variances[0] > 0 else 0
    return Whitening(found, variances[:keep], directions[:, :keep])


def identity_error(whitened: DataFrame, column: str) -> float:
    """The largest entry, in absolute value, of the whitened vectors' covariance less the identity."""
    found = moments(whitened, column)
    return float(np.abs(found.covariance - np.eye(len(found.sums))).max()) if found else 0.0
