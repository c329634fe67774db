"""Whitening vectors: uncorrelated components of unit variance.

Spark sums up the covariance of all distinct vectors; only that matrix, whose size
is the square of a vector's length, reaches the driver.  Its eigenvectors come from
a fast single-precision solver and are then corrected by matrix products in double
precision (Ogita and Aishima, 2018).  Eigenvalues too close to be told apart that
way are separated by small problems of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import named
from foldcraft.operators.partials import sum_partials
from foldcraft.session import ensure_checkpoint_dir

COMPONENTS = 16
#: Corrections square the error, so a few take it from single to double precision.
MAX_CORRECTIONS = 12


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray,
                    near: float) -> np.ndarray:
    """Turn vectors whose eigenvalues differ by ``near`` or less into eigenvectors."""
    order = np.argsort(values, kind="stable")
    ends = np.flatnonzero(np.diff(values[order]) > near) + 1
    for cluster in np.split(order, ends):
        if len(cluster) > 1:
            basis = np.linalg.qr(vectors[:, cluster])[0]
            inner = basis.T @ (matrix @ basis - values[cluster].mean() * basis)
            vectors[:, cluster] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    size = np.linalg.norm(matrix, 2)
    rounding = 16 * len(matrix) * np.finfo(float).eps * size
    for _ in range(MAX_CORRECTIONS):
        skew = np.eye(len(matrix)) - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        near = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(skew, 2))
        gap = values - values[:, None]
        apart = np.abs(gap) > near
        change = np.where(apart, (turned + values * skew) / np.where(apart, gap, 1), skew / 2)
        vectors = _solve_clusters(matrix, vectors + vectors @ change, values, near)
        if near <= rounding:
            break
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors that add up to ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray          # unit eigenvectors of the covariance, as columns
    variances: np.ndarray           # of the vectors along each direction
    total_variance: float
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus their mean, which is exact for whole numbers up to the division."""
        return (rows * self.n - self.sums) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)

    def apply(self, vector: Column) -> Column:
        """Components of each vector, as ``array<double>``; null for null."""
        width, count = len(self.sums), len(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(column: pa.Array) -> pa.Array:
            known = column.is_valid().to_numpy(zero_copy_only=False)
            out = np.zeros((len(column), count))
            out[known] = self.whitened(
                column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            return pa.ListArray.from_arrays(
                pa.array(np.arange(len(out) + 1, dtype=np.int32) * count), pa.array(out.ravel()),
                mask=pa.array(~known))

        return whiten(vector.cast("array<double>"))


def _covariance(vectors: DataFrame, of, width: int) -> np.ndarray:
    """Mean product of each two components of ``of(rows)``, without the division by n."""

    def products(batch: pd.DataFrame) -> np.ndarray:
        rows = of(np.stack(batch["x"].to_numpy()))
        return (rows.T @ rows).ravel()

    return sum_partials(vectors, ["x"], products, width * width).reshape(width, width)


def fit_whitening(table: DataFrame, vector_col: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening on the distinct vectors of ``table``, each counting once.

    Null vectors are left out; all others need one length and finite entries.
    Directions in which the vectors do not vary cannot be scaled and are left out, so
    there may be fewer than ``components``.  Without vectors the result is None.
    """
    ensure_checkpoint_dir(table.sparkSession)
    vectors = (table.select(named(vector_col).alias("x")).where("x is not null").distinct()
               .select(F.col("x").cast("array<double>").alias("x")).checkpoint())
    first = vectors.first()
    if first is None:
        return None
    width = len(first["x"])

    def count(batch: pd.DataFrame) -> np.ndarray:
        return np.r_[len(batch), np.stack(batch["x"].to_numpy()).sum(axis=0)]

    n, *sums = sum_partials(vectors, ["x"], count, width + 1)
    model = Whitening(int(n), np.array(sums), np.eye(width), np.ones(width), 0.0)
    covariance = _covariance(vectors, model.centred, width) / n
    variances, directions = eigenvectors(covariance)
    varies = variances > width * np.finfo(float).eps * variances.max(initial=0)
    count_kept = min(components, int(varies.sum()))
    model.directions, model.variances = directions[:, :count_kept], variances[:count_kept]
    model.total_variance = float(np.trace(covariance))
    if count_kept:
        found = _covariance(vectors, model.whitened, count_kept) / n
        model.identity_error = float(np.abs(found - np.eye(count_kept)).max())
    return model
