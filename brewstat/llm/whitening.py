"""Whitening of embeddings by their principal components.

The covariance of all vectors is taken apart by spectral divide and conquer. The polar
factor of the covariance less a shift is +1 on the directions whose variance lies above
the shift and -1 on the others; it gives two invariant subspaces, which are split again
until single components are left. Polar factors come from the QR-based dynamically
weighted Halley iteration, which needs no more than a handful of QR factorisations.

Spark does the two passes over the vectors, sums and centred products; the driver only
holds matrices of dimension by dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors turned into a matrix at once.
ROWS = 8192
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """The fitted centre and components; ``vectors`` has a unit column per component, by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def scaling(self, components: int) -> np.ndarray:
        """Matrix from centred vectors to the first whitened components; a component without variance gives 0."""
        kept = self.variances[:components]
        noise = len(self.variances) * EPS * self.variances[:1].max(initial=0)
        return self.vectors[:, :components] * np.where(kept > noise, 1 / np.sqrt(np.maximum(kept, noise or 1)), 0)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector holds entries, all of them finite; null vectors and null entries are left out."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)


def of_common_size(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the most frequent number of entries (the larger of two), and that number."""
    sizes = rows.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = sizes["d"] if sizes else 0
    return rows.where(F.size(vector) == d), d


def _summed(rows: DataFrame, vector: str, width: int, kind: str, of) -> np.ndarray:
    """Sum over all rows of ``of(matrix of vectors)``, an array of ``width`` numbers.

    Each task adds up its own rows; the partial arrays are added entry by entry.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total = total + of(np.stack(batch[vector].iloc[at:at + ROWS].to_numpy()))
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(width), "x": total})

    sums = rows.select(vector).mapInPandas(partial, f"i int, x {kind}").groupBy("i").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(width, dtype="int64" if kind == "long" else "float64")
    out[sums["i"].to_numpy("int64")] = sums["x"].to_numpy(out.dtype)
    return out


def covariance(rows: DataFrame, vector: str, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum per dimension and covariance, divided by the number.

    Integer vectors are summed exactly. Vectors are centred before they are multiplied,
    and what rounding leaves of the centre is taken off afterwards.
    """
    whole = rows.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    sums = _summed(rows, vector, d + 1, "long" if whole else "double", lambda m: np.append(m.sum(axis=0), len(m)))
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / max(n, 1)

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return np.append((centred.T @ centred).ravel(), centred.sum(axis=0))

    moments = _summed(rows, vector, d * d + d, "double", products) / max(n, 1)
    left = moments[d * d:]
    return n, sums, moments[:d * d].reshape(d, d) - np.outer(left, left)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by the QR-based dynamically weighted Halley iteration."""
    size = np.linalg.norm(a, 2)
    x, low, eye = a / (size or 1), EPS, np.eye(len(a))
    while True:
        # Weights that lift the smallest singular value, at least ``low``, as near to 1 as one step can.
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        change, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if low > 1 - 1e-8 and change < 1e-8 * len(a):
            return x


def spectral_components(a: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Equal eigenvalues get any orthonormal vectors of their subspace.
    """
    rng = np.random.default_rng(seed)
    scale = np.linalg.norm(a)
    values, vectors = [], []
    stack = [(a, np.eye(len(a)))]
    while stack:
        part, basis = stack.pop()
        size = len(part)
        spread = np.linalg.norm(part - np.trace(part) / max(size, 1) * np.eye(size))
        if size <= 1 or spread <= 4 * EPS * scale:
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        shift, best = np.median(np.diag(part)), None
        for _ in range(8):
            upper = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
            rank = round(float(np.trace(upper)))
            if 0 < rank < size:
                # Twice through the projector: the first columns span its range, the others the rest.
                range_, _ = np.linalg.qr(upper @ rng.standard_normal((size, rank)))
                whole, _ = np.linalg.qr(upper @ range_, mode="complete")
                turned = whole.T @ part @ whole
                left_over = np.linalg.norm(turned[rank:, :rank])
                if best is None or left_over < best[0]:
                    best = left_over, rank, whole, turned
                if left_over <= 8 * size * EPS * scale:
                    break
            # An eigenvalue sits at the shift, or all lie on one side: try near the mean.
            shift = np.trace(part) / size + rng.uniform(-0.3, 0.3) * spread / size
        if best is None:
            raise ArithmeticError("the covariance has no gap to split at")
        _, rank, whole, turned = best
        turned = (turned + turned.T) / 2
        stack.append((turned[:rank, :rank], basis @ whole[:, :rank]))
        stack.append((turned[rank:, rank:], basis @ whole[:, rank:]))
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors).reshape(len(a), len(a))[order].T


def fit(rows: DataFrame, vector: str, d: int) -> Whitening:
    """Whitening of the ``d``-dimensional vectors of all ``rows``."""
    n, sums, cov = covariance(rows, vector, d)
    variances, vectors = spectral_components(cov)
    return Whitening(n, sums, np.maximum(variances, 0), vectors, float(np.trace(cov)))


def whitened(rows: DataFrame, vector: str, model: Whitening, components: int, out: str = "whitened") -> DataFrame:
    """``rows`` with column ``out``: the vector centred, projected on the first components, each over its deviation.

    The model is broadcast; its size is the square of the dimension.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model.mean, model.scaling(components)))

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        mean, scaling = shared.value
        parts = [(np.stack(column.iloc[at:at + ROWS].to_numpy()) - mean) @ scaling for at in range(0, len(column), ROWS)]
        return pd.Series([row for part in parts for row in part], dtype=object)

    return rows.withColumn(out, project(F.col(vector)))


def whiten(rows: DataFrame, vector: str, components: int, out: str = "whitened") -> tuple[DataFrame, Whitening]:
    """Fit a whitening on all usable vectors of ``rows`` and apply it; returns the rows and the model.

    Rows with a null or empty vector, a null or non-finite entry, or another number of
    entries than most rows have, are left out. Repeated rows count as often as they
    stand. Other columns stay, but one named ``out`` is replaced. Without usable vectors
    there are no rows and no components.
    """
    good, d = of_common_size(usable(rows, vector), vector)
    model = fit(good, vector, d)
    return whitened(good, vector, model, components, out), model
