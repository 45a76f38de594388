"""Whitening of vectors by the principal components of their covariance.

Sums and products run in Spark, where each task adds up its own rows; the
driver holds one square matrix of the vectors' length.  Its eigenvectors come
from spectral divide and conquer: the orthogonal polar factor of the shifted
matrix (by dynamically weighted Halley steps) is +1 on the eigenvectors above the shift and
-1 on those below, which gives the projector on either half.  Each half is
split again until single components are left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shifts to try, in spreads of the eigenvalues from their mean, for when one lies on an eigenvalue.
SHIFTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.57, 0.83, -0.87, 0.05, -0.03)
LONG_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors and their sums, unit eigenvectors as columns, and their eigenvalues, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def scaled_deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times every row's distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Rows on the components, each in units of its standard deviation."""
        return (self.scaled_deviations(x) / self.n) @ (self.components / np.sqrt(self.eigenvalues))


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix's polar decomposition."""
    size = len(a)
    x, low, eye = a / np.linalg.norm(a), np.finfo(float).eps, np.eye(size)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = math.sqrt(1 + d)
        p = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        top = np.linalg.qr(np.vstack([math.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / math.sqrt(r) * top[:size] @ top[size:].T
        change, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        if low > 1 - 1e-15 and change < 1e-10:
            break
    return x


def _split(a: np.ndarray, rest: float) -> tuple[np.ndarray, int] | None:
    """A rotation after which ``a`` falls into two blocks, and the size of the upper one; None if it needs none."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / math.sqrt(size)
    best: tuple[float, np.ndarray, int] | None = None
    # The median of the diagonal halves most matrices; the mean always has eigenvalues on both sides.
    for shift in (float(np.median(np.diag(a))), *(mean + s * spread for s in SHIFTS)):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        upper = round(float(np.trace(projector)))
        if not 0 < upper < size:
            continue
        start = np.random.default_rng(size).normal(size=(size, upper))
        span = np.linalg.qr(projector @ start)[0]
        turn = np.linalg.qr(projector @ span, mode="complete")[0]
        left = np.linalg.norm(turn[:, upper:].T @ a @ turn[:, :upper])
        if best is None or left < best[0]:
            best = left, turn, upper
        if left <= rest:
            break
    return None if best is None else best[1:]


def eigen_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    size = len(matrix)
    rest = 16 * size * np.finfo(float).eps * max(np.linalg.norm(matrix), np.finfo(float).tiny)
    vectors, todo = [], [np.eye(size)]
    while todo:
        basis = todo.pop()
        a = basis.T @ matrix @ basis
        a = (a + a.T) / 2
        # What is diagonal already, equal eigenvalues included, is finished.
        found = _split(a, rest) if np.linalg.norm(a - np.diag(np.diag(a))) > rest / 16 else None
        if found is None:
            vectors.append(basis)
        else:
            turn, upper = found
            todo += [basis @ turn[:, :upper], basis @ turn[:, upper:]]
    columns = np.hstack(vectors) if size else np.zeros((0, 0))
    values = np.einsum("ij,ik,kj->j", columns, matrix, columns)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over blocks of all vectors, flat; each task adds up its own blocks first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                more = part(_matrix(batch.column(0))).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    rows = vectors.select(column).mapInArrow(add_up, f"place int, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(rows.collect())])


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit on every row of ``vectors``, whose ``column`` holds whole numbers, equally many in each row.

    Sums are exact.  The covariance (divisor ``n``) is centred before
    multiplying, so a mean far from zero costs no digits.  Directions in
    which the vectors do not differ are left out; None if there is no row.
    """
    n = vectors.count()
    if n == 0:
        return None
    sums = _summed(vectors, column, lambda x: x.sum(0), "long").astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _summed(vectors, column, products, "double").reshape(len(sums), -1) / n
    values, columns = eigen_components(covariance)
    keep = values[:components] > len(sums) * np.finfo(float).eps * values[:1].max(initial=0)
    return Whitening(n, sums, columns[:, :components][:, keep], values[:components][keep], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: the largest absolute difference."""
    size = len(model.eigenvalues)
    if size == 0:
        return 0.0
    total = _summed(vectors, column, lambda x: (z := model.whitened(x)).T @ z, "double")
    return float(np.abs(total.reshape(size, size) / model.n - np.eye(size)).max())


def whiten(vector: Column | str, model: Whitening) -> Column:
    """Each vector's ``whitened`` values, one per component, and ``deviation``.

    ``deviation`` is the exact squared length of ``n`` times the distance from
    the mean, null where a long cannot hold it.
    """

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def rows(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        off = model.scaled_deviations(x)
        if x.size and float(np.abs(off).max()) ** 2 * x.shape[1] >= LONG_MAX:
            exact = [sum(int(v) ** 2 for v in row) for row in off]
            squares = pa.array([s if s <= LONG_MAX else None for s in exact], pa.int64())
        else:
            squares = pa.array((off**2).sum(1), pa.int64())
        z = pa.array(list(model.whitened(x)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([squares, z], ["deviation", "whitened"])

    return rows(vector)
