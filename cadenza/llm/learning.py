"""Bounded labelled samples and the one-dimensional calibration the text classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved

HOLD_OUT_FOLDS = 5


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % HOLD_OUT_FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 3000) -> tuple[DataFrame, dict[int, int]]:
    """Training texts of both classes, and how many labelled rows each class has.

    At most ``per_class`` documents of each class are taken (those with the
    smallest hash of their id, so the choice is repeatable), each with its
    whole ``text``, its ``label`` and ``half``, 0 or 1, to learn and calibrate on different texts.  They are stored, so that
    fitting reads them in tasks and brings only numbers to the driver.
    Held-out documents, null ids, null labels and null texts never enter.
    """
    usable = labels.where(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id")
    ).select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = {int(r[0]): int(r[1]) for r in usable.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    bad, good = (usable.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(bad.union(good)), "doc_id").select("text", "label", half.alias("half"))
    return saved(rows), sizes  # the broadcast side has at most 2 * per_class ids


def collected(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and their labels from columns ``x`` (an array) and ``label``."""
    rows = sorted((tuple(r["x"]), r["label"]) for r in features.select("x", "label").collect())
    return np.array([x for x, _ in rows], dtype=float), np.array([y for _, y in rows], dtype=float)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights and intercept (last) of a ridge logistic regression, by damped Newton steps."""
    if len(y) == 0:
        return np.zeros(x.shape[1] + 1)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    a = np.hstack([(x - centre) / scale, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    penalty = ridge * weight.sum() / len(y) * np.append(np.ones(a.shape[1] - 1), 1e-3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + penalty * w
        hessian = (a * (weight * p * (1 - p) + 1e-9)[:, None]).T @ a + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-8:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * centre / scale).sum())


def class_weights(y: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """Weights that give a class-balanced sample the class shares of all labelled rows."""
    counts = {c: max(1, int((y == c).sum())) for c in (0, 1)}
    total = max(1, sum(sizes.values()))
    return np.array([sizes.get(int(v), 0) / total / counts[int(v)] * len(y) for v in y])
