"""Nearest vectors by inner product, through an index on pieces of binary codes.

Learned rotations turn every vector into a binary code whose Hamming
distances follow the angles between vectors.  Codes are split into substrings
and each is indexed.  Two codes within a radius ``r`` must agree in at least
one of ``m`` substrings up to ``r // m`` bits, so probing the index with that
many flipped bits finds every code within the radius; their vectors are then
ranked by the true measure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
PIECES = BITS // 16
SAMPLE_ROWS = 8192
BLOCK_ROWS = 16384
BLOCK_QUERIES = 4096


@dataclass(frozen=True)
class CodeModel:
    """Rotations side by side (``dimensions + 1`` x ``BITS``), the largest norm, and the search radius."""

    rotation: np.ndarray
    norm: float
    radius: int

    def widen(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate makes all norms equal, so that angles order rows like inner products do."""
        rest = np.sqrt(np.maximum(0, self.norm**2 - (vectors**2).sum(1)))
        return np.hstack([vectors, rest[:, None]])

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of queries: for them the extra coordinate is zero, so it leaves their inner products alone."""
        return self.codes(np.hstack([vectors, np.zeros((len(vectors), 1))]))

    def codes(self, wide: np.ndarray) -> np.ndarray:
        """Codes as 16-bit substrings."""
        return np.packbits(wide @ self.rotation > 0, axis=1).view(np.uint16)


def _distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Differing bits between a code and each of many, 64 at a time."""
    differing = np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64))
    return sum(differing[:, i].astype(np.int16) for i in range(differing.shape[1]))


def _learn_rotation(wide: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Principal axes, rotated so that the signs lose as little of the vectors as possible."""
    _, axes = np.linalg.eigh(wide.T @ wide)
    axes = axes[:, ::-1][:, : min(64, wide.shape[1])]
    z = wide @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(z @ turn > 0, 1.0, -1.0).T @ z)
        turn = (u @ v).T
    return axes @ turn


def fit_codes(sample: np.ndarray, norm: float, k: int, found: float = 0.98, queries: int = 256) -> CodeModel:
    """Learn the codes, and the radius that holds the share ``found`` of the sample's true ``k`` nearest rows.

    In the whole table the nearest rows are nearer than in the sample, so the
    radius errs on the safe side.
    """
    wide = CodeModel(np.zeros((0, 0)), norm, 0).widen(sample)
    turns: list[np.ndarray] = []
    while sum(t.shape[1] for t in turns) < BITS:
        turns.append(_learn_rotation(wide, len(turns)))
    model = CodeModel(np.hstack(turns)[:, :BITS], norm, BITS)
    codes, asked, distances = model.codes(wide), model.query_codes(sample[:queries]), []
    for i in range(min(queries, len(sample)) if len(sample) > k + 1 else 0):
        score = sample @ sample[i]
        score[i] = -np.inf
        distances.append(_distance(codes[np.argpartition(-score, k)[:k]], asked[i]))
    radius = int(np.ceil(np.quantile(np.concatenate(distances), found))) if distances else BITS
    return CodeModel(model.rotation, norm, radius)


class _Index:
    """The codes of one block of rows, by the value of each substring."""

    def __init__(self, model: CodeModel, ids: np.ndarray, vectors: np.ndarray):
        self.model, self.ids, self.vectors = model, ids, vectors
        self.codes = model.codes(model.widen(vectors))
        self.pieces = [np.unique(self.codes[:, j], return_inverse=True) for j in range(PIECES)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code is within the radius: probe every substring, then count all bits."""
        hit = np.zeros(len(self.ids), bool)
        for (values, bucket), own in zip(self.pieces, code):
            hit |= (np.bitwise_count(values ^ own) <= radius // PIECES)[bucket]
        rows = np.flatnonzero(hit)
        return rows[_distance(self.codes[rows], code) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows found; the radius grows until there are k, or all rows."""
        radius = self.model.radius
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= BITS:
                break
            radius += PIECES
        # Summed row by row, so that equal vectors get equal scores wherever they stand.
        score, ids = (self.vectors[rows] * query).sum(1), self.ids[rows]
        if len(rows) > k:
            keep = score >= -np.partition(-score, k - 1)[k - 1]
            score, ids = score[keep], ids[keep]
        best = np.lexsort((ids, -score))[:k]
        return ids[best], score[best]


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, rows that repeat an id and its vector once."""
    ids = table.column("_id").to_numpy()
    vectors = table.column("_vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = vectors.astype(float).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[:2], ids)) if len(ids) else np.zeros(0, np.int64)
    ids, vectors = ids[order], vectors[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1)
    return ids[new], vectors[new]


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for every row of ``queries``.

    Returns ``query_id, rank`` (from 1), the id and ``score``, nearest first and
    ties by the smaller id; a row is no neighbour of its own id.  Vectors that
    are null, zero, of another than the most frequent length, or hold a null or
    non-finite number take no part, nor do null ids.

    Codes are fitted on at most ``SAMPLE_ROWS`` rows; every row is indexed.
    Rows are dealt into blocks of about ``BLOCK_ROWS``, queries into blocks of
    about ``BLOCK_QUERIES``, and each task searches one block for one block of
    queries, so its memory does not grow with the table.
    """

    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("_id"), vector.alias("_vector")).where(
            F.col("_id").isNotNull() & _usable(F.col("_vector"))
        )

    base, asked = rows(vectors), rows(queries)
    square = F.aggregate("_vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = base.groupBy(F.size("_vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], result)
    base, asked = (df.where(F.size("_vector") == usual["size"]) for df in (base, asked))
    sample = base.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS).select("_vector").collect()
    model = fit_codes(np.array([r[0] for r in sample]), math.sqrt(usual["square"]), k)

    row_blocks = math.ceil(usual["n"] / BLOCK_ROWS)
    query_blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def deal(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("_id"), F.lit(blocks)).alias(own)
        return df.select("_id", "_vector", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(here: pa.Table, there: pa.Table) -> pa.Table:
        out = []
        if len(here) and len(there):
            index, (ids, asked_vectors) = _Index(model, *_arrays(here)), _arrays(there)
            for query_id, query, code in zip(ids, asked_vectors, model.query_codes(asked_vectors)):
                found, score = index.nearest(query_id, query, code, k)
                out.append((np.full(len(found), query_id), found, score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", id_col, "score"), columns)))

    blocks = ["_rows", "_queries"]
    found = (
        deal(base, "_rows", row_blocks, "_queries", query_blocks).groupBy(*blocks)
        .cogroup(deal(asked, "_queries", query_blocks, "_rows", row_blocks).groupBy(*blocks))
        .applyInArrow(search, f"query_id long, {id_col} long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.select("query_id", rank.alias("rank"), id_col, "score").where(F.col("rank") <= k)
