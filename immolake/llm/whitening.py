"""Whitening of embeddings: centred, uncorrelated, and of unit variance along each axis.

The sums and the centred covariance are added up in Spark, one small matrix per task. The
leading components come from the covariance alone, whose size is the dimension: Householder
reflections make it tridiagonal, Sturm counts bisect its leading eigenvalues, and inverse
iteration finds their vectors, made orthogonal within clusters of close eigenvalues. The
components then go to every task, which projects its own vectors.

Odd input: null or empty vectors, vectors with null or non-finite entries and vectors of
another length than most drop out; repeated rows count each time; an axis without variance
cannot be scaled and is left out, so an empty table, or one of equal vectors, gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.vectors import as_matrix, whole_vectors

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Moments:
    """The number of vectors, their sum in each dimension, and their covariance (divisor n)."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The whole part of the mean is exact, also when sums exceed what a float can tell apart."""
        return np.array([float(s // self.n) + float(s % self.n) / self.n for s in self.sums])


def _number_kind(rows: DataFrame, vector_col: str):
    return np.float64 if rows.schema[vector_col].dataType.elementType.typeName() in ("float", "double") else np.int64


def _added(rows: DataFrame, vector_col: str, kind, task_sums, added: str) -> dict[int, list]:
    """Sums over all tasks of the arrays that ``task_sums(matrices)`` yields, by their number."""

    def run(batches):
        total = task_sums(as_matrix(batch.column(0), kind) for batch in batches if batch.num_rows)
        if total is not None:
            lines = [line.tolist() for line in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines)], ["line", "items"])

    parts = rows.select(vector_col).mapInArrow(run, f"line int, items array<{added}>").select("line", F.posexplode("items"))
    exact = "decimal(38,0)" if added == "bigint" else added
    sums = parts.groupBy("line", "pos").agg(F.sum(F.col("col").cast(exact)).alias("value"))
    found: dict[int, list] = {}
    for row in sums.orderBy("line", "pos").collect():  # as many rows as a matrix has entries
        found.setdefault(row["line"], []).append(row["value"])
    return found


def moments(rows: DataFrame, vector_col: str = "vector") -> Moments | None:
    """Moments of all vectors, each centred before it is multiplied; None if there are none.

    Two passes: one for the mean, one for the centred products.
    """
    kind = _number_kind(rows, vector_col)
    whole = kind == np.int64

    def count_and_sum(matrices):
        lines = None
        for x in matrices:
            # The halves of whole numbers are added apart, so that no sum overflows.
            parts = [x >> 32, x & 0xFFFFFFFF] if whole else [x]
            part = np.stack([np.full(x.shape[1], len(x), x.dtype), *(p.sum(axis=0) for p in parts)])
            lines = part if lines is None else lines + part
        return lines

    found = _added(rows, vector_col, kind, count_and_sum, "bigint" if whole else "double")
    if not found:
        return None
    n = int(found[0][0])
    sums = [(int(high) << 32) + int(low) for high, low in zip(found[1], found[2])] if whole else found[1]
    centre = Moments(n, sums, np.empty(0)).mean

    def products(matrices):
        total = None
        for x in matrices:
            y = x - centre
            total = y.T @ y if total is None else total + y.T @ y
        return total

    covariance = np.array([line for _, line in sorted(_added(rows, vector_col, kind, products, "double").items())]) / n
    return Moments(n, sums, (covariance + covariance.T) / 2)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with Q.T @ matrix @ Q tridiagonal, by Householder reflections."""
    a, n = matrix.astype(float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``x`` (Sturm counts)."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    count, pivot = np.zeros(len(x), int), np.ones(len(x))
    for i, d in enumerate(diagonal):
        pivot = d - x - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, each bisected until its interval cannot shrink."""
    n = len(diagonal)
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - np.arange(k)  # so many eigenvalues lie below any bound above the i-th greatest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(diagonal, off, shift, b):
    """Solve (T - shift) x = b by elimination with row exchanges; a vanishing pivot becomes tiny."""
    n = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    band = np.zeros((n, 3))  # entries i, i+1 and i+2 of row i
    b = b.copy()
    row = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        under = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0])
        if abs(under[0]) > abs(row[0]):
            row, under = under, row
            b[i], b[i + 1] = b[i + 1], b[i]
        row[0] = row[0] if abs(row[0]) > tiny else tiny
        factor = under[0] / row[0]
        band[i] = row
        b[i + 1] -= factor * b[i]
        row = np.array([under[1] - factor * row[1], under[2] - factor * row[2], 0.0])
    band[n - 1] = [row[0] if abs(row[0]) > tiny else tiny, 0, 0]
    x = np.zeros(n + 2)
    for i in reversed(range(n)):
        x[i] = (b[i] - band[i, 1] * x[i + 1] - band[i, 2] * x[i + 2]) / band[i, 0]
    return x[:n]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Axes whose eigenvalue is nothing but rounding are left out.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    scale = np.abs(values).max(initial=0)
    values = values[values > len(matrix) * EPS * scale]
    vectors = np.zeros((len(matrix), len(values)))
    start = np.random.default_rng(0).standard_normal((len(matrix), len(values)))
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            cluster = i
        x = start[:, i]
        near = vectors[:, cluster:i]
        # Equal eigenvalues need shifts that differ a little, or all would find the same vector.
        shift = value - (i - cluster) * 4 * EPS * scale
        for _ in range(6):
            x = _solved(diagonal, off, shift, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, q @ vectors


def whiten(rows: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector: its id and ``whitened``, its projections on the leading components scaled to unit variance.

    Further columns: ``n`` (vectors fitted on), ``deviation`` (for vectors of whole numbers the
    exact sum over dimensions of (n*x - sum)^2, else null), ``explained`` (each component's share
    of the whole variance) and ``identity_error``: how far the covariance of the whitened vectors
    is from the identity, measured over all of them.
    """
    vectors = whole_vectors(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    fit = moments(vectors)
    values, axes = leading_components(fit.covariance, components) if fit else (np.empty(0), None)
    result, kind = "n long, deviation decimal(38,0), whitened array<double>", _number_kind(vectors, "vector")
    if not len(values):
        empty = rows.sparkSession.createDataFrame([], result + ", explained array<double>, identity_error double")
        return vectors.where("false").select(F.col("id").alias(id_col)).join(empty)
    mean, scaled, sums, n = fit.mean, axes / np.sqrt(values), fit.sums, fit.n

    @F.arrow_udf(result)
    def project(column: pa.Array) -> pa.Array:
        x = as_matrix(column, kind)
        deviation = pa.nulls(len(x), pa.decimal128(38, 0))
        if kind == np.int64:
            # Python's whole numbers cannot overflow; int64 is used where it provably suffices.
            most = max(abs(int(x.min(initial=0))), int(x.max(initial=0))) * n + max(map(abs, sums))
            exact = np.int64 if most ** 2 * len(sums) < 2 ** 63 else object
            far = x.astype(exact) * n - np.array(sums, exact)
            deviation = pa.array(map(Decimal, (far * far).sum(axis=1).tolist()), pa.decimal128(38, 0))
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
        lines = pa.ListArray.from_arrays(ends, pa.array(((x - mean) @ scaled).ravel()))
        return pa.StructArray.from_arrays([pa.array(np.full(len(x), n)), deviation, lines], ["n", "deviation", "whitened"])

    projected = vectors.select("id", project("vector").alias("p")).select("id", "p.*")
    spread = moments(projected, "whitened").covariance
    error = float(np.abs(spread - np.eye(len(values))).max())
    shares = F.array(*map(F.lit, (values / np.trace(fit.covariance)).tolist()))
    return projected.withColumns({"explained": shares, "identity_error": F.lit(error)}).withColumnRenamed("id", id_col)
