"""Whitening: vectors turned and scaled so that their components have variance 1 and no correlation.

The rows, centred exactly in whole numbers, are reduced by QR a batch at a time, the triangles of all
tasks by further rounds of QR, until one triangle as small as a single task's stands for the table.
Householder reflections bring it to two diagonals, the quotient-difference algorithm with
shifts finds its singular values to full relative accuracy, and twisted factorisations give a
direction for each.  No covariance matrix is ever formed for this, which would square the errors.

Rows with a null vector or a null component take no part.  Vectors may differ in length;
missing components count as 0.  Repeated rows and ids count as often as they stand there.
Directions in which the vectors do not vary have no whitened component, so a table of equal
vectors, or an empty one, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.hard_negatives import as_matrix
from logstats.session import checkpoint

_TRIANGLES_AT_ONCE = 64
_TINY = np.finfo(float).tiny
_ROUNDING = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the one above it, and ``right``: for some orthogonal U, ``matrix`` is U B right.T."""
    a = matrix.astype(float).copy()
    n = a.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length > 0 else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    found: list[float] = []
    parts = [(list(diagonal**2), list(above**2), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while q:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= _ROUNDING**2 * (shifted + q[i + 1])), None)
            if len(q) == 1 or cut == len(e) - 1:
                found.append(shifted + q.pop())
                if e:
                    e.pop()
                continue
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
            # The unshifted sweep bounds the least value from below: its pivots are the inverse's diagonal.
            swept, off, pivots = _sweep(q, e, 0.0)
            shift = 0.0 if min(pivots) <= 0 else (1 - 8 * _ROUNDING) / sum(1 / p for p in pivots)
            trial = _sweep(q, e, shift)
            if shift and min(trial[2]) >= 0:
                (q, e, _), shifted = trial, shifted + shift
            else:
                q, e = swept, off
    return np.sort(found)[::-1]


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference transform with a shift; all pivots are positive if the shift was small enough."""
    pivot, pivots, new_q, new_e = q[0] - shift, [q[0] - shift], [], []
    for below, off in zip(q[1:], e, strict=True):
        new_q.append(pivot + off)
        ratio = below / (new_q[-1] or _TINY)
        new_e.append(off * ratio)
        pivot = pivot * ratio - shift
        pivots.append(pivot)
    return [*new_q, pivot], new_e, pivots


class Twisted:
    """Factors of B.T B - value I that meet in the middle, where the pivot is least."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n, least = len(diagonal), value * _ROUNDING**2 or _TINY  # stands for pivots that come out as 0
        d = np.maximum(diagonal**2, _TINY)
        ratio = above / np.sqrt(d[:-1]) * np.where(diagonal[:-1] < 0, -1, 1)
        self.down, self.up = np.zeros(n), np.zeros(n)
        self.pivot_down, self.pivot_up = np.zeros(n), np.zeros(n)
        rest, from_top = -value, np.zeros(n)
        for i in range(n):
            from_top[i] = rest
            self.pivot_down[i] = (rest + d[i]) or least
            if i < n - 1:
                self.down[i] = d[i] * ratio[i] / self.pivot_down[i]
                rest = self.down[i] * ratio[i] * rest - value
        rest, from_bottom = d[-1] - value, np.zeros(n)
        for i in reversed(range(n)):
            from_bottom[i] = rest
            if i:
                self.pivot_up[i] = (d[i - 1] * ratio[i - 1] ** 2 + rest) or least
                share = d[i - 1] / self.pivot_up[i]
                self.up[i] = ratio[i - 1] * share
                rest = rest * share - value
        middle = from_top + from_bottom + value
        self.at = int(np.argmin(np.abs(middle)))
        self.middle = middle[self.at] or least

    def solve(self, right: np.ndarray) -> np.ndarray:
        """The vector that the matrix turns into ``right``."""
        x, at, n = right.astype(float).copy(), self.at, len(right)
        for i in range(at):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(n - 1, at, -1):
            x[i - 1] -= self.up[i] * x[i]
        x[:at] /= self.pivot_down[:at]
        x[at + 1 :] /= self.pivot_up[at + 1 :]
        x[at] /= self.middle
        for i in reversed(range(at)):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(at + 1, n):
            x[i] -= self.up[i] * x[i - 1]
        return x


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B.T B for its first ``values``, one a column."""
    found = np.zeros((len(diagonal), len(values)))
    draw = np.random.default_rng(0)
    for k, value in enumerate(values):
        factors = Twisted(diagonal, above, value)
        # Values that nearly agree share a space: each further direction starts across those found in it.
        near = found[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * value]
        x = draw.standard_normal(len(diagonal)) if near.shape[1] else np.eye(len(diagonal))[factors.at]
        for solves_left in reversed(range(4)):
            for _ in range(2):
                x -= near @ (near.T @ x)
                x /= np.linalg.norm(x)
            if solves_left:
                x = factors.solve(x)
                x /= np.linalg.norm(x)
        found[:, k] = x
    return found


@dataclass
class Whitening:
    """What is learnt from a table: exact sums, and the directions of greatest variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """``n`` times each vector less the table's mean, in whole numbers."""
        return _deviations(vectors, self.n, self.sums)


def _deviations(vectors: pa.Array, n: int, sums: list[int]) -> np.ndarray:
    x = as_matrix(vectors, len(sums))
    greatest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if greatest**2 * len(sums) >= 2**63:  # their squares would not fit: Python's integers have no limit
        x = x.astype(object)
    return n * x - np.array(sums, x.dtype)


def _reduce(n: int, sums: list[int]):
    """For a task's rows: the triangle that has the same covariance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, len(sums)))
        for batch in batches:
            centred = _deviations(batch["vector"], n, sums).astype(float) / n / math.sqrt(n)
            triangle = np.linalg.qr(np.vstack([triangle, centred]), mode="r")
        if len(triangle):
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([triangle.ravel()])], ["part", "triangle"])

    return run


def _stack(key: tuple, triangles: pa.Table) -> pa.Table:
    """One triangle in place of several."""
    width = triangles["width"][0].as_py()
    rows = np.concatenate([t.values.to_numpy() for t in triangles["triangle"]]).reshape(-1, width)
    return pa.table({"part": [key[0].as_py()], "triangle": [np.linalg.qr(rows, mode="r").ravel()]})


def usable(rows: DataFrame) -> DataFrame:
    """The rows of ``(id, vector)`` whose vector is whole."""
    return rows.select("id", "vector").where("vector is not null and not exists(vector, x -> x is null)")


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Learn to whiten ``rows (id, vector)`` with whole-number vectors; None for a table without variance."""
    rows = usable(rows)
    n = rows.count()
    by_place = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"))
    sums = [r["sum"] for r in by_place.orderBy("at").collect()]
    if not sums:
        return None
    triangles = checkpoint(rows.mapInArrow(_reduce(n, sums), "part long, triangle array<double>"))
    while triangles.count() > 1:
        groups = triangles.withColumn("width", F.lit(len(sums))).groupBy(F.expr(f"part div {_TRIANGLES_AT_ONCE}"))
        triangles = checkpoint(groups.applyInArrow(_stack, "part long, triangle array<double>"))
    triangle = np.array(triangles.first()["triangle"]).reshape(-1, len(sums))
    square = np.vstack([triangle, np.zeros((len(sums) - len(triangle), len(sums)))])
    diagonal, above, right = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    varying = int((values > values[0] * (len(sums) * _ROUNDING) ** 2).sum())
    if not varying:
        return None
    kept = values[: min(components, varying)]
    return Whitening(n, sums, kept, right @ directions(diagonal, above, kept), float(values.sum()))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows (id, vector)`` as ``(id, deviation, whitened)``.

    ``deviation`` is the sum of the squares of ``n`` times each component's distance from its mean, exact.
    """
    turn = fitted.directions / np.sqrt(fitted.variances) / fitted.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = fitted.deviations(batch["vector"])
            squares = pa.array([int(s) for s in (away * away).sum(axis=1)], pa.decimal128(38))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], squares, pa.array(list(away.astype(float) @ turn), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return usable(rows).select(F.col("id").cast("long"), "vector").mapInArrow(run, "id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of all whitened rows is from the identity, at the worst of its entries."""
    k = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((k, k))
        for batch in batches:
            rows = batch["whitened"].flatten().to_numpy().reshape(-1, k)
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([products.ravel() / fitted.n])], ["products"])

    parts = whitened.select("whitened").mapInArrow(run, "products array<double>").select(F.posexplode("products").alias("at", "x"))
    entries = parts.groupBy("at").agg(F.sum("x").alias("x"))
    return entries.agg(F.max(F.abs(F.col("x") - F.when(F.col("at") % (k + 1) == 0, 1).otherwise(0)))).first()[0]


def whitened_components(rows: DataFrame, components: int = 32) -> DataFrame:
    """One row for each of ``rows (id, vector)`` and component, with what the fit says of both."""
    fitted = fit(rows, components)
    if fitted is None:
        return rows.sparkSession.createDataFrame(
            [], "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    whitened = whiten(rows, fitted)
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(whitened, fitted)).alias("identity_error"))
