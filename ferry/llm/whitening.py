"""Whitening of embeddings on their leading principal components.

Entries are put on a grid of whole numbers, so equal vectors are equal to the last bit and
sums are exact. The covariance is taken over the distinct vectors, centred before it is
multiplied, as one partial sum per task. Its leading eigenvalues come from bisection on a
tridiagonal form, its components from inverse iteration; both are small and go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import written

#: Steps of the grid in one unit of an entry.
GRID = 256
COMPONENTS = 4
#: Tasks that add up the partial sums of all others.
MERGERS = 32
#: A component whose share of the variance is below this has none to whiten.
LEAST_SHARE = 1e-12
_LONGEST = 2**63 - 1


def grid_vector(vector: Column) -> Column:
    """A vector on the grid, as little-endian whole numbers of 2 bytes, or 8 if one needs them.

    Null if the vector is null, empty or has an entry that is null or not finite. The first
    byte holds the width. Entries past the range of a long take its nearest value.
    """

    def packed(vectors: pa.Array) -> pa.Array:
        ends, flat = vectors.offsets.to_numpy() - vectors.offsets[0].as_py(), vectors.flatten()
        values = np.floor(GRID * flat.to_numpy(zero_copy_only=False).astype(np.float64))  # nulls become NaN
        out = []
        for start, end, valid in zip(ends[:-1], ends[1:], vectors.is_valid().to_pylist()):
            v = values[start:end]
            if not valid or start == end or not np.isfinite(v).all():
                out.append(None)
            elif np.abs(v).max() < 2**15:
                out.append(b"\x02" + v.astype("<i2").tobytes())
            else:
                out.append(b"\x08" + np.array([max(-_LONGEST, min(_LONGEST, int(x))) for x in v], "<i8").tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(packed, "binary")(vector)


def unpack(vectors: pa.Array) -> np.ndarray:
    """Packed vectors of one length as a matrix of longs."""
    rows = [np.frombuffer(v, "<i2" if v[0] == 2 else "<i8", offset=1) for v in vectors.to_pylist()]
    return np.array(rows, np.int64)


def _dimensions(packed: Column) -> Column:
    return ((F.octet_length(packed) - 1) / F.when(F.hex(F.substring(packed, 1, 1)) == "02", 2).otherwise(8)).cast("int")


def _added(parts: list[np.ndarray]) -> np.ndarray:
    return np.sum(parts, axis=0) if parts else np.zeros(0)


def _sum_over(rows: DataFrame, part) -> np.ndarray:
    """The sum of an array that ``part`` makes of every batch of packed vectors, in two steps of tasks.

    Doubles add up as doubles, and whole numbers, as Python's, exactly.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = None
        for b in batches:
            if b.num_rows:
                new = part(unpack(b.column(0)))
                parts = new if parts is None else parts + new
        yield _as_row(parts)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for row in map(_from_row, b.column(0).to_pylist()):
                total = row if total is None else total if row is None else total + row
        yield _as_row(total)

    partial = rows.mapInArrow(first, "part binary").where("part is not null")
    merged = partial.repartition(MERGERS).mapInArrow(again, "part binary").where("part is not null")
    return _added([_from_row(r.part) for r in merged.collect()])


def _as_row(array: np.ndarray | None) -> pa.RecordBatch:
    """Doubles as their bytes, whole numbers of any size as text."""
    if array is None:
        data = None
    elif array.dtype == object:
        data = b"i" + ",".join(map(str, array.tolist())).encode()
    else:
        data = b"f" + array.tobytes()
    return pa.record_batch([pa.array([data], pa.binary())], ["part"])


def _from_row(data: bytes) -> np.ndarray:
    if data[:1] == b"i":
        return np.array([int(x) for x in bytes(data[1:]).decode().split(",")], object)
    return np.frombuffer(data, np.float64, offset=1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q of ``Q T Q' = matrix``, by Householder reflections."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each x: the negative pivots of a Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, found = d[0] - x, np.zeros(len(x), np.int64)
    for i in range(len(d)):
        if i:
            with np.errstate(over="ignore"):
                pivot = d[i] - x - e[i - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_values(d: np.ndarray, e: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([e, [0]])) + np.abs(np.concatenate([[0], e]))
    low, high = np.full(count, (d - reach).min()), np.full(count, (d + reach).max())
    wanted = len(d) - np.arange(count)
    for _ in range(200):
        middle = (low + high) / 2
        under = count_below(d, e, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)
        if np.all(high - low <= 2 * np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high))):
            break
    return (low + high) / 2


def _solve(d: np.ndarray, e: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) y = right by elimination with row exchanges."""
    n, tiny = len(d), np.finfo(float).eps * max(np.abs(d).max(), np.abs(e).max(initial=0), np.finfo(float).tiny)
    rows = np.zeros((n, 3))  # the diagonal and the two entries right of it
    rows[:, 0], rows[:-1, 1], y = d - shift, e, right.copy()
    for i in range(n - 1):
        below = np.array([e[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            y[i], y[i + 1] = y[i + 1], y[i]
        if rows[i, 0] == 0:
            rows[i, 0] = tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1] = [below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0]
        y[i + 1] -= factor * y[i]
    for i in reversed(range(n)):
        ahead = rows[i, 1] * y[i + 1] if i + 1 < n else 0
        ahead += rows[i, 2] * y[i + 2] if i + 2 < n else 0
        y[i] = (y[i] - ahead) / (rows[i, 0] if abs(rows[i, 0]) > tiny else tiny)
    return y


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are kept orthogonal to each other while
    they are iterated. The sign is such that the largest entry of a vector is positive.
    """
    if not matrix.any():
        return np.zeros(min(count, len(matrix))), np.eye(len(matrix))[:, :count]
    d, e, q = tridiagonal(matrix)
    values = leading_values(d, e, min(count, len(d)))
    scale, draw, found = max(np.abs(values).max(initial=0), np.finfo(float).tiny), np.random.default_rng(1), []
    for k, value in enumerate(values):
        close = [found[j] for j in range(k) if values[j] - value <= 1e-3 * scale]
        # Equal eigenvalues are told apart a little, or all would lead to one vector.
        shift, y = value - k * np.finfo(float).eps * scale, draw.standard_normal(len(d))
        for _ in range(6):
            for other in close + close:
                y = y - (y @ other) * other
            y = _solve(d, e, shift, y / np.linalg.norm(y))
            y /= np.linalg.norm(y)
        for other in close + close:
            y = y - (y @ other) * other
        found.append(y / np.linalg.norm(y))
    vectors = q @ np.array(found).reshape(-1, len(d)).T
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values, vectors * signs


class Whitening:
    """Count and sums of the fitted vectors, and the components that whiten them."""

    def __init__(self, fitted: DataFrame, components: int = COMPONENTS):
        """Fit to distinct packed vectors of one length."""
        sums = _sum_over(fitted, lambda x: np.array([len(x), *x.astype(object).sum(axis=0)], object))
        self.n, self.sums = int(sums[0]), np.array(sums[1:], object)
        self.mean = np.array([s / self.n for s in self.sums])
        mean, size = self.mean, len(self.mean)
        products = _sum_over(fitted, lambda x: ((x - mean).T @ (x - mean)).ravel())
        covariance = products.reshape(size, size) / self.n
        values, vectors = leading_components((covariance + covariance.T) / 2, components)
        kept = values > LEAST_SHARE * max(np.trace(covariance), np.finfo(float).tiny)
        self.explained = values[kept] / np.trace(covariance)
        self.projection = vectors[:, kept] / np.sqrt(values[kept])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n x - S)^2, exact; None past the range of a long."""
        bound = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if bound * bound * len(self.sums) <= _LONGEST:
            return ((self.n * x - self.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        found = ((self.n * x.astype(object) - self.sums) ** 2).sum(axis=1)
        return [int(v) if v <= _LONGEST else None for v in found]

    def identity_error(self, fitted: DataFrame) -> float:
        """Largest absolute entry of the whitened vectors' covariance minus the identity."""
        k, apply = self.projection.shape[1], self.apply
        mean = _sum_over(fitted, lambda x: apply(x).sum(axis=0)) / self.n
        products = _sum_over(fitted, lambda x: ((apply(x) - mean).T @ (apply(x) - mean)).ravel())
        return float(np.abs(products.reshape(k, k) / self.n - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Rows without a vector, or with an entry that is null or not finite, are dropped. So are
    vectors of another length than the commonest (the longer of equally common ones).
    Repeated rows are whitened each, but fitted once. Components are numbered from 1 by
    falling eigenvalue; there are fewer than asked for where the vectors vary in fewer
    directions, and none for an empty table or a single distinct vector. A covariance takes
    the square of the dimensions in every task.
    """
    packed = rows.select(key, grid_vector(F.col(vector)).alias("x")).where("x is not null")
    packed = written(packed.withColumn("size", _dimensions(F.col("x"))), "vectors")
    common = packed.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    out = "component:int,n:long,deviation:long,whitened:double,explained:double,identity_error:double"
    if common is None:
        return packed.select(key, F.inline(F.array().cast(f"array<struct<{out}>>")))
    packed = packed.where(F.col("size") == common["size"])
    fitted = written(packed.select("x").distinct(), "fitted")
    model = Whitening(fitted, components)
    error = model.identity_error(fitted) if len(model.explained) else 0.0

    def projected(vectors: pa.Array) -> pa.Array:
        x, k = unpack(vectors).reshape(len(vectors), -1), len(model.explained)
        rows, values = len(x), model.apply(x).ravel() if len(x) else np.zeros(0)
        columns = [
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, model.n)),
            pa.array([d for d in (model.deviations(x) if rows else []) for _ in range(k)], pa.int64()),
            pa.array(values), pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * k, error)),
        ]
        flat = pa.StructArray.from_arrays(columns, [c.split(":")[0] for c in out.split(",")])
        return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * k, pa.int32()), flat)

    return packed.select(key, F.inline(F.arrow_udf(projected, f"array<struct<{out}>>")("x")))
