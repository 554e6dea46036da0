"""Follow-the-regularised-leader training of sparse linear models, and the samples they learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Ftrl:
    """FTRL-proximal with a learning rate per coordinate and elastic-net penalties.

    One output is a logistic model, several are a multinomial one. The last feature is
    the bias, which is not penalised.
    """

    def __init__(self, features: int, outputs: int, rate: float = 0.3, l1: float = 1.0, l2: float = 1.0):
        self.z = np.zeros((features + 1, outputs))
        self.n = np.zeros((features + 1, outputs))
        self.rate, self.l2 = rate, l2
        self.l1 = np.full((features + 1, 1), float(l1))
        self.l1[-1] = 0

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1[at], 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int, weight: float = 1.0) -> None:
        """One step on an example with distinct features; a label of a single output is 0 or 1."""
        at, x = np.append(features, len(self.z) - 1), np.append(values, 1.0)
        w = self.weights(at)
        p = probabilities((x @ w)[None])[0]
        if len(p) == 1:
            p[0] -= label
        else:
            p[label] -= 1
        g = weight * x[:, None] * p
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + g * g


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax of each row, or the logistic function where there is one column."""
    if scores.shape[1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -60, 60)))
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes held-out labels likeliest."""
    if not len(labels):
        return 1.0
    rows, grid = np.arange(len(labels)), np.geomspace(0.2, 20, 93)
    loss = [-np.log(probabilities(scores / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def held_out(key: Column) -> Column:
    """The fifth of the documents that no model learns from, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, drawn by a hash of the key, so the same ones each time."""
    count = rows.count()
    share = min(1.0, size / max(count, 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else rows


def even_sample(rows: DataFrame, key: str, label: str, size: int, least: int) -> DataFrame:
    """About ``size`` rows in equal parts for all labels, but ``least`` for each at least; a rarer label gives all its rows."""
    counts = rows.groupBy(label).count().collect()
    part = max(least, size // max(1, len(counts)))
    limits = [(r[0], min(1_000_000_000, part * 1_000_000_000 // r[1])) for r in counts]
    limits = rows.sparkSession.createDataFrame(limits, f"{label} {rows.schema[label].dataType.simpleString()}, below long")
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000_000)) < F.col("below")
    return rows.join(F.broadcast(limits), label).where(drawn).select(rows.columns)
