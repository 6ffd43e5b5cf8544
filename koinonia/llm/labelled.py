"""Labelled documents for training, and the share that is held out of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is trained on at most.
SAMPLE = 6_000


def held_out(key: Column) -> Column:
    """A quarter of all documents, told by their id, whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", size: int = SAMPLE) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of up to ``size`` labelled documents that are not held out.

    The choice follows a hash of the id, so it is the same on every run.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key)))
    chosen = usable.select(F.col(key).alias("chosen"), F.col(label).alias("label")).orderBy(F.xxhash64("chosen"), "chosen", "label").limit(size)
    rows = docs.join(F.broadcast(chosen), F.col(key) == F.col("chosen")).select("chosen", F.coalesce(text, F.lit("")).alias("text"), "label")
    found = rows.toArrow().sort_by([("chosen", "ascending"), ("text", "ascending")])
    return found.column("text").combine_chunks(), found.column("label").to_numpy().astype(np.float64)


class Adam:
    """Gradient steps for a set of named arrays."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.values[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.values[k].dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def calibrated(scores: np.ndarray, labels: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds of label 1 (logistic regression)."""
    x = np.stack([scores, np.ones_like(scores)], 1).astype(np.float64)
    w = np.array([1.0, 0.0])
    for _ in range(rounds if len(scores) else 0):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        w -= np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0]))
    return float(w[0]), float(w[1])
