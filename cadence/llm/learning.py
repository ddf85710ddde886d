"""Labelled samples and the small logistic model that the scoring operators calibrate with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from.

    A document belongs to it when the CRC-32 of its id, written as text, leaves 1 modulo 3. A null
    id does not belong to it.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int
) -> list[tuple[str, int]]:
    """(text, label) of at most `rows_per_class` labelled documents of either class.

    Held-out documents never occur. The sample is fixed by a hash of the document id, so it does
    not depend on partitioning. Texts come whole, and one that occurs several times is kept once. Only the
    bounded list of chosen ids is broadcast.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [
        usable.where(F.col(label) == value)
        .select("doc_id", F.lit(value).alias("label"))
        .orderBy(*order)
        .limit(rows_per_class)
        for value in (0, 1)
    ]
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") > 0)
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select("doc_id", "text", "label")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id * 2654435761 % 2**32, r.doc_id, r.label))
    return list({r.text: (r.text, r.label) for r in rows}.values())


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((features - self.mean) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(
    features: np.ndarray,
    target: np.ndarray,
    times: np.ndarray | None = None,
    ridge: float = 0.1,
    rounds: int = 40,
) -> LogisticModel:
    """Newton's method with a ridge penalty.

    `target` may hold probabilities, and `times` tells how often each row counts. Without rows the
    model gives 0.5 everywhere.
    """
    width = features.shape[1]
    if not len(features):
        return LogisticModel(np.zeros(width), np.ones(width), np.zeros(width + 1))
    times = np.ones(len(features)) if times is None else times
    mean = np.average(features, axis=0, weights=times)
    scale = np.sqrt(np.average((features - mean) ** 2, axis=0, weights=times))
    scale = np.where(scale > 1e-12, scale, 1.0)
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(width + 1)
    penalty = np.full(width + 1, ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (times * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (times * (target - p)) - penalty * weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return LogisticModel(mean, scale, weights)
