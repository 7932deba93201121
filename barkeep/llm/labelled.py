"""Bounded samples of labelled documents for fitting, and logistic regression on a few features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, *,
                    doc_id: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """(``text``, ``y``) of at most ``per_class`` documents of each class.

    ``usable`` is a condition on the label table's rows. Ids are chosen from
    that table by hash, so the choice is random, repeatable and made before any
    text is read. A document labelled more than once counts as 1 if any label
    says so; null ids, null labels and labels without a document are left out.
    """
    known = (
        labels.where(usable & F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("labelled_id"))
        .agg(F.max(F.col(label).cast("int")).alias("y"))
    )
    order = F.xxhash64(F.lit(seed), "labelled_id")
    chosen = [known.where(F.col("y") == y).orderBy(order, "labelled_id").limit(per_class) for y in (0, 1)]
    picked = chosen[0].unionAll(chosen[1])
    rows = docs.select(F.col(doc_id).alias("labelled_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.join(F.broadcast(picked), "labelled_id").select("text", "y")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Calibration:
    """Logistic regression on standardised features, fitted by Newton steps with a small ridge."""

    def __init__(self, features: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._standardised(features)
        self.weights = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], ridge)
        penalty[0] = 1e-3
        for _ in range(50):
            p = sigmoid(x @ self.weights)
            gradient = x.T @ (p - y) + penalty * self.weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
            self.weights -= step * min(1.0, 3.0 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-6:
                break

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.scale])

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._standardised(features) @ self.weights)
