"""Bounded samples of labelled documents, to fit small models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label): at most ``per_class`` documents of label 0 and of label 1.

    The sample follows a hash of doc_id, so it is the same in every run. Rows
    without a label or doc_id are left out; of conflicting labels the larger holds.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    # Twice per_class rows of two numbers at most, so every executor can hold them.
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps; classes weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1))])
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    weight = 0.5 / np.maximum(share, 1e-9)
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + ridge @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
