"""Bounded samples of labelled documents, and a small logistic regression for them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` of the documents with each value (0 or 1) of ``label``, with that column as ``label``.

    Which ones follows from a hash of their id, so a rerun draws the same.  A
    document with several labels counts with the smallest.  The drawn ids are
    bounded, so the documents do not move to meet them.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    known = documents.select("doc_id").distinct().join(known, "doc_id")
    draw = F.xxhash64("doc_id", F.lit(label))
    drawn = [known.where(F.col("label") == value).orderBy(draw, "doc_id").limit(most) for value in (0, 1)]
    return documents.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").withColumn("draw", F.pmod(draw, F.lit(1000)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method, with steps halved until they improve the fit."""
    def loss(w: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, x @ w) - y * (x @ w)) + penalty @ w ** 2 / 2

    x = np.column_stack((x, np.ones(len(x))))
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = chance(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (weight * (p - y)) + penalty * w)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        while np.abs(step).max() >= 1e-6 and loss(w - step) > loss(w):
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
