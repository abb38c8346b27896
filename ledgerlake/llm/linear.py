"""Small logistic regressions fitted on a bounded, labelled sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents a text classifier is fitted on; more change its few weights very little.
TRAINING_DOCUMENTS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                    text_col: str = "text", limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Up to ``limit`` labelled documents, chosen by a hash of their id; label columns keep their names.

    The chosen ids are few whatever the corpus, so they go to the texts, not the texts to them.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0,
                 steps: int = 25) -> np.ndarray:
    """Weights of an L2-penalised logistic regression by Newton's method; the last one is the intercept.

    With one class only, or no rows at all, the weights are zero and the
    intercept is the smoothed log-odds of the target.
    """
    n, d = features.shape
    weights = np.zeros(d + 1)
    positive = float(target.sum())
    weights[-1] = np.log((positive + 0.5) / (n - positive + 0.5))
    if positive in (0.0, float(n)):
        return weights
    x = np.column_stack([features, np.ones(n)])
    ridge = np.full(d + 1, penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - target) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        size = np.abs(step).max()
        weights -= step * min(1.0, 4.0 / size) if size else step
        if size < 1e-6:
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features @ weights[:-1] + weights[-1])
