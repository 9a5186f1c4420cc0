"""Bounded, repeatable samples of labelled documents for training the classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents of each label value that a classifier is trained on, at most.
SAMPLE_PER_LABEL = 2000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = SAMPLE_PER_LABEL,
) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of up to ``most`` documents of each label, chosen by a hash of the id.

    Only label rows for which ``training`` holds are used.  The texts come in
    the order of that hash, so any part of them is itself a sample.
    """
    order = F.xxhash64("id")
    known = labels.where(training).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = reduce(DataFrame.union, (known.where(F.col("label") == v).orderBy(order, "id").limit(most) for v in (0, 1)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The chosen ids are bounded by ``most``, so they may be sent to every task.
    rows = texts.join(F.broadcast(chosen), "id").withColumn("order", order).toArrow().sort_by([("order", "ascending"), ("id", "ascending")])
    return rows["text"].combine_chunks().cast(pa.large_string()), rows["label"].to_numpy().astype(np.int64)


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = sigmoid(features @ weights)
        slope = features.T @ (p - labels) + penalty * weights
        curve = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + penalty * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights -= move * min(1.0, 5.0 / (np.abs(move).max() + 1e-12))
        if np.abs(move).max() < 1e-8:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))
