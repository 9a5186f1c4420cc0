"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics of its characters and words.
Each class is a normal distribution over them, with a covariance shrunk towards
the pooled one and its diagonal.  The score comes from the difference of the
two Mahalanobis log densities, for which the Cholesky factors are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shingles import NO_LETTER, SPACE, shingle_hashes, slices, utf8, word_hashes
from moodscope.llm.training import fold, labelled_sample, logistic, sigmoid

GOOD_FROM = 0.3
# Shares of the pooled covariance and of its diagonal that are tried for each class.
SHRINKAGE = (0.02, 0.1, 0.3, 0.6)

_BYTES = np.arange(256)
_KINDS = {
    "upper case": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence marks": np.isin(_BYTES, list(b".,;:?'")),
    "other marks": NO_LETTER & ~SPACE & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~np.isin(_BYTES, list(b".,;:?'")),
    "line ends": _BYTES == 10,
}


def _distinct(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of distinct values in each run."""
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return np.bincount(owner[order][new], minlength=len(ends) - 1)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Smoothed log odds of ``part`` in ``whole``."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; a text without words has all of them at no count."""
    data, bounds = utf8(texts)
    size = np.diff(bounds).astype(float)
    hashes, ends, starts = word_hashes(data, bounds)
    words = np.diff(ends).astype(float)
    shingles, shingle_ends = shingle_hashes(hashes, ends)
    columns = [np.log1p(words)]
    for kind in _KINDS.values():
        count = np.append(0, np.cumsum(kind[data]))
        columns.append(_share(np.diff(count[bounds]), size))
    blank = np.append(0, np.cumsum(SPACE[data]))
    columns.append(np.log((size - np.diff(blank[bounds]) + 1) / (words + 1)))
    columns.append(_share(_distinct(hashes, ends), words))
    columns.append(_share(_distinct(shingles, shingle_ends), np.diff(shingle_ends)))
    capital = np.append(0, np.cumsum(_KINDS["upper case"][data[starts]]))
    columns.append(_share(np.diff(capital[ends]), words))
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class NormalClass:
    """A multivariate normal distribution by its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit_class(rows: np.ndarray, pooled: np.ndarray, shrinkage: float) -> NormalClass:
    """Fit with the covariance moved towards the pooled one and its diagonal."""
    centred = rows - rows.mean(axis=0)
    aim = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled))
    covariance = (1 - shrinkage) * (centred.T @ centred) / len(rows) + shrinkage * aim + 1e-6 * np.eye(rows.shape[1])
    factor = np.linalg.cholesky(covariance)
    return NormalClass(rows.mean(axis=0), np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))


@dataclass(frozen=True)
class QualityModel:
    """Both classes over standardised statistics, and the line from log densities to log odds."""

    centre: np.ndarray
    scale: np.ndarray
    classes: tuple[NormalClass, NormalClass] | None
    weights: np.ndarray

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """1, and the log density of good less that of bad texts on a scale that keeps outliers near."""
        gap = np.zeros(len(rows))
        if self.classes:
            rows = (rows - self.centre) / self.scale
            gap = self.classes[1].log_density(rows) - self.classes[0].log_density(rows)
        return np.stack([np.ones(len(rows)), np.arcsinh(gap)], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.difference(statistics(texts)) @ self.weights)


def train_quality(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Train on whole texts with 0/1 labels: the classes on two thirds, shrinkage and odds on the rest.

    Without a label of each kind every score is 0 or 1, whichever label is known (1 if none).
    """
    later = np.arange(len(labels)) % 3 == 2
    if len(set(labels[later])) < 2 or min(np.bincount(labels[~later], minlength=2)) < 2:
        known = -40.0 if len(labels) and not labels.any() else 40.0
        return QualityModel(np.zeros(1), np.ones(1), None, np.array([known, 0.0]))
    rows = np.concatenate([statistics(texts.slice(a, b - a)) for a, b in slices(texts)])
    centre, scale = rows[~later].mean(axis=0), rows[~later].std(axis=0) + 1e-6
    scaled, known = (rows[~later] - centre) / scale, labels[~later]
    groups = [scaled[known == v] for v in (0, 1)]
    within = np.concatenate([g - g.mean(axis=0) for g in groups])
    pooled = within.T @ within / len(within)
    best, least = None, np.inf
    for shrinkage in SHRINKAGE:
        classes = tuple(fit_class(g, pooled, shrinkage) for g in groups)
        model = QualityModel(centre, scale, classes, np.zeros(2))
        gap = model.difference(rows[later])
        weights = logistic(gap, labels[later], 0.1)
        loss = np.logaddexp(0, np.where(labels[later] == 1, -1, 1) * (gap @ weights)).mean()
        if loss < least:
            best, least = QualityModel(centre, scale, classes, weights), loss
    return best


def quality(text: Column, model: QualityModel) -> Column:
    """Quality score (0 to 1) of a text column; null is scored as an empty text."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [model.scores(texts.slice(a, b - a)) for a, b in slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(score, "double")(text)


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on a bounded sample of the labelled documents outside the held-out fold (0 of 5)."""
    return train_quality(*labelled_sample(docs, labels, "quality", fold(id_col, 5) != 0, id_col, text_col))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text for quality; one row per input row.

    Returns the id column, ``held_out`` (the document is in the fold that no
    label is learned from), ``score`` and ``predicted`` (1 from a score of
    0.3).  Null and empty texts are scored as texts without words.  Other
    columns are ignored.
    """
    model = quality_model(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col), quality(F.col(text_col), model).alias("found"))
    return scored.select(
        id_col,
        F.coalesce(fold(id_col, 5) == 0, F.lit(False)).alias("held_out"),
        F.col("found").alias("score"),
        (F.col("found") >= GOOD_FROM).cast("int").alias("predicted"),
    )
