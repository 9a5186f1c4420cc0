"""Toxic spans and document scores by a linear-chain conditional random field.

Document labels say which words and beginnings of words are toxic: those whose
share of toxic documents exceeds that of clean ones beyond chance.  Their
occurrences in toxic documents are the labelled tokens on which the chain is
trained.  Each word is toxic or clean; the chain weighs a word's own evidence
against its neighbours.
Forward-backward marginals give each word's probability, and these make up the
spans and the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shingles import NO_LETTER, mix, seeds, slices, utf8, word_hashes
from moodscope.llm.training import fold, labelled_sample, logistic, sigmoid

# A chain covers so many words in a row; longer texts are several chains.
WINDOW = 64
TOXIC_FROM = 0.7
# Windows that the chain is trained on, at most.
TRAINING_WINDOWS = 2000
# Beginnings of words that count as marks of their own, in bytes.
BEGINNINGS = range(4, 10)


@dataclass(frozen=True)
class Chain:
    """Weights in log space: toxic against clean, per word and per pair of neighbours (clean to clean is 0)."""

    bias: float
    evidence: float
    enter: float
    leave: float
    stay: float

    def _passes(self, evidence: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Toxic-to-clean ratios of each place: its own, from the left, from the right; places outside are clean."""
        enter, leave, stay = np.exp([self.enter, self.leave, self.stay])
        own = np.exp(np.minimum(self.bias + self.evidence * evidence, 50)) * inside
        left, right = np.empty_like(own), np.empty_like(own)
        left[0], right[-1] = own[0] * enter, leave
        for i in range(1, len(own)):
            left[i] = own[i] * (enter + left[i - 1] * stay) / (1 + left[i - 1] * leave)
            after = own[-i] * right[-i]
            right[-i - 1] = (leave + stay * after) / (1 + enter * after)
        return own, left, right

    def marginals(self, evidence: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic; a column per window, a row per place."""
        _, left, right = self._passes(evidence, inside)
        return left * right / (1 + left * right)

    def slope(self, evidence: np.ndarray, inside: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Gradient of the mean log-likelihood of labelled windows."""
        own, left, right = self._passes(evidence, inside)
        gap = toxic - left * right / (1 + left * right)
        enter, leave, stay = np.exp([self.enter, self.leave, self.stay])
        before = np.concatenate([np.zeros_like(left[:1]), left])
        after = np.concatenate([own * right, np.zeros_like(left[:1])])
        parts = np.stack([enter * after, before * leave, before * stay * after])
        parts /= 1 + parts.sum(axis=0)
        was = np.concatenate([np.zeros_like(toxic[:1]), toxic])
        now = np.concatenate([toxic, np.zeros_like(toxic[:1])])
        seen = np.stack([(1 - was) * now, was * (1 - now), was * now])
        return np.array([gap.sum(), (gap * evidence).sum(), *(seen - parts).sum(axis=(1, 2))]) / evidence.shape[1]


def train_chain(evidence: np.ndarray, inside: np.ndarray, toxic: np.ndarray, steps: int = 200) -> Chain:
    """Fit the chain by gradient steps of adaptive size, with a small ridge penalty."""
    weights, mean, spread = np.array([-3.0, 1.0, -1.0, 0.0, 0.0]), np.zeros(5), np.zeros(5)
    for step in range(1, steps + 1):
        slope = Chain(*weights).slope(evidence, inside, toxic) - 1e-3 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Chain(*map(float, weights))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic marks with their evidence, the chain over them, and the weights of a document's score."""

    marks: np.ndarray
    evidence: np.ndarray
    chain: Chain
    weights: np.ndarray

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Evidence and presence of all words, dealt into windows, and where each text's words lie in them."""
        kinds, ends, starts = word_marks(texts)
        found = np.zeros(len(starts))
        likely = np.zeros(1 << 16, bool)
        likely[self.marks >> np.uint64(48)] = True
        for marks, words in kinds:
            near = np.flatnonzero(likely[marks >> np.uint64(48)])
            if len(near):
                at = np.minimum(np.searchsorted(self.marks, marks[near]), len(self.marks) - 1)
                value = np.where(self.marks[at] == marks[near], self.evidence[at], 0.0)
                found[words[near]] = np.maximum(found[words[near]], value)
        sizes = np.diff(ends)
        windows = np.cumsum(-(-sizes // WINDOW))
        heads = (windows - -(-sizes // WINDOW)) * WINDOW
        place = np.arange(len(starts)) + np.repeat(heads - ends[:-1], sizes)
        grid, inside = np.zeros((2, int(windows[-1]) * WINDOW if len(windows) else 0))
        grid[place], inside[place] = found, 1.0
        return grid.reshape(-1, WINDOW).T.copy(), inside.reshape(-1, WINDOW).T.copy(), place, ends, starts

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, the bounds of each text's words, and their first bytes."""
        evidence, inside, place, ends, starts = self._windows(texts)
        if not len(place):
            return np.zeros(0), ends, starts
        return self.chain.marginals(evidence, inside).T.reshape(-1)[place], ends, starts

    def scores(self, toxic: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A document's score from the probabilities of its words."""
        return sigmoid(document_features(toxic, ends) @ self.weights)


def document_features(toxic: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per document: 1, its highest word probability, and the logs of its toxic words expected and of all its words."""
    sizes, padded = np.diff(ends), np.append(toxic, 0.0)
    highest = np.where(sizes, np.maximum.reduceat(padded, ends[:-1]), 0)
    expected = np.where(sizes, np.add.reduceat(padded, ends[:-1]), 0)
    return np.stack([np.ones(len(sizes)), highest, np.log1p(expected), np.log1p(sizes) / 10], axis=1)


def word_marks(texts: pa.Array) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Hashes of whole words and of their beginnings, each with the words it belongs to.

    Also returns the bounds of each text's words and every word's first byte.
    """
    data, bounds = utf8(texts)
    words, ends, starts = word_hashes(data, bounds, NO_LETTER)

    def kinds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield words, np.arange(len(words))
        padded = np.append(np.where(NO_LETTER[data], 0, data | 0x20), np.zeros(max(BEGINNINGS), np.uint8))
        part, which = np.zeros(len(words), np.uint64), np.arange(len(words))
        limits = np.repeat(bounds[1:], np.diff(ends))
        for i, factor in enumerate(seeds(max(BEGINNINGS), 3000)):
            letter = padded[starts[which] + i]
            longer = (letter > 0) & (starts[which] + i < limits[which])
            which, part = which[longer], part[longer] + letter[longer] * (factor | np.uint64(1))
            if i + 1 in BEGINNINGS:
                yield mix(part + np.uint64(i)), which

    return kinds(), ends, starts


def toxic_marks(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the marks that tell toxic documents from clean ones, ascending, and their evidence.

    The evidence is the log odds ratio less 2.4 of its standard errors.
    """
    kinds, ends, _ = word_marks(texts)
    owner = np.repeat(np.arange(len(labels)), np.diff(ends))
    n, found = np.bincount(labels, minlength=2) + 1.0, [(np.zeros(0, np.uint64), np.zeros(0))]
    for hashes, words in kinds:
        marks, which = np.unique(hashes, return_inverse=True)
        pairs = np.unique(which * len(labels) + owner[words])
        which, toxic = pairs // len(labels), labels[pairs % len(labels)]
        bad = np.bincount(which, toxic, len(marks)) + 0.5
        good = np.bincount(which, 1 - toxic, len(marks)) + 0.5
        evidence = np.log(bad / (n[1] - bad + 0.5)) - np.log(good / (n[0] - good + 0.5)) - 2.4 * np.sqrt(1 / bad + 1 / good)
        found.append((marks[evidence > 1], evidence[evidence > 1]))
    marks, evidence = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(marks)
    return marks[order], evidence[order]


def train_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train on whole texts with 0/1 labels: words and chain on two thirds, the document's score on the rest.

    Without a label of each kind every score is 0 or 1, whichever label is known (0 if none).
    """
    neutral = Chain(-5.0, 1.0, 0.0, 0.0, 0.0)
    later = np.arange(len(labels)) % 3 == 2
    if len(set(labels[later])) < 2 or len(set(labels[~later])) < 2:
        known = 40.0 if len(labels) and labels.all() else -40.0
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), neutral, np.array([known, 0, 0, 0]))
    first = texts.filter(pa.array(~later))
    model = ToxicityModel(*toxic_marks(first, labels[~later]), neutral, np.zeros(4))
    evidence, inside, place, ends, _ = model._windows(first)
    toxic = np.zeros(evidence.size)
    toxic[place] = np.repeat(labels[~later], np.diff(ends))
    toxic = toxic.reshape(-1, WINDOW).T * (evidence > 0)
    # All windows with evidence come first, then others.
    chosen = np.argsort(~(evidence > 0).any(axis=0), kind="stable")[:TRAINING_WINDOWS]
    chain = train_chain(evidence[:, chosen], inside[:, chosen], toxic[:, chosen])
    model = ToxicityModel(model.marks, model.evidence, chain, np.zeros(4))
    marginals, ends, _ = model.word_probabilities(texts.filter(pa.array(later)))
    return ToxicityModel(model.marks, model.evidence, chain, logistic(document_features(marginals, ends), labels[later], 0.1))


def _spans(texts: pa.Array, toxic: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> list[list[tuple[int, int]]]:
    """Runs of probably toxic words in each text, in code points with the end exclusive."""
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    hits = np.flatnonzero(toxic > 0.5)
    if not len(hits):
        return out
    data, bounds = utf8(texts)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    stops = np.flatnonzero(np.append(NO_LETTER[data], True))
    owners = np.searchsorted(ends, hits, "right") - 1
    lasts = np.minimum(stops[np.searchsorted(stops, starts[hits])], bounds[owners + 1])
    zero = points[bounds[owners]]
    spans = zip(hits.tolist(), owners.tolist(), (points[starts[hits]] - zero).tolist(), (points[lasts] - zero).tolist(), strict=True)
    before = (-2, -1)
    for word, owner, a, b in spans:
        if before == (word - 1, owner):
            a, _ = out[owner].pop()
        out[owner].append((a, b))
        before = (word, owner)
    return out


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``, the toxic runs of words as (start, end) in code points."""

    def tag(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for texts in columns:
            scores, spans = [np.zeros(0)], []
            for a, b in slices(texts):
                part = texts.slice(a, b - a)
                toxic, ends, starts = model.word_probabilities(part)
                scores.append(model.scores(toxic, ends))
                spans += _spans(part, toxic, ends, starts)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, span)], ["score", "spans"])

    return F.arrow_udf(tag, "struct<score:double,spans:array<struct<start:int,end:int>>>")(text)


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on a bounded sample of the labelled documents outside the held-out fold (1 of 3)."""
    return train_toxicity(*labelled_sample(docs, labels, "toxic", fold(id_col, 3) != 1, id_col, text_col))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text for toxicity; one row per input row.

    Returns the id column, ``held_out`` (the document is in the fold that no
    label is learned from), ``score``, ``predicted`` (1 from a score of 0.7)
    and ``toxic_spans``.  Null and empty texts are scored as texts without
    words.  Other columns are ignored.
    """
    model = toxicity_model(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col), toxicity(F.col(text_col), model).alias("found"))
    score = F.col("found.score")
    return scored.select(
        id_col,
        F.coalesce(fold(id_col, 3) == 1, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("found.spans").alias("toxic_spans"),
    )
