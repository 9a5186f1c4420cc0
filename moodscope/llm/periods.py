"""Periodic runs of words: stretches that repeat a block of words at least three times.

Loops of a text generator and pasted lists show up as such runs.  Every run with
three periods and 24 words or more is found, whatever its period:

* periods below 16 words by comparing the text with itself at each lag;
* longer ones scale by scale.  For periods from P up to 1.5 P words, every run
  of 1.5 P words is hashed, and the least hash of each window of P / 2 is kept.
  Inside a periodic run the kept hashes repeat at exactly the distance of the
  period, so two neighbours with equal hashes give a place and a period.  The
  run is then extended from there, word by word, to both ends.

Many texts are handled at once, with a word of its own between any two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shingles import mix, powers, seeds, slices

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Periods below this are found by direct comparison.
SHORT = 16


class Run(NamedTuple):
    """A stretch of ``length`` words from word ``start`` on that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def _has_period(words: np.ndarray, period: int) -> bool:
    return bool((words[period:] == words[:-period]).all())


def _least_period(words: np.ndarray, period: int) -> bool:
    """True when no shorter period fits; in a run of two periods or more it would divide ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            if _has_period(words, period // factor):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _short_runs(words: np.ndarray) -> Iterator[Run]:
    """Maximal stretches for every lag below ``SHORT``."""
    for lag in range(1, min(SHORT, len(words))):
        breaks = np.flatnonzero(words[lag:] != words[:-lag])
        edges = np.concatenate([[-1], breaks, [len(words) - lag]])
        lengths = np.diff(edges) - 1 + lag
        for i in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * lag)):
            yield Run(int(edges[i]) + 1, int(lengths[i]), lag)


def _sliding(values: np.ndarray, function: np.ufunc, width: int) -> np.ndarray:
    """``function`` over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = function(values[:-step], values[step:])
        done += step
    return values


def _repeats(words: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``least`` to ``most``, of neighbouring equal minimizers."""
    none = np.zeros(0, np.int64)
    window = least // 2
    if len(words) < most + window:
        return none, none
    up, down = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.view(np.uint64)) * up[:-1], dtype=np.uint64)])
    hashes = mix((sums[most:] - sums[:-most]) * down[: len(sums) - most])
    lows = _sliding(hashes, np.minimum, window)
    # A place is kept if it is the least of some window that holds it.
    edge = np.zeros(window - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, lows, edge]), np.maximum, window) == hashes)
    places = places[np.argsort(hashes[places], kind="stable")]
    gaps = np.diff(places)
    near = (hashes[places[1:]] == hashes[places[:-1]]) & (gaps >= least) & (gaps <= most)
    return places[:-1][near], gaps[near]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two arrays have in common from their start on."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        differs = a[at : at + step][: size - at] != b[at : at + step][: size - at]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return size


def _long_runs(words: np.ndarray, least: int, most: int) -> Iterator[Run]:
    """Maximal stretches with a period from ``least`` to ``most``, from the minimizers of that scale."""
    places, periods = _repeats(words, least, most)
    passed: dict[int, int] = {}
    for i in np.argsort(places, kind="stable"):
        at, period = int(places[i]), int(periods[i])
        if at < passed.get(period, 0):
            continue
        after = _same(words[at:], words[at + period :])
        before = _same(words[:at][::-1], words[: at + period][::-1])
        passed[period] = at + after
        if after + before + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield Run(at - before, after + before + period, period)


def periodic_runs(words: np.ndarray, longest: int | None = None) -> list[Run]:
    """All periodic runs of ``words`` (numbers), by start, then period.

    ``longest`` bounds the length of a run, and with it the periods that are searched.
    """
    found = list(_short_runs(words))
    least = SHORT
    while least * LEAST_PERIODS <= min(longest or len(words), len(words)):
        most = least * 3 // 2 - 1
        found += _long_runs(words, least, most)
        least = most + 1
    whole = (run for run in found if _least_period(words[run.start : run.start + run.length], run.period))
    return sorted(whole, key=lambda run: (run.start, run.period))


def _numbered(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, all words as numbers with a unique one after each text, and where each text starts."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.empty(starts[-1], np.int64)
    ends = starts[1:] - 1
    own = np.ones(len(numbers), bool)
    own[ends] = False
    flat = pa.array([w for own_words in words for w in own_words], pa.large_binary())
    numbers[own] = flat.dictionary_encode().indices.to_numpy()
    numbers[ends] = -1 - np.arange(len(words))
    return words, numbers, starts


def find_runs(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """The words of every UTF-8 text and its periodic runs."""
    words, numbers, starts = _numbered(texts)
    runs: list[list[Run]] = [[] for _ in words]
    # Texts of similar length go together, so that long periods are searched in long texts only.
    sizes = np.diff(starts)
    for scale in np.unique(np.log2(sizes).astype(int)):
        group = np.flatnonzero(np.log2(sizes).astype(int) == scale)
        joined = np.concatenate([numbers[starts[i] : starts[i + 1]] for i in group])
        bounds = np.concatenate([[0], np.cumsum(sizes[group])])
        for run in periodic_runs(joined, int(sizes[group].max()) - 1):
            i = int(np.searchsorted(bounds, run.start, "right")) - 1
            runs[group[i]].append(run._replace(start=run.start - int(bounds[i])))
    return zip(words, runs, strict=True)


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """``words`` joined by spaces, without those that any run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.struct([("runs", _RUNS), ("collapsed", pa.string())])


def _found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        parts = []
        for at, end in slices(texts):
            raw = texts[at:end].cast(pa.large_binary()).fill_null(b"").to_pylist()
            found = list(find_runs(raw))
            runs = pa.array(([run._asdict() for run in runs] for _, runs in found), _RUNS)
            collapsed = pa.array((collapse(words, runs) for words, runs in found), pa.binary()).cast(pa.string())
            parts.append(pa.StructArray.from_arrays([runs, collapsed], fields=list(_FOUND)))
        yield pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def text_runs(text: Column) -> Column:
    """The periodic runs of a text column, and its words without the repeats; null is empty."""
    return F.arrow_udf(_found, "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")(text)


def _strongest(runs: Column) -> Column:
    """The run with the most periods; of equals, the first."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.reduce(
        runs, none, lambda best, run: F.when(best.isNotNull() & (run.length * best.period <= best.length * run.period), best).otherwise(run)
    )


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every whole text, one row per input row; null and empty texts have none.

    Returns the id column and ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of length / period) of the run with the most periods, null without any; the digests
    ``runs_sha256`` of all runs and ``collapsed_sha256`` of the text without the repeats; and
    ``runs`` themselves.  Words stand between ASCII white space.  Other columns are ignored.
    """
    found = docs.select(F.col(id_col), text_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.select("*", _strongest(F.col("runs")).alias("best"))
    return best.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.expr("best.length * 1000 div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "runs",
    )
