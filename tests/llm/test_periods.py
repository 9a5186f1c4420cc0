"""Periodic runs against a search with every period at every word."""

from __future__ import annotations

import random

import pytest

from moodscope.llm.periods import Run, collapse, find_runs, run_report


def plain_runs(words: list) -> list[Run]:
    out, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            run = words[at : at + length]
            shorter = any(run[d:] == run[:-d] for d in range(1, period))
            if end > at and length >= max(24, 3 * period) and not shorter:
                out.append(Run(at, length, period))
            at = end + 1
    return sorted(out, key=lambda r: (r.start, r.period))


@pytest.mark.parametrize("seed", range(6))
def test_every_run_is_found(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        size, letters = rng.choice([0, 1, 23, 24, 80, 300]), rng.choice([1, 2, 3, 50])
        words = [rng.randint(0, letters) for _ in range(size)]
        for _ in range(rng.randint(0, 3) if size > 30 else 0):
            start, period = rng.randrange(size), rng.randint(1, size // 4)
            for i in range(start + period, min(size, start + rng.randint(2 * period, 5 * period))):
                words[i] = words[i - period]
        texts.append(words)
    found = find_runs([b" ".join(b"%d" % w for w in words) for words in texts])
    assert [runs for _, runs in found] == [plain_runs(words) for words in texts]


def test_a_long_text():
    block = [b"%d" % i for i in range(9000)]
    words = [b"start", *(block * 4)[:30_000], b"end"]
    (_, runs), = find_runs([b" ".join(words)])
    assert runs == [Run(1, 30_000, 9000)]
    assert collapse(words, runs) == b" ".join([b"start", *block, b"end"])


def test_report(spark):
    # A made-up extra column with a clashing name, nulls, other white space and a repeated row.
    text = "a\tb\n" * 12 + "c"
    rows = [(1, text, 0), (1, text, 0), (2, None, 0), (3, "", None), (4, "   x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    assert run_report(docs).count() == 5
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (1, 0, 24, 2, 12000)
    for doc in (2, 3, 4):
        assert (got[doc].n_runs, got[doc].start, got[doc].exponent_milli) == (0, None, None)
    assert got[2].collapsed_sha256 == got[3].collapsed_sha256 != got[4].collapsed_sha256
    assert run_report(docs.limit(0)).count() == 0
