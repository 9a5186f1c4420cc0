"""Repeated passages planted in invented documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from moodscope.llm import passages
from moodscope.llm.passages import GAP_COST, PLACES, align, anchors, chains, common_words, repeated_passages


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(8)
    passages = [words(rng, n) for n in (60, 80, 200, 55, 30)]
    rows, planted = [], {}
    for i in range(200):
        text = words(rng, rng.choice([0, 30, 200, 3000]))
        if i % 4 == 0:
            which = rng.randrange(len(passages))
            part = [w if rng.random() > 0.03 else "é" for w in passages[which]] if i > 20 else passages[which]
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
            planted.setdefault(which, []).append(i)
        rows.append((i, "  ".join(text), 0))
    rows += [(900, None, 0), (901, "", 0), (902, "same " * 4000, 0), (903, "same " * 4000, 0), (904, rows[3][1], 0), (904, rows[3][1], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, first_id int")
    texts = {i: t for i, t, _ in rows}
    found = repeated_passages(table).collect()
    pairs = {(r.doc_id, r.first_id) for r in found}
    late = {i for which, docs in planted.items() if which < 4 for i in docs[1:]}
    assert {a for a, _ in pairs} >= late | {903} | ({904} if len(texts[3].split()) >= 50 else set())
    group = {i: which for which, docs in planted.items() for i in docs}
    assert all(group.get(a, a) == group.get(b, b) for a, b in pairs if a < 900)
    for r in found:
        own, other = texts[r.doc_id][r.start : r.end].split(), texts[r.first_id][r.first_start : r.first_end].split()
        assert len(own) == r.words >= 50 and r.equal_words >= 0.75 * max(len(own), len(other))
        assert own[:5] == other[:5] and own[-5:] == other[-5:]
    assert repeated_passages(table.limit(0)).count() == 0


def test_best_chain_equals_enumeration():
    def score(chain):
        gaps = [(b[0] - a[0] - a[2]) + (b[1] - a[1] - a[2]) for a, b in zip(chain, chain[1:], strict=False)]
        ordered = all(b[0] >= a[0] + a[2] and b[1] >= a[1] + a[2] for a, b in zip(chain, chain[1:], strict=False))
        return sum(a[2] for a in chain) - GAP_COST * sum(gaps) if ordered else 0

    rng = random.Random(6)
    for _ in range(200):
        found = sorted({(rng.randrange(60), rng.randrange(60), rng.randint(5, 12)) for _ in range(rng.randint(1, 8))})
        best = max(score(c) for n in range(1, len(found) + 1) for c in combinations(found, n))
        assert score(chains(found)[0]) == best


def test_anchors_of_runs_with_several_places():
    """The n-th place of a run meets its n-th place in the other text first, then those after it."""
    rng = random.Random(11)
    pairs = [[[rng.randint(1, 2) for _ in range(rng.choice([0, 3, 5, 40, 90]))] for _ in range(2)] for _ in range(60)]
    x, y = ([np.array(sum((p[side] for p in pairs), []), np.uint64), np.cumsum([0] + [len(p[side]) for p in pairs])] for side in (0, 1))
    for (own, other), found in zip(pairs, anchors(*x, *y), strict=True):
        places, turns, met = {}, {}, set()
        for j in range(len(other) - 4):
            places.setdefault(tuple(other[j : j + 5]), []).append(j)
        for i in range(len(own) - 4):
            run = tuple(own[i : i + 5])
            held, turn = places.get(run, []), turns.get(run, 0)
            met |= {(i, held[(turn + k) % len(held)]) for k in range(min(PLACES, len(held)))}
            turns[run] = turn + 1
        if min(len(own), len(other)) >= 5:
            assert sorted((p + k, q + k) for p, q, n in found for k in range(n - 4)) == sorted(met)


@pytest.mark.parametrize("sizes", [[], [1, passages.COMMON], [passages.COMMON + 1, 3, passages.COMMON, 200]])
def test_common_seeds_stay_with_their_first_text(sizes):
    """Only seeds with more places than ``COMMON`` are linked at once; all others are kept, in their order."""
    rng = random.Random(13)
    rows = [(7 * k + 1, rng.randrange(-20, 20), rng.randrange(90)) for k, n in enumerate(sizes) for _ in range(n)]
    rng.shuffle(rows)
    common = {7 * k + 1 for k, n in enumerate(sizes) if n > passages.COMMON}
    first = {seed: min(i for s, i, _ in rows if s == seed) for seed in common}
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    *kept, links = passages._without_common(columns[0].astype(np.uint64), *columns[1:])
    assert list(zip(*(c.tolist() for c in kept), strict=True)) == [r for r in rows if r[0] not in common or r[1] == first[r[0]]]
    assert {tuple(pair) for pair in links[:2].T.tolist()} == {(i, first[s]) for s, i, _ in rows if s in common and i != first[s]}


def test_short_chains_are_not_aligned():
    """A chain that spans under 50 words holds no passage, whatever lies between its anchors."""
    short = [(0, 0, 20), (24, 90, 25)]
    assert align(short, None, None) == []


@pytest.mark.parametrize("size", [1, 1 << 12])
def test_passages_do_not_depend_on_the_slices(size, monkeypatch):
    rng = random.Random(12)
    passage = words(rng, 60)
    texts = [" ".join(words(rng, n) + ["É"] * n + passage + words(rng, 9)) for n in (0, 7, 30)] * 4 + ["", " ".join(passage)]
    columns = {"id": range(1, len(texts)), "first_id": [0] * (len(texts) - 1), "from": [3] * (len(texts) - 1), "first_from": [5] * (len(texts) - 1)}
    batch = pa.RecordBatch.from_pydict(columns | {"part": texts[1:], "first_part": texts[:-1]})
    whole = next(passages._passages([batch])).to_pylist()
    monkeypatch.setattr(passages, "PAIR_BYTES", size)
    assert sorted(map(str, next(passages._passages([batch])).to_pylist())) == sorted(map(str, whole))
    for row in whole:
        found = texts[row["id"]][row["start"] - 3 : row["end"] - 3].split()
        assert len(found) == row["words"] and set(passage) <= set(found)


def test_common_words():
    assert common_words([1, 2, 3, 4], [2, 9, 4]) == 2 and common_words([], [1]) == 0


def passages_of(spark, *texts):
    """Rows found in documents numbered from 0."""
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return sorted(repeated_passages(table).collect())


def test_passages_with_other_words_between_them(spark):
    rng = random.Random(3)
    one, two = words(rng, 60), words(rng, 60)
    for gap, other_gap in ((60, 60), (100, 100), (80, 0)):
        found = passages_of(spark, one + words(rng, other_gap) + two, one + words(rng, gap) + two)
        assert [r.words for r in found] == [60, 60]
        assert [r.equal_words for r in found] == [60, 60]


def test_passage_repeated_in_the_later_document(spark):
    rng = random.Random(4)
    line, rest = words(rng, 30), words(rng, 30)
    found = passages_of(spark, words(rng, 40) + line + rest + words(rng, 40), line + words(rng, 90) + (line + rest) * 5 + words(rng, 70) + line + rest)
    assert [r.words for r in found] == [60] * 6
    assert len({r.start for r in found}) == 6 and len({r.first_start for r in found}) == 1


def test_passage_with_every_sixth_word_changed(spark):
    rng = random.Random(5)
    passage = words(rng, 89)
    for _ in range(3):
        changed = [w if i % 6 != 5 else "other" for i, w in enumerate(passage)]
        found = passages_of(spark, words(rng, 50) + passage + words(rng, 50), words(rng, 90) + changed + words(rng, 20))
        assert [(r.words, r.equal_words) for r in found] == [(89, 75)]
        passage = words(rng, 89)


def test_passage_whose_parts_earlier_documents_hold(spark):
    rng = random.Random(6)
    for _ in range(3):
        passage = words(rng, 90)
        parts = [words(rng, 40) + passage[a : a + 40] + words(rng, 40) for a in (0, 25, 50)]
        found = passages_of(spark, *parts, words(rng, 70) + passage + words(rng, 70), words(rng, 90) + passage)
        assert [(r.doc_id, r.first_id, r.words) for r in found] == [(4, 3, 90)]


def test_a_fifth_of_the_words_changed(spark):
    """Nine of ten passages that are still 75% alike are found."""
    rng, texts, alike = random.Random(9), [], set()
    for i in range(0, 200, 2):
        passage = words(rng, 60)
        changed = [w if rng.random() > 0.2 else f"x{rng.randrange(9999)}" for w in passage]
        if sum(a == b for a, b in zip(passage, changed, strict=True)) >= 45:
            alike.add((i + 1, i))
        texts += [words(rng, 80) + passage + words(rng, 90), words(rng, 100) + changed + words(rng, 70)]
    pairs = {(r.doc_id, r.first_id) for r in passages_of(spark, *texts)}
    assert len(pairs & alike) >= 0.9 * len(alike) > 0
    assert all(a == b + 1 and b % 2 == 0 for a, b in pairs)


def test_a_line_that_most_documents_hold(spark):
    """Its seeds are linked where the texts are read; a passage around it is still found."""
    rng = random.Random(10)
    line, passage = words(rng, 60), words(rng, 70)
    texts = [words(rng, 40) + line + words(rng, 20) + (passage if i in (50, 250) else []) for i in range(300)]
    found = passages_of(spark, *texts)
    assert {r.doc_id for r in found} == set(range(1, 300))
    assert [(r.doc_id, r.first_id) for r in found if r.words >= 70] == [(250, 50)]
