"""Passages repeated across documents, with small changes, by collinear chaining.

Every run of five words is a seed, and so are two or three sampled runs in a
row: documents that share more than single lines meet by these even where
earlier documents hold each of the lines.  A seed links the documents that hold it with
the first of them, never with each other.  For a pair with enough links the
stretches around the seeds are cut out and compared in full: shared runs of five words become
anchors, anchors in the same order are chained with a cost for the gaps between
them, the chain's gaps are aligned word by word, and the parts of the chain
that are alike enough are the passages.  A chain that is too short by itself is
first extended at both ends, as far as the words around it stay alike.

Seeds are compared in buckets of a bounded number of seeds.  A seed that many texts
of one task hold, such as a very common line, links these texts in that task, and
only the first of them goes on to the seed's bucket.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shingles import SHINGLE_WORDS, SPACE, gather, mix, seeds, shingle_hashes, slices, utf8, word_hashes
from moodscope.llm.staging import Staging

LEAST_WORDS, LEAST_PERCENT = 50, 75
# Cost of each word of a gap, on either side, against each matched word.
GAP_COST = 0.25
# One run in so many, at least, is sampled for long seeds.
WINDOW = 16
# A passage holds five seeds at least; some of them may link to another document.
LEAST_SEEDS = 3
# Places of seeds are kept in steps of so many characters, and sent on once a task holds so many seeds.
PLACE_STEP, HELD_SEEDS = 128, 3 << 18
# Seeds compared at once, and characters of text for each seed, which give the number of buckets.
BUCKET_SEEDS, SEED_CHARACTERS = 1 << 19, 5
# A seed with more places than this in one task is linked there.
COMMON = 64
# Words that may differ in a row at the end of a chain, and how far the likeness may fall before the end is reached.
SKIP, DROP = 4, 6
# Words skipped in both texts up to the next equal words, in the order in which they are tried.
STEPS = sorted(((i, j) for i in range(SKIP + 1) for j in range(SKIP + 1)), key=lambda s: (max(s), abs(s[0] - s[1])))
# Places in the earlier text that a run of words is compared with at once.
PLACES = 4
# Pairs are compared in slices with about this many bytes of the later texts.
PAIR_BYTES = 1 << 18
# Characters around the outermost seeds that are compared too.
MARGIN = 1000

Anchor = tuple[int, int, int]
Passage = tuple[int, int, int, int, int]


def _sliding(values: np.ndarray, function: np.ufunc, back: bool) -> np.ndarray:
    """Minimum or maximum of ``WINDOW`` values from each one on, or up to each one."""
    width = 1
    while width < WINDOW:
        out = values.copy()
        if back:
            function(values[width:], values[:-width], out=out[width:])
        else:
            function(values[:-width], values[width:], out=out[:-width])
        values, width = out, width * 2
    return values


def _long_seeds(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two and of three sampled runs in a row, and the place of the first of them."""
    at = np.flatnonzero(_sliding(_sliding(hashes, np.minimum, back=False), np.maximum, back=True) == hashes)
    out, places = [], []
    for n in (2, 3):
        rows = np.stack([at[k : len(at) - n + 1 + k] for k in range(n)]) if len(at) >= n else np.zeros((n, 0), np.int64)
        rows = rows[:, owner[rows[0]] == owner[rows[-1]]]
        out.append(mix((hashes[rows] * (seeds(n, 1100) | np.uint64(1))[:, None]).sum(axis=0, dtype=np.uint64)))
        places.append(rows[0])
    return np.concatenate(out), np.concatenate(places)


def _points(data: np.ndarray) -> np.ndarray:
    """Number of code points before each byte, and in all."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))


def _pack(values: np.ndarray) -> bytes:
    """The steps between 64-bit integers, lowest bytes first, so that small steps compress well."""
    return np.ascontiguousarray(np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _seed_rows(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All seeds of the texts, dealt to buckets by their hash: one row per bucket for many texts."""

    def rows(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, ids, places, links = _without_common(*(np.concatenate(c) for c in zip(*held, strict=True)))
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
        hashes, ids, places = hashes[order].astype(np.uint32), ids[order], places[order]
        ends = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
        full = np.flatnonzero(np.diff(ends))
        parts = [slice(ends[k], ends[k + 1]) for k in full]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(full.astype(np.int32)), pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
                pa.array([_pack(ids[p]) for p in parts], pa.binary()), pa.array([_pack(places[p]) for p in parts], pa.binary()),
                pa.array([links[:, k :: len(parts)].tobytes() for k in range(len(parts))], pa.binary()),
            ],
            names=["bucket", "seeds", "ids", "places", "links"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for a, b in slices(batch.column(1)):
                data, bounds = utf8(batch.column(1).slice(a, b - a))
                words, ends, starts = word_hashes(data, bounds)
                hashes, run_ends = shingle_hashes(words, ends)
                owner = np.repeat(np.arange(b - a), np.diff(run_ends))
                points = _points(data)
                place = points[starts[np.arange(len(hashes)) - run_ends[owner] + ends[owner]]] - points[bounds[owner]]
                # Of a run repeated without a break, the first places and the last are enough.
                same = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
                kept = ~(same & np.append(same[1:], False))
                for k in range(1, LEAST_SEEDS):
                    kept[k:] |= ~same[:-k]
                ids = batch.column(0).slice(a, b - a).to_numpy()
                long, at = _long_seeds(hashes, owner)
                # The lowest bit tells long seeds from short ones.
                found = np.concatenate([hashes[kept] & ~np.uint64(1), long | np.uint64(1)])
                at = np.concatenate([np.flatnonzero(kept), at])
                held.append((found, ids[owner[at]], place[at] // PLACE_STEP))
                n += len(at)
                if n >= HELD_SEEDS:
                    yield rows(held)
                    held, n = [], 0
        if n:
            yield rows(held)

    return run


def _without_common(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """The seeds with those that very many texts hold left to the first of these texts, and the links between them."""
    ordered = np.sort(hashes)
    held = np.unique(ordered[COMMON:][ordered[COMMON:] == ordered[:-COMMON]])
    if not len(held):
        return hashes, ids, places, np.zeros((7, 0), np.int64)
    seed = np.minimum(np.searchsorted(held, hashes), len(held) - 1)
    common = held[seed] == hashes
    first = np.full(len(held), np.iinfo(np.int64).max)
    np.minimum.at(first, seed[common], ids[common])
    kept = ~common | (ids == first[seed])
    return hashes[kept], ids[kept], places[kept], _link(hashes[common], ids[common], places[common])


def _link(seed: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Links of seeds from each document to the first one that holds the seed.

    One column per pair of documents: both ids, the number of places of seeds in the
    later one, where a long seed is enough by itself, and the first and last place in both.  Seeds that one document holds link nothing.
    """
    order = np.argsort(seed)
    starts = np.flatnonzero(np.append(True, np.diff(seed[order]) != 0))[: len(seed)]
    if not len(starts):
        return np.zeros((7, 0), np.int64)
    sizes = np.diff(np.append(starts, len(seed)))
    first, latest = np.minimum.reduceat(ids[order], starts), np.maximum.reduceat(ids[order], starts)
    shared = first < latest
    order, first, sizes = order[np.repeat(shared, sizes)], first[shared], sizes[shared]
    ids, places, group = ids[order], places[order], np.repeat(np.arange(len(sizes)), sizes)
    weight = np.where(seed[order] & seed.dtype.type(1), LEAST_SEEDS, 1)
    own = ids == first[group]
    low, high = np.full(len(sizes), np.iinfo(np.int64).max), np.zeros(len(sizes), np.int64)
    np.minimum.at(low, group[own], places[own])
    np.maximum.at(high, group[own], places[own])
    ids, places, group, weight = ids[~own], places[~own], group[~own], weight[~own]
    order = np.lexsort((group, ids, first[group]))
    ids, places, group, weight = ids[order], places[order], group[order], weight[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (first[group][1:] != first[group][:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return np.zeros((7, 0), np.int64)
    spans = [np.add.reduceat(weight, at), np.minimum.reduceat(places, at), np.maximum.reduceat(places, at)]
    spans += [np.minimum.reduceat(low[group], at), np.maximum.reduceat(high[group], at)]
    return np.stack([c.astype(np.int64) for c in (ids[at], first[group[at]], *spans)])


def _links(bucket: pa.Table) -> pa.Table:
    """All links of one bucket: those of its seeds, and those found before."""
    seed = np.frombuffer(b"".join(bucket["seeds"].to_pylist()), np.uint32)
    ids, places = (np.concatenate([_unpack(v) for v in bucket[c].to_pylist()]) for c in ("ids", "places"))
    before = [np.frombuffer(v, np.int64).reshape(7, -1) for v in bucket["links"].to_pylist()]
    return pa.table(list(np.concatenate([_link(seed, ids, places), *before], axis=1)), names=["id", "first_id", "n", "a", "b", "c", "d"])


def _keys(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of runs of words that differ from pair to pair."""
    return mix(hashes ^ np.repeat(seeds(len(ends) - 1, 600), np.diff(ends)))


def _turns(groups: np.ndarray) -> np.ndarray:
    """How often each value came before."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    turns = np.empty(len(groups), np.int64)
    turns[order] = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    return turns


def anchors(x: np.ndarray, x_ends: np.ndarray, y: np.ndarray, y_ends: np.ndarray) -> list[list[Anchor]]:
    """Longest shared runs of words of each pair of texts, as (place in x, place in y, words).

    Every place of a run in x meets up to ``PLACES`` of its places in y, the
    n-th one first, and starts over when y holds the run less often.
    """
    a, a_ends = shingle_hashes(x, x_ends)
    b, b_ends = shingle_hashes(y, y_ends)
    out: list[list[Anchor]] = [[] for _ in range(len(x_ends) - 1)]
    if not len(a) or not len(b):
        return out
    keys, others = _keys(a, a_ends), _keys(b, b_ends)
    places = np.argsort(others)
    held, starts, counts = np.unique(others[places], return_index=True, return_counts=True)
    # Most runs have one place; only the places of the others need to be put in order.
    several = np.repeat(counts > 1, counts)
    unordered = places[several]
    places[several] = unordered[np.lexsort((unordered, others[unordered]))]
    # Looked up in ascending order, neighbouring keys are found close to each other in memory.
    order, run = np.argsort(keys), np.empty(len(keys), np.int64)
    run[order] = np.minimum(np.searchsorted(held, keys[order]), len(held) - 1)
    i = np.flatnonzero(held[run] == keys)
    run = run[i]
    turns, start, count = _turns(run), starts[run], counts[run]
    met = [(i[count > k], places[(start + (turns + k) % count)[count > k]]) for k in range(PLACES)]
    i, j = (np.concatenate(side) for side in zip(*met, strict=True))
    owner = np.searchsorted(a_ends, i, "right") - 1
    order = np.lexsort((i, j - i, owner))
    i, j, owner = i[order], j[order], owner[order]
    new = np.ones(len(i), bool)
    new[1:] = (i[1:] != i[:-1] + 1) | (j[1:] != j[:-1] + 1) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(i))) + SHINGLE_WORDS - 1
    owner = owner[first]
    rows = (owner, i[first] - a_ends[owner], j[first] - b_ends[owner], sizes)
    for pair, p, q, n in zip(*(r.tolist() for r in rows), strict=True):
        out[pair].append((p, q, n))
    return out


def chains(found: list[Anchor]) -> list[list[Anchor]]:
    """Collinear chains of anchors, best first; each anchor is in one chain at most.

    The best predecessor of an anchor ends before it in both texts.  With a gap
    cost per word it is the highest value of score plus cost times place, kept
    in a Fenwick tree of prefix maxima over the places in the second text.
    """
    ends = sorted({q + n for _, q, n in found})
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    scores, before = [0.0] * len(found), [-1] * len(found)
    events = sorted([(p + n, 0, k) for k, (p, _, n) in enumerate(found)] + [(p, 1, k) for k, (p, _, _) in enumerate(found)])
    for _, starting, k in events:
        p, q, n = found[k]
        if starting:
            best, at = (0.0, -1), bisect_right(ends, q)
            while at:
                best = max(best, tree[at])
                at &= at - 1
            gain = best[0] - GAP_COST * (p + q)
            scores[k], before[k] = (n + gain, best[1]) if best[1] >= 0 and gain > 0 else (n, -1)
        else:
            value, at = (scores[k] + GAP_COST * (p + q + 2 * n), k), bisect_left(ends, q + n) + 1
            while at <= len(ends):
                tree[at] = max(tree[at], value)
                at += at & -at
    used, out = [False] * len(found), []
    for k in sorted(range(len(found)), key=lambda k: -scores[k]):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(found[k])
            k = before[k]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(x: list[int], y: list[int]) -> int:
    """Length of the longest common subsequence; each bit of ``row`` stands for a word of ``x``."""
    places: dict[int, int] = {}
    for i, a in enumerate(x):
        places[a] = places.get(a, 0) | 1 << i
    full = (1 << len(x)) - 1
    row = full
    for b in y:
        found = row & places.get(b, 0)
        row = (row + found | row - found) & full
    return len(x) - row.bit_count()


def align(chain: list[Anchor], x: np.ndarray, y: np.ndarray) -> list[Passage]:
    """The passages along a chain, (start and end in x, start and end in y, equal words), each long and alike enough.

    A chain may join several passages over text that differs.  The longest part
    that is alike enough is taken first, then those before and after it.  No passage
    runs over words of x that are 0.
    """
    (i, j, _), (i_end, j_end, size) = chain[0], chain[-1]
    if min(i_end - i, j_end - j) + size < LEAST_WORDS:
        return []
    p, q, n = np.array(chain).T
    between = [
        common_words(x[i:i_end].tolist(), y[j:j_end].tolist()) if i < i_end and j < j_end else 0
        for i, i_end, j, j_end in zip((p + n)[:-1], p[1:], (q + n)[:-1], q[1:], strict=True)
    ]
    # Equal words up to the end of each anchor, and before it.
    upto = np.cumsum(n + np.append(0, between).astype(np.int64))
    before = upto - n
    cuts = [k for k, (i, i_end) in enumerate(zip((p + n)[:-1], p[1:], strict=True), 1) if not x[i:i_end].all()]
    out, parts = [], list(pairwise([0, *cuts, len(chain)]))
    while parts:
        low, high = parts.pop()
        best = (0, 0, 0)
        for k in range(low, high):
            if min(p[high - 1] + n[high - 1] - p[k], q[high - 1] + n[high - 1] - q[k]) < max(LEAST_WORDS, best[0] + 1):
                break
            own, other = (p + n)[k:high] - p[k], (q + n)[k:high] - q[k]
            good = (np.minimum(own, other) >= LEAST_WORDS) & (100 * (upto[k:high] - before[k]) >= LEAST_PERCENT * np.maximum(own, other))
            if good.any():
                last = int(np.flatnonzero(good)[-1])
                best = max(best, (int(min(own[last], other[last])), -k, k + last + 1))
        if best[0]:
            k, end = -best[1], best[2]
            out.append((int(p[k]), int(p[end - 1] + n[end - 1]), int(q[k]), int(q[end - 1] + n[end - 1]), int(upto[end - 1] - before[k])))
            parts += [(low, k), (end, high)]
    return out


def _alike(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Places of equal words in two texts that begin alike, up to where they stop being so.

    The likeness rises with each equal word and falls with each word between two; the places end where it is highest.
    """
    found: list[tuple[int, int]] = []
    i = j = score = best = kept = 0
    while score > best - DROP:
        own, other = x[i : i + SKIP + 1].tolist(), y[j : j + SKIP + 1].tolist()
        if set(own).isdisjoint(other):
            break
        step = next(s for s in STEPS if s[0] < len(own) and s[1] < len(other) and own[s[0]] == other[s[1]])
        if 0 in own[: step[0]]:
            break
        score += 1 - max(step)
        found.append((i + step[0], j + step[1]))
        i, j = i + step[0] + 1, j + step[1] + 1
        if score > best:
            best, kept = score, len(found)
    return found[:kept]


def extend(chain: list[Anchor], x: np.ndarray, y: np.ndarray) -> list[Anchor]:
    """``chain`` with single equal words before and after it, as far as both texts stay alike."""
    (p, q, _), (i, j, n) = chain[0], chain[-1]
    before = [(p - 1 - a, q - 1 - b, 1) for a, b in _alike(x[:p][::-1], y[:q][::-1])]
    after = [(i + n + a, j + n + b, 1) for a, b in _alike(x[i + n :], y[j + n :])]
    return [*before[::-1], *chain, *after]


def shared_passages(x: np.ndarray, x_ends: np.ndarray, y: np.ndarray, y_ends: np.ndarray) -> Iterator[tuple[int, Passage]]:
    """Each pair's passages, with the number of the pair.

    Words of x in a passage are set to 0 and the rest is matched again with all
    of y, until nothing new is found: x may repeat what y holds once.
    """
    x, left = x.copy(), np.arange(len(x_ends) - 1)
    while len(left):
        sizes, other_sizes = np.diff(x_ends)[left], np.diff(y_ends)[left]
        own, other = gather(x, x_ends[left], sizes), gather(y, y_ends[left], other_sizes)
        again = []
        for pair, found in zip(left.tolist(), anchors(own, np.append(0, np.cumsum(sizes)), other, np.append(0, np.cumsum(other_sizes))), strict=True):
            own, other, new = x[x_ends[pair] : x_ends[pair + 1]], y[y_ends[pair] : y_ends[pair + 1]], False
            for chain in chains(found):
                for passage in align(chain, own, other) or align(extend(chain, own, other), own, other):
                    if own[passage[0] : passage[1]].all():
                        yield pair, passage
                        own[passage[0] : passage[1]], new = 0, True
            if new and np.diff(np.flatnonzero(np.concatenate([[True], own == 0, [True]]))).max() > LEAST_WORDS:
                again.append(pair)
        left = np.array(again, np.int64)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "end", "first_id", "first_start", "first_end", "words", "equal_words"]
    for batch in batches:
        rows = []
        for a, b in slices(batch.column("part"), PAIR_BYTES):
            part = batch.slice(a, b - a)
            sides = []
            for column in ("part", "first_part"):
                data, bounds = utf8(part.column(column))
                sides.append((data, bounds, *word_hashes(data, bounds)))
            (_, _, x, x_ends, _), (_, _, y, y_ends, _) = sides
            spans: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for pair, (i, i_end, j, j_end, equal) in shared_passages(x, x_ends, y, y_ends):
                if pair not in spans:
                    spans[pair] = [
                        _word_spans(data[bounds[pair] : bounds[pair + 1]], starts[ends[pair] : ends[pair + 1]] - bounds[pair])
                        for data, bounds, _, ends, starts in sides
                    ]
                place = []
                for (starts, stops), p, q, offset in zip(spans[pair], (i, j), (i_end, j_end), ("from", "first_from"), strict=True):
                    zero = part.column(offset)[pair].as_py()
                    place += [zero + int(starts[p]), zero + int(stops[q - 1])]
                ids = part.column("id")[pair].as_py(), part.column("first_id")[pair].as_py()
                rows.append((ids[0], *place[:2], ids[1], *place[2:], i_end - i, equal))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in code points, of the words of one text that begin at the bytes ``starts``."""
    blanks = np.flatnonzero(np.append(SPACE[data], True))
    points = _points(data)
    return points[starts], points[blanks[np.searchsorted(blanks, starts)]]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, at least 75% of the words alike.

    Returns one row per passage and pair: the id column with ``start`` and
    ``end`` of the passage, ``first_id`` with ``first_start`` and ``first_end``
    (the earlier document, by id), ``words`` and ``equal_words``.  Places are in
    code points with the end exclusive.  Null, empty and short texts and rows
    with a null id share nothing; repeats within one document don't count.
    Rows that share an id are texts of one document.  Other columns are ignored.

    A passage that very many documents share costs each of them one row, as all
    are compared with the first document only.
    """
    staging = Staging(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (SEED_CHARACTERS * BUCKET_SEEDS))
    found = texts.mapInArrow(_seed_rows(buckets), "bucket int, seeds binary, ids binary, places binary, links binary")
    links = found.groupBy("bucket").applyInArrow(_links, "id long, first_id long, n long, a long, b long, c long, d long")
    pairs = links.groupBy("id", "first_id").agg(F.sum("n").alias("n"), F.min("a").alias("a"), F.max("b").alias("b"), F.min("c").alias("c"), F.max("d").alias("d"))
    pairs = pairs.where(F.col("n") >= LEAST_SEEDS).select("id", "first_id", *((F.col(c) * PLACE_STEP).alias(c) for c in "abcd"))
    pairs = staging.keep(pairs)
    # Each text is read once for all stretches that any pair needs of it.
    stretch = lambda owner, low, high, first: F.struct(
        F.col(owner).alias("id"), F.greatest(F.col(low) - MARGIN, F.lit(0)).alias("from"), (F.col(high) + MARGIN).alias("to"), F.lit(first).alias("first")
    )
    wanted = pairs.select(
        F.struct("id", "first_id").alias("pair"), F.inline(F.array(stretch("id", "a", "b", False), stretch("first_id", "c", "d", True)))
    )
    cut = F.substring("text", F.col("from") + 1, F.col("to") - F.col("from"))
    parts = texts.join(wanted, "id").select("pair", "first", "from", cut.alias("part"))
    own = parts.where("NOT first").select("pair", "from", "part")
    other = parts.where("first").select("pair", F.col("from").alias("first_from"), F.col("part").alias("first_part"))
    both = own.join(other, "pair").select("pair.id", "pair.first_id", "from", "part", "first_from", "first_part")
    schema = "id long, start long, end long, first_id long, first_start long, first_end long, words long, equal_words long"
    return both.mapInArrow(_passages, schema).withColumnRenamed("id", id_col)
