"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's sketch has ``BINS`` coordinates.  Hashing goes in rounds: in each
of the first ``BINS`` rounds every shingle falls into one random bin, and an
empty bin takes the smallest hash that fell into it; in round ``BINS + j``
every shingle falls into bin j.  So every coordinate is filled, a document of
many shingles needs one or two rounds only, and the share of equal
coordinates of two sketches concentrates around the similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.components import connected_components
from moodscope.llm.parts import join_groups, pair_parts
from moodscope.llm.shingles import mix, seeds, shingle_sets, slices
from moodscope.llm.staging import Staging

SIMILARITY_PERCENT = 75
# 32 bands of 4 coordinates: a pair at the threshold shares no band once in 200,000 pairs.
BINS, BAND_WIDTH = 128, 4
# Buckets are compared with one pivot each in so many rounds before the members
# that are still apart are compared with each other.
PIVOT_ROUNDS = 3
# Buckets of more members are compared by longer sketches first, in parts of a bounded size.
SMALL_BUCKET, PART_LIMIT = 20, 1500
LONG_BINS = 512
# Standard errors by which the similarity of two long sketches may be too low.
CONFIDENCE = 4.5

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BANDS = BINS // BAND_WIDTH


def sketch(hashes: np.ndarray, ends: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates per set; sets lie back to back in ``hashes``. An empty set's row is unfilled."""
    out = np.full((len(ends) - 1, bins), _EMPTY)
    sizes = np.diff(ends)
    open_sets = np.flatnonzero(sizes)
    owner = np.repeat(np.arange(len(open_sets)), sizes[open_sets])
    for turn, seed in enumerate(seeds(2 * bins, 5000)):
        if not len(open_sets):
            break
        scrambled = mix(hashes ^ seed)
        place = (scrambled % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        found = np.full(len(open_sets) * bins, _EMPTY)
        np.minimum.at(found, owner * bins + place, scrambled >> np.uint64(16))
        rows = out[open_sets]
        rows = np.where(rows == _EMPTY, found.reshape(-1, bins), rows)
        out[open_sets] = rows
        still = (rows == _EMPTY).any(axis=1)
        if not still.all():
            keep = still[owner]
            hashes, owner = hashes[keep], (np.cumsum(still) - 1)[owner[keep]]
            open_sets = open_sets[still]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of every sketch."""
    parts = sketches.reshape(-1, _BANDS, BAND_WIDTH) * (seeds(BAND_WIDTH, 7000) | np.uint64(1))
    return mix(parts.sum(axis=2, dtype=np.uint64) ^ seeds(_BANDS, 8000))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            hashes, ends = shingle_sets(batch.column(1).slice(a, b - a))
            sizes = np.diff(ends)
            marks = [
                np.where(sizes, np.add.reduceat(np.append(mix(hashes ^ s), np.uint64(0)), ends[:-1]), 0).astype(np.uint64)
                for s in seeds(2, 9000)
            ]
            keys = band_keys(sketch(hashes, ends)).astype(np.int64)
            # Empty sets have no buckets.
            counts = np.where(sizes, _BANDS, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(a, b - a),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(m.astype(np.int64)) for m in marks),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), keys[sizes > 0].ravel()),
                ],
                names=["id", "n_shingles", "mark", "mark2", "buckets"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            hashes, ends = shingle_sets(batch.column(1).slice(a, b - a))
            sets = pa.ListArray.from_arrays(ends.astype(np.int32), hashes.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), sets], names=["id", "shingles"])


def _similar(x: Column, y: Column) -> Column:
    common = F.size(F.array_intersect(x, y))
    return 100 * common >= SIMILARITY_PERCENT * (F.size(x) + F.size(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(right, "b").join(left, "a").where(_similar(F.col("x"), F.col("y"))).select("a", "b")


def _with_pivots(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of one bucket in different groups, one of them the bucket's pivot in this turn."""
    mark = F.struct(F.xxhash64("id", F.lit(turn)) if turn else F.lit(0), "id", "group")
    pivots = _open_buckets(members, F.min(mark).alias("pivot")).select(
        "bucket", F.col("pivot.id").alias("other"), F.col("pivot.group").alias("other_group")
    )
    return _pairs(members.join(pivots, "bucket").where(F.col("group") != F.col("other_group")))


def _open_buckets(members: DataFrame, *more: Column) -> DataFrame:
    """Buckets whose members are in different groups."""
    found = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"), *more)
    return found.where("low < high").drop("low", "high")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = part.column(1)
            ends = np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
            rows = sketch(sets.flatten().to_numpy().view(np.uint64), ends, LONG_BINS).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], names=["id", "sketch"])


def _likely_pairs(bucket: pa.Table) -> pa.Table:
    """Pairs of one large bucket, or of two of its parts, that may be similar enough; each in its lowest common bucket only."""
    ids, groups, parts = (bucket[c].to_numpy() for c in ("id", "group", "part"))
    rows = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint16).reshape(len(ids), LONG_BINS)
    equal = np.zeros((len(ids), len(ids)), np.uint16)
    for coordinate in np.ascontiguousarray(rows.T):
        equal += coordinate[:, None] == coordinate
    share = SIMILARITY_PERCENT / 100
    near = equal >= LONG_BINS * (share - CONFIDENCE * np.sqrt(share * (1 - share) / LONG_BINS))
    near &= groups[:, None] != groups
    if parts.min() != parts.max():
        near &= parts[:, None] != parts
    a, b = np.nonzero(np.triu(near, 1))
    # Lists of buckets ascend; the first one that both have decides who reports the pair.
    lists, here, first = bucket["buckets"].to_pylist(), bucket["bucket"][0].as_py(), np.zeros(len(a), bool)
    before = [frozenset(x for x in buckets if x < here) for buckets in lists]
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        first[k] = before[x].isdisjoint(before[y])
    a, b = ids[a[first]], ids[b[first]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _all_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of one bucket in different groups: all of small buckets, the likely ones of large buckets."""
    unsettled = members.join(_open_buckets(members), "bucket")
    small, large = unsettled.where(F.col("n") <= SMALL_BUCKET), unsettled.where(F.col("n") > SMALL_BUCKET)
    others = small.select("bucket", F.col("id").alias("other"), F.col("group").alias("other_group"))
    listed = small.join(others, "bucket").where("id < other AND group <> other_group")
    # A document is in one bucket per band at most, so its list is short.
    lists = large.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    sketched = sets.join(lists, "id").select("id", "shingles").mapInArrow(_long_sketches, "id long, sketch binary")
    dealt = pair_parts(large.join(lists, "id").join(sketched, "id"), "bucket", PART_LIMIT)
    likely = dealt.groupBy("bucket", "i", "j").applyInArrow(_likely_pairs, "a long, b long")
    return _pairs(listed).union(likely).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (the row has that id).  Null and empty texts have
    no shingles and are linked with nothing, as are rows with a null id, whose
    component is null and which are kept.  Rows that share an id count as one
    document with several texts.  Other columns are ignored.

    Documents with equal sets are linked with one of them first, and only that
    one is sketched into buckets, so large groups of copies cost one row each.
    In every bucket the members are compared with one pivot, in a few rounds
    with changing pivots; only members that are then still in different groups
    are compared with each other, in large buckets by longer sketches first.
    Every link is confirmed on the full sets.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, mark long, mark2 long, buckets array<long>"
    signed = staging.keep(texts.mapInArrow(_signatures, schema))

    filled = signed.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = staging.keep(filled.groupBy("mark", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    repeated = firsts.where("copies > 1")
    copies = join_groups(filled.select("id", "mark", "mark2"), repeated, ["mark", "mark2"], "copies").where("id <> first")
    links = staging.keep(copies.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())

    single = filled.join(firsts.select("mark", "mark2", F.col("first").alias("id")), ["mark", "mark2", "id"], "left_semi")
    members = single.select(F.explode("buckets").alias("bucket"), "id").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = staging.keep(members.join(shared, "bucket"))
    involved = members.select("id").distinct()
    sets = staging.keep(texts.join(involved, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))

    found = None
    for turn in range(PIVOT_ROUNDS + 1):
        grouped = members.withColumn("group", F.col("id"))
        if found is not None:
            groups = connected_components(found, staging).withColumnRenamed("node", "id")
            grouped = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
        grouped = grouped.select("bucket", "id", "group")
        pairs = staging.keep(_with_pivots(grouped, turn) if turn < PIVOT_ROUNDS else _all_pairs(grouped, sets))
        if pairs.isEmpty():
            break
        more = staging.keep(_confirmed(pairs, sets))
        found = more if found is None else found.union(more)
    labels = connected_components(links if found is None else links.union(found), staging)
    staging.drop(members, sets)

    component = F.coalesce("component", "id")
    return signed.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group of near duplicates.

    The document with the smallest id stays; of several rows with its id, one.
    Rows with a null id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col).where(F.col(id_col).isNotNull())
    marks = groups.groupBy(id_col).agg(F.min("kept").alias("kept"), F.count("*").alias("times"))
    left = docs.join(marks.where("NOT kept").select(id_col), id_col, "left_anti").select(*docs.columns)
    repeated = marks.where("kept AND times > 1").select(id_col)
    if repeated.isEmpty():
        return left
    once = left.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return left.join(repeated, id_col, "left_anti").select(*docs.columns).union(once.select(*docs.columns))
