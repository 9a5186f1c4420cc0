"""The trie of shared conversation beginnings: how much a prefix cache saves.

A node is a distinct sequence of first turns; conversations that begin with it
are its members.  Counts per node come from one aggregation.  Totals over
subtrees are rolled up in bands of ``BAND`` levels: a node passes its values only
to its ancestors in the same band, in one aggregation for all bands at once.
The nodes at the top of the bands form a much lower trie, which is rolled up in
the same way, and their finished totals are then passed once into the band above.
So long conversations cost neither a round per turn nor a row per pair of turns.

All of it is DataFrame operations.  Turns of one conversation are numbered and
hashed in blocks, so that even a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.llm.staging import Staging

BAND = 8
# Turn numbers in one block, and ids in one part of a list of members.
BLOCK, LISTED = 1024, 1024
# A node with more than one in so many of all nodes as its children is joined by broadcast; there are fewer than this.
HOT = 1000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation (conv_id, position, role, text), ``position`` from 1.

    Turns are taken by number, null first; equal numbers by role, then text.  Null roles and texts are empty.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block"),
    )
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order)).join(offsets, ["conv_id", "block"])
    return placed.select("conv_id", (F.col("before") + F.col("place")).alias("position"), "role", "text")


def _xor(a: Column, b: Column) -> Column:
    """Two keys of two numbers each, combined bit by bit."""
    return F.struct(a.a.bitwiseXOR(b.a).alias("a"), a.b.bitwiseXOR(b.b).alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, size) per turn: 128-bit keys of the turns up to it, and its text's bytes.

    The key of a sequence combines hashes of its turns and their positions.
    """
    seed = lambda n: F.xxhash64(F.lit(n), "position", "role", "text")
    band = F.floor((F.col("position") - 1) / BLOCK).alias("block")
    hashed = turns.select(
        "conv_id", F.col("position").alias("depth"), band, seed(1).alias("a"), seed(2).alias("b"), F.octet_length("text").alias("size")
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = hashed.withColumn("key", F.struct(*[F.bit_xor(c).over(so_far).alias(c) for c in "ab"]))
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct(*[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0).cast("long")).alias(c) for c in "ab"])
    joined = within.join(blocks.select("conv_id", "block", before.alias("before")), ["conv_id", "block"])
    key = joined.withColumn("key", _xor(F.col("key"), F.col("before")))
    own = F.struct("a", "b")
    return key.select("conv_id", "depth", "key", _xor(F.col("key"), own).alias("parent"), "size")


def _with_above(paths: DataFrame) -> DataFrame:
    """Add ``above``: the keys of the one to ``BAND`` ancestors from the parent up to the top of its band, topmost first."""
    band = F.floor((F.col("depth") - 1) / BAND)
    upwards = Window.partitionBy("conv_id", band).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return paths.withColumn("above", F.collect_list("parent").over(upwards))


def _subtree_sums(paths: DataFrame, values: DataFrame, staging: Staging) -> DataFrame:
    """(key, leaves, saved) of every node, summed over its subtree.

    ``paths`` holds (conv_id, depth, key, parent) for every depth from 1 on, ``values`` (key, leaves, saved) per
    node and the root.
    """
    climbed = staging.keep(_with_above(paths))
    nodes = staging.keep(climbed.groupBy("key", "depth").agg(F.first("above").alias("above")))
    top = F.col("depth") % BAND == 0
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]

    def passed_up(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("above").alias("key"), "leaves", "saved")

    inner = nodes.where(~top).join(values, "key")
    banded = staging.keep(values.unionByName(passed_up(inner)).groupBy("key").agg(*sums))
    tops = nodes.where(top)
    if tops.isEmpty():
        return banded
    # The tops of the bands, each under the top of the band above.
    lower = climbed.where(top).select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "key", F.col("above")[0].alias("parent"))
    root = nodes.where("depth = 1").select(F.col("above")[0].alias("key")).limit(1)
    top_keys = tops.select("key").unionAll(root)
    finished = staging.keep(_subtree_sums(lower, banded.join(top_keys, "key", "left_semi"), staging))
    below = passed_up(tops.join(finished, "key"))
    rest = banded.join(top_keys, "key", "left_anti")
    inner_totals = rest.unionByName(below.join(top_keys, "key", "left_anti")).groupBy("key").agg(*sums)
    return inner_totals.unionByName(finished)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, from its parts in order."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((*current, digest.hexdigest()))
            current, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if current is not None:
        yield _digest_batch([(*current, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["a", "b", "ends"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends) from (key, conv_id): the SHA-256 of the ids that end at a node, ascending, joined by commas.

    Ids are joined in parts of ``LISTED`` at most, so that a task never holds all ids of a node.
    """
    part = F.floor(F.col("conv_id") / LISTED).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = ends.groupBy("key", part).agg(ids).select("key.a", "key.b", "part", "ids")
    ordered = parts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    digests = ordered.mapInArrow(_digests, "a long, b long, ends string")
    return digests.select(F.struct("a", "b").alias("key"), "ends")


def prefix_trie(spark: SparkSession, conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations' beginnings, one row per node.

    ``conversations`` holds (conv_id, turn, role, text); ``ids`` (conv_id) names conversations that may
    have no turn, which belong to the root.  An empty table has no nodes.  Turns are taken by number, null
    first; null roles and texts are empty; rows with a null conv_id belong to no conversation.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (over the
    subtree, the bytes of each node's last text that its members but one repeat) and ``ends_sha256``, the
    digest of the members that end here.
    """
    staging = Staging(spark, "prefixes")
    conversations = conversations.where("conv_id IS NOT NULL")
    members = conversations.select("conv_id") if ids is None else ids.select("conv_id").unionAll(conversations.select("conv_id"))
    members = staging.keep(members.where("conv_id IS NOT NULL").distinct())
    paths = staging.keep(_paths(numbered_turns(conversations)))

    zero = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    count, least = F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    inner = paths.groupBy("key", "depth", "parent", "size").agg(count, least)
    nothing = F.lit(None).cast("struct<a:long,b:long>")
    root = members.agg(count, least).where("n_convs > 0").select(
        zero.alias("key"), F.lit(0).cast("long").alias("depth"), nothing.alias("parent"), F.lit(0).alias("size"), "n_convs", "conv_id"
    )
    nodes = staging.keep(inner.unionByName(root))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    counted = staging.keep(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    repeated = (F.col("n_convs") - 1) * F.col("size")
    values = counted.select("key", (F.col("n_children") == 0).cast("long").alias("leaves"), repeated.alias("saved"))
    totals = _subtree_sums(paths.drop("size"), values, staging)

    lengths = paths.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = members.join(lengths, "conv_id", "left").select(F.coalesce("key", zero).alias("key"), "conv_id")
    whole = _with_parents(counted).join(totals, "key").join(_end_digests(ends), "key", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  The few nodes with very many children are sent to all tasks, not their children to one."""
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    parents = parents.where("n_children > 0")
    most = nodes.count() // HOT
    hot = parents.where(F.col("n_children") > most).drop("n_children") if most else parents.limit(0).drop("n_children")
    near = nodes.join(F.broadcast(hot), "parent", "left")
    rest = parents.where(F.col("n_children") <= most).drop("n_children") if most else parents.drop("n_children")
    found = near.where(F.col("parent_conv_id").isNotNull())
    others = near.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id").join(rest, "parent", "left")
    return found.unionByName(others)
