"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

A unit vector is rotated at random and kept as the signs of its coordinates,
together with the inner product of vector and code.  Dividing by that factor
makes the estimate of an inner product from the code unbiased, and bounds its
error.  A pair whose upper bound reaches the threshold is computed exactly, in
double precision; all others are passed over.

Pairs are sought in cells: several tables, each with a few signs of further
rotations as the key.  Tables have more signs the more rows there are, so a
cell keeps its size, and there are as many tables as a recall of 0.999 for pairs
right at the threshold needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.components import connected_components
from moodscope.llm.parts import pair_parts
from moodscope.llm.shingles import mix, seeds
from moodscope.llm.staging import Staging

LEAST_COSINE = 0.9
RECALL = 0.999
# Rows of a cell on average, and rows above which a cell is split.
CELL_ROWS, CELL_LIMIT = 800, 3000
# Standard errors by which an estimate may be off.
CONFIDENCE = 6.0


def tables_for(rows: int) -> tuple[int, int]:
    """Number of tables, and of signs in each table's key, for so many vectors."""
    signs = max(0, round(math.log2(max(rows, 1) / CELL_ROWS)))
    together = (1 - math.acos(LEAST_COSINE) / math.pi) ** signs
    return (1 if signs == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - together))), signs


@lru_cache(maxsize=8)
def rotations(size: int, count: int) -> np.ndarray:
    """``count`` random rotations of vectors of ``size`` numbers, side by side."""
    rng = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)], axis=1)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _coder(tables: int, signs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops vectors that can't be compared; adds code, factor, cells and a fingerprint to the others."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_numpy()
            for size in np.unique(sizes[sizes > 0]).tolist():
                part = batch.filter(pa.array(sizes == size))
                values = _matrix(part.column(1), size)
                with np.errstate(over="ignore", invalid="ignore"):
                    lengths = np.linalg.norm(values, axis=1)
                good = np.isfinite(lengths) & (lengths > 0)
                part, values = part.filter(pa.array(good)), values[good] / lengths[good, None]
                turned = values @ rotations(size, max(1, -(-tables * signs // size)))
                bits = turned > 0
                factors = np.abs(turned[:, :size]).sum(axis=1) / math.sqrt(size)
                keys = bits[:, : tables * signs].reshape(len(part), tables, signs) @ (1 << np.arange(signs, dtype=np.int64))
                cells = mix(keys.astype(np.uint64) ^ seeds(tables, 100 + size)).view(np.int64)
                raw = _matrix(part.column(1), size).view(np.uint64)
                marks = [(mix(raw ^ s) * (seeds(size, 77) | np.uint64(1))).sum(axis=1, dtype=np.uint64).view(np.int64) for s in seeds(2, 50)]
                codes = np.packbits(bits[:, :size], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors),
                        pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * tables, cells.ravel()),
                        *map(pa.array, marks),
                    ],
                    names=["id", "vector", "code", "factor", "cells", "mark", "mark2"],
                )

    return code


def _lowest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links (a, b)."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        if (low == before).all():
            return low


def close_pairs(values: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of rows with a cosine of at least the threshold: by estimate, then exactly."""
    size = values.shape[1]
    values = values / np.linalg.norm(values, axis=1, keepdims=True)
    turned = (values @ rotations(size, 1)).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    signs /= (factors * math.sqrt(size))[:, None].astype(np.float32)
    errors = CONFIDENCE * np.sqrt(np.maximum(1 / factors**2 - 1, 0) / max(size - 1, 1)) + 1e-4
    near = signs @ turned.T >= (LEAST_COSINE - errors[:, None]).astype(np.float32)
    a, b = np.nonzero(np.triu(near, 1))
    exact = np.concatenate([np.zeros(0), *((values[a[i : i + 65536]] * values[b[i : i + 65536]]).sum(axis=1) for i in range(0, len(a), 65536))])
    return a[exact >= LEAST_COSINE], b[exact >= LEAST_COSINE]


def _compare(group: pa.Table) -> pa.Table:
    """Links of each vector in one cell, or one pair of parts of a large cell.

    A pair is counted only in the first table that brings it together.
    """
    group = group.combine_chunks()
    column = lambda name: group[name].to_numpy()
    ids, copies, parts, table = column("id"), column("copies"), column("part"), int(group["table"][0].as_py())
    size = len(group["vector"][0])
    codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    a, b = close_pairs(_matrix(group["vector"].combine_chunks(), size), codes, column("factor"))
    if parts.min() != parts.max():
        across = parts[a] != parts[b]
        a, b = a[across], b[across]
    cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
    new = np.ones(len(a), bool)
    for earlier in cells.T:
        new &= earlier[a] != earlier[b]
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    low = _lowest(ids, a, b)
    some = (links > 0) | (low != ids)
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "low": low[some]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of 0.9 or more.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable, its own included)
    and ``kept`` (the row has that id).  Vectors that are null, empty or zero, or
    hold null or non-finite numbers, are linked with nothing, and so are
    vectors of different lengths and rows with a null id.  Other columns are
    ignored.

    Equal vectors are compared once, with their number as weight.  A task
    compares the vectors of one cell and returns at most one row for each:
    its number of links and the smallest id it reaches, never the pairs.  Cells
    above a fixed size are split, and each pair of parts is a task's group.
    """
    staging = Staging(vectors.sparkSession, "near-duplicate-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    tables, signs = tables_for(rows.count())
    usable = rows.where("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    schema = f"id long, vector {rows.schema["vector"].dataType.simpleString()}, code binary, factor double, cells array<long>, mark long, mark2 long"
    coded = staging.keep(usable.mapInArrow(_coder(tables, signs), schema))

    equal = coded.groupBy("mark", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = staging.keep(coded.select("id", "mark", "mark2").join(equal, ["mark", "mark2"]).select("id", "first", "copies").distinct())
    single = coded.dropDuplicates(["id", "mark", "mark2"]).join(
        members.where("id = first").select("id", "copies"), "id"
    )
    dealt = single.select("*", F.posexplode("cells").alias("table", "cell"))
    groups = pair_parts(dealt, "cell", CELL_LIMIT).groupBy("cell", "i", "j")
    found = staging.keep(groups.applyInArrow(_compare, "id long, links long, low long"))

    links = found.select(F.col("low").alias("a"), F.col("id").alias("b")).union(members.select("first", "id"))
    labels = connected_components(links, staging).withColumnRenamed("node", "id")
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counts = members.join(counts, "first", "left").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(labels, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )
