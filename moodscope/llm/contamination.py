"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item's sketch is its smallest shingle hashes.  A document that holds three
quarters of an item's n shingles lacks a quarter at most, so it holds one of
the item's n // 4 + 1 smallest ones.  Items are partitioned by size, each
partition with the sketch length that its largest item needs; so no item is
missed, however long the document around it is.  Whoever shares a sketch hash
is then compared on the exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shingles import gather, shingle_hashes, shingle_sets, slices, utf8, word_hashes
from moodscope.llm.staging import Staging

CONTAINED_PERCENT = 75
# Items are searched for in blocks whose texts hold so many bytes at most, or one item.
BLOCK_BYTES = 16 << 20
# Width of the bitmap that drops most shingles before the search, in bits.
FILTER_BITS = 22

Pass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ItemIndex:
    """Shingle sets of one block of items, and their sketches as an inverted list."""

    def __init__(self, texts: list[str]) -> None:
        self.hashes, self.ends = shingle_sets(pa.array(texts, pa.large_string()))
        self.sizes = np.diff(self.ends)
        # Partition p holds the items of 2**(p - 1) to 2**p - 1 shingles.
        largest = (1 << np.frexp(self.sizes)[1].astype(np.int64)) - 1
        kept = np.minimum(self.sizes, largest * (100 - CONTAINED_PERCENT) // 100 + 1)
        keys, items = gather(self.hashes, self.ends[:-1], kept), np.repeat(np.arange(len(texts)), kept)
        order = np.argsort(keys, kind="stable")
        self.items = items[order]
        self.keys, self.starts, self.counts = np.unique(keys[order], return_index=True, return_counts=True)
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text number, item number, shared shingles) of every item that a text contains."""
        words, bounds, _ = word_hashes(*utf8(texts))
        hashes, ends = shingle_hashes(words, bounds)
        at = np.flatnonzero(self.likely[hashes >> np.uint64(64 - FILTER_BITS)])
        where = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[where] == hashes[at]
        at, where = at[hit], where[hit]
        owners = np.repeat(np.searchsorted(ends, at, "right") - 1, self.counts[where])
        pairs = np.unique(np.stack([owners, gather(self.items, self.starts[where], self.counts[where])]), axis=1)
        held, text = np.zeros(0, np.uint64), -1
        for owner, item in pairs.T.tolist():
            if owner != text:
                text, held = owner, np.unique(hashes[ends[owner] : ends[owner + 1]])
            own = self.hashes[self.ends[item] : self.ends[item + 1]]
            shared = int(np.isin(own, held, assume_unique=True).sum())
            if 100 * shared >= CONTAINED_PERCENT * len(own):
                yield owner, item, shared


def _search(ids: list[int | None], texts: list[str]) -> Pass:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(texts)
        for batch in batches:
            rows = [
                (batch.column(0)[a + row].as_py(), ids[item], shared, int(index.sizes[item]))
                for a, b in slices(batch.column(1))
                if len(index.keys)
                for row, item, shared in index.matches(batch.column(1).slice(a, b - a))
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["id", "item", "shared", "size"]
            )

    return search


def _clean(texts: list[str]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(texts)
        for column in columns:
            out = np.ones(len(column), bool)
            for a, b in slices(column) if len(index.keys) else ():
                out[[a + row for row, _, _ in index.matches(column.slice(a, b - a))]] = False
            yield pa.array(out)

    return clean


def _wanted(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return items.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull())


def _blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[str]]]:
    """Items in blocks of bounded size, read one partition at a time."""
    ids, texts, held = [], [], 0
    for item, text in items.toLocalIterator():
        if texts and held + len(text) * 4 > BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += len(text) * 4
    yield ids, texts


def without_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, that contain none of the items; one filter per block of items, no shuffle."""
    for _, block in _blocks(_wanted(items, item_id_col, item_text_col)):
        docs = docs.where(F.arrow_udf(_clean(block), "boolean")(F.col(text_col)))
    return docs


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every (document, benchmark item) of which the document holds 75% of the item's five-word shingles or more.

    Returns the document's id, the item's id, ``shared_shingles`` and
    ``item_shingles``.  Items and documents that are null or empty match
    nothing; an item of fewer than five words matches only a document that
    is the same few words.  Repeated rows of either table give repeated rows.
    Other columns are ignored.

    The items are the query set: they are sent to the tasks in blocks of
    bounded size, and every block is searched for in one pass over the
    documents, without a shuffle.  Only the matches are written.
    """
    staging = Staging(docs.sparkSession, "contamination")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for ids, block in _blocks(_wanted(items, item_id_col, item_text_col)):
        part = staging.keep(texts.mapInArrow(_search(ids, block), "id long, item long, shared long, size long"))
        found = part if found is None else found.union(part)
    return found.toDF(id_col, item_id_col, "shared_shingles", "item_shingles")
