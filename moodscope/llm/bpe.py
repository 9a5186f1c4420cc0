"""Byte-level BPE encoding and decoding of whole texts with a given rank file.

A text is cut by the split pattern of the rank files, and every distinct piece
is merged on its own.  Pieces of similar length lie in one padded matrix, a row
each; in every round each row merges its leftmost pair of the lowest rank, and
the rows are closed up again.  Pairs are looked up in a hash table of all
pairs of tokens whose bytes together are a token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from moodscope.llm.shingles import gather, mix, powers, slices

# How texts are split before merging, as the rank files prescribe.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces that a Python process remembers with their ids, about 40 bytes each.
REMEMBERED = 1_000_000
# Cells of one padded matrix, and bytes of text encoded at a time; both bound a task's memory.
CELLS, SLICE = 1 << 17, 1 << 19

Batches = Iterator[pa.RecordBatch]

_NONE = np.int64(1) << 40
_LETTER, _NUMBER, _SPACE = 1, 2, 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Every code point's kind in the split pattern: letter, number, white space or other."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split(codes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT_PATTERN`` start in the code points of texts that begin at ``heads``."""
    kind = _kinds()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[heads] = True
    start = first.copy()
    start[1 : len(codes)] |= kind[1:] != kind[:-1]
    # Of white space before a word the last character stands apart; a plain space joins the word.
    words = np.flatnonzero(start[1 : len(codes)] & ~first[1 : len(codes)] & (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)) + 1
    start[words - 1] = True
    start[words[codes[words - 1] == 0x20]] = False
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    marks = np.flatnonzero(start[: len(codes)] & (codes == 0x27))
    marks = marks[~first[marks + 1]]
    one, two = padded[marks + 1], np.where(first[marks + 2], 0, padded[marks + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    marks, size = marks[short | long], np.where(short, 2, 3)[short | long]
    start[marks + 1] = False
    start[marks + size] = True
    return np.flatnonzero(start[: len(codes)])


class Vocabulary:
    """Tokens by rank, and the rank of every mergeable pair of tokens."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        left, right, merged = np.array(pairs or np.zeros((0, 3)), np.int64).reshape(-1, 3).T
        # Equal pairs of a row may merge together if the new token can't take part in an earlier merge.
        self.alone = np.zeros(size + 1, bool)
        self.alone[left[merged < left]] = True
        self.alone[right[merged < right]] = True
        self._fill(left << 32 | right, merged)
        self._forget()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _fill(self, keys: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) % len(self.keys)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or a number above all ranks."""
        out = np.full(left.shape, _NONE)
        at = np.nonzero((left >= 0) & (right >= 0))
        keys = left[at] << 32 | right[at]
        slots, found = self._slots(keys), np.full(len(keys), _NONE)
        look = np.arange(len(keys))
        while len(look):
            held = self.keys[slots[look]]
            hit = held == keys[look]
            found[look[hit]] = self.merged[slots[look[hit]]]
            look = look[~hit & (held != -1)]
            slots[look] = (slots[look] + 1) % len(self.keys)
        out[at] = found
        return out

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows of a matrix padded with -1; yields (row numbers, final rows)."""
        rows = np.arange(len(ids))
        while len(rows):
            ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
            best = ranks.min(axis=1, initial=_NONE)
            done = best == _NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, best = rows[~done], ids[~done], ranks[~done], best[~done]
                if not len(rows):
                    return
            hits = ranks == best[:, None]
            place = np.arange(hits.shape[1])
            # Of hits in a row that overlap, every second one merges, from the left.
            before = np.maximum.accumulate(np.where(hits, -1, place), axis=1)
            hits &= (place - before) % 2 == 1
            hits &= ~self.alone[best][:, None] | (place == hits.argmax(axis=1)[:, None])
            ids[:, :-1] = np.where(hits, best[:, None], ids[:, :-1])
            keep = ids >= 0
            keep[:, 1:] &= ~hits
            counts = keep.sum(axis=1)
            closed = np.full((len(ids), counts.max()), -1, np.int64)
            closed[np.arange(counts.max()) < counts[:, None]] = ids[keep]
            ids = closed

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, each merged apart from the others, and their number per piece."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        widths = np.frexp(np.maximum(sizes - 1, 0))[1]
        rows, counts, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bits in np.unique(widths):
            width, members = 1 << int(bits), np.flatnonzero(widths == bits)
            for part in np.array_split(members, -(-len(members) * width // CELLS)):
                raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in part]), np.uint8)
                ids = np.where(np.arange(width) < sizes[part, None], self.bytes[raw].reshape(-1, width), -1)
                for at, merged in self._merge(ids):
                    rows.append(part[at])
                    counts.append((merged >= 0).sum(axis=1))
                    flat.append(merged[merged >= 0])
        order, count = np.argsort(np.concatenate(rows)), np.concatenate(counts)
        starts = np.cumsum(count) - count
        return gather(np.concatenate(flat), starts[order], count[order]), count[order]

    def _forget(self) -> None:
        self.seen, self.seen_at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Merge new pieces and remember them by their (sorted) keys."""
        ids, sizes = self.encode_pieces(pieces)
        where = np.searchsorted(self.seen, keys)
        self.seen = np.insert(self.seen, where, keys)
        self.seen_at = np.insert(self.seen_at, where, len(self.sizes) + np.arange(len(keys)))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts back to back, and each text's bounds in them.

        Special tokens are ordinary text.  Pieces are told apart by 64-bit hashes.
        """
        ends = np.cumsum([0, *map(len, texts)])
        if not ends[-1]:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        text = "".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = split(codes, ends[:-1][np.diff(ends) > 0])
        up, down = powers(len(codes))
        keys = mix(np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(1)) * up, starts) * down[starts])
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.seen, distinct)
        new = np.append(self.seen, np.uint64(0))[at] != distinct
        new |= at == len(self.seen)
        if new.any():
            stops = np.append(starts[1:], len(codes))
            spans = zip(starts[first[new]].tolist(), stops[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [text[a:b].encode() for a, b in spans])
            at = np.searchsorted(self.seen, distinct)
        found = self.seen_at[at][which]
        bounds = np.append(0, np.cumsum(self.sizes[found]))
        return gather(self.ids, self.starts[found], self.sizes[found]), bounds[np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a run of ids, and the bounds of each id's bytes."""
        lengths = np.diff(self.token_ends)[ids]
        return gather(self.token_bytes, self.token_ends[ids], lengths), np.append(0, np.cumsum(lengths))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file's contents, built once per process."""
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """Contents of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def _extended(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def _encode(batches: Batches, ranks: bytes, text_col: str, ids_col: str) -> Batches:
    """Add the ids, a slice of rows at a time."""
    for batch in batches:
        for a, b in slices(batch.column(text_col), SLICE):
            part = batch.slice(a, b - a)
            ids, bounds = vocabulary(ranks).encode([t or "" for t in part.column(text_col).to_pylist()])
            yield _extended(part, ids_col, pa.ListArray.from_arrays(bounds.astype(np.int32), ids))


def _decode(batches: Batches, ranks: bytes, ids_col: str, bytes_col: str) -> Batches:
    """Add the bytes that the ids stand for."""
    for batch in batches:
        lists = batch.column(ids_col)
        ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        data, ends = vocabulary(ranks).decode(ids)
        bounds = ends[np.append(0, np.cumsum(sizes))].astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        yield _extended(batch, bytes_col, column)


def _schema(docs: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*docs.schema.fields, StructField(name, kind)])


def encode_documents(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as the last column; one of that name is replaced.  Null is encoded as empty."""
    docs = docs.drop(ids_col)
    return docs.mapInArrow(lambda rows: _encode(rows, ranks, text_col, ids_col), _schema(docs, ids_col, ArrayType(IntegerType())))


def decode_documents(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for as the last column; a null list is empty."""
    docs = docs.drop(bytes_col)
    return docs.mapInArrow(lambda rows: _decode(rows, ranks, ids_col, bytes_col), _schema(docs, bytes_col, BinaryType()))


def token_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return counts and digests of both.

    One row per input row: the id column, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by one space) and ``decoded_sha256`` (of the decoded
    bytes).  A null text counts as empty.  Other columns are ignored.
    """

    def there_and_back(rows: Batches) -> Batches:
        for batch in _decode(_encode(rows, ranks, "text", "ids"), ranks, "ids", "decoded"):
            yield batch.select(["id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    ids = F.col("ids")
    return texts.mapInArrow(there_and_back, f"id {kind}, ids array<int>, decoded binary").select(
        F.col("id").alias(id_col),
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
