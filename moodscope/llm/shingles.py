"""Word shingles of whole texts as 64-bit hashes, vectorised over Arrow arrays.

A text is lower-cased over A-Z only and cut into words at the ASCII white
space characters (space and 0x09 to 0x0D).  Its shingles are the hashes of
every run of five words; a text of one to four words has one shingle, the
whole sequence; a text without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# Every ASCII character but the letters, for words without punctuation.
NO_LETTER = (_BYTES < 0x80) & ~np.isin(_BYTES | 0x20, np.arange(0x61, 0x7B))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(start + 1, start + n + 1, dtype=np.uint64)) * _STEP)


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_PLACES = seeds(SHINGLE_WORDS, 1000) | np.uint64(1)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, SLICE_BYTES), _powers(_BASE_INVERSE, SLICE_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` powers of an odd number modulo 2**64, and those of its inverse, for hashes of runs."""
    if n <= SLICE_BYTES:
        return _POWERS[0][:n], _POWERS[1][:n]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and sizes, back to back."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and each text's bounds in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes; a longer text is alone."""
    _, bounds = utf8(texts)
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, end
        at = end


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the bounds of each text's words, and each word's first byte.

    ``between`` marks the byte values that separate words.
    """
    word = ~between[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = word[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), starts
    up, down = powers(len(data))
    codes = np.where(between, np.uint64(0), seeds(256)[_LOWER])
    sums = np.add.reduceat(codes[data] * up, starts)
    return mix(sums * down[starts]), np.searchsorted(starts, bounds), starts


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, repeats included, and each text's bounds in them."""
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
    stop = np.repeat(bounds[1:], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    places = _PLACES if size == SHINGLE_WORDS else seeds(size, 1000) | np.uint64(1)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total += np.where(at + i < stop, padded[at + i], np.uint64(0)) * places[i]
    return mix(total), ends


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, back to back, and their bounds."""
    words, bounds, _ = word_hashes(*utf8(texts))
    hashes, ends = shingle_hashes(words, bounds)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[ends[:-1][np.diff(ends) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[ends]
