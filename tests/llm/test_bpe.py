"""BPE ids equal the tiktoken library's, and decoding restores every text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodscope.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents, token_digests, vocabulary


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(ranks).ranks, special_tokens={})


# Invented texts: odd spaces, scripts, marks, long runs and a special token's name.
TEXTS = [
    "", " ", "  a  b \n\n c\t", "Hello, world's 123 we'll", "<|endoftext|> is text", "naïve café ßtraße 你好 🙂🙂",
    "a" * 3000, "ab" * 999 + "a", " " * 500, "x y z\x1c\x1d\x85w​", "İIſ", "\x00\x01", "it's we've 's 're's I'mx ''s 'l", "'", "l'", "'r", "a \n b\t\tc 't\n",
]


def same(texts, ranks, library):
    words = vocabulary(ranks)
    ids, bounds = words.encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode_ordinary(text), text[:50]
        assert words.decode(ids[a:b])[0].tobytes() == text.encode()


def test_known_texts(ranks, library):
    same(TEXTS, ranks, library)


def test_long_random_piece(ranks, library):
    letters = random.Random(3).choices("abcdefghinorstuABC", k=20000)
    same(["".join(letters)], ranks, library)


def test_text_longer_than_a_block(ranks, library):
    same(["some words, 12 of them; " * 60000], ranks, library)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60) | st.text("a '\nslvemrt1²٣.\t\xa0", max_size=40), max_size=5))
def test_any_text(ranks, library, texts):
    same(texts, ranks, library)


def test_digests(spark, ranks, library):
    rows = [(i, t, 7) for i, t in enumerate([*TEXTS, None])] + [(0, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(docs, ranks).collect()}
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = set()
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        want.add((i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert got == want
    assert token_digests(docs.limit(0), ranks).count() == 0
    coded = decode_documents(encode_documents(docs, ranks, ids_col="n_tokens"), ranks, "n_tokens")
    assert coded.columns == ["doc_id", "text", "n_tokens", "decoded"]
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in coded.collect())


def test_decode_nothing(ranks):
    assert vocabulary(ranks).decode(np.zeros(0, np.int64))[0].tobytes() == b""
