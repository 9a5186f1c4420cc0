"""Fixtures for the data-preparation tests; the Spark session comes from the parent folder."""

from __future__ import annotations

import os

import pytest

from moodscope.llm.bpe import read_ranks


@pytest.fixture(scope="session")
def ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
