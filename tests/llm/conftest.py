"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with ids from 0 and an extra column, from a list of texts."""
    def make(texts):
        rows = [(n, t, "extra") for n, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    return make
