"""Rows that the tests of several operators share. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with clashing extra columns from (doc_id, text) or (doc_id, text, source)."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "s", "x", 1) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, line string, words int")

    return make
