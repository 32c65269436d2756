"""Texts that every operator must take, and a way to make documents of them."""

from __future__ import annotations

import os

import pytest

# Made up for these tests: null, empty, blank and one-word texts, odd white space, other scripts, a long text, copies.
PROSE = " ".join(f"word{i % 97}x{i % 13} and{i}." for i in range(60))
ODD_TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, f"{PROSE} more", "a\x1cb\u00a0c\u3000d", "漢字 " * 30, "same " * 3000, "é😀 \\ ### </turn>"]


@pytest.fixture
def documents(spark):
    """Documents with a repeated and a null id, and columns named like results."""

    def make(texts=ODD_TEXTS):
        rows = [(i, text, "x", 0.5, i) for i, text in enumerate(texts)]
        rows += [(0, texts[0], "x", 0.5, 0), (None, texts[-1], None, None, None)] if texts else []
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, start long").repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]
