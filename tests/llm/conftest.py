"""Small hand-made tables for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def frame(spark):
    """A ``documents`` table from ``(doc_id, text)`` pairs, with columns that the jobs ignore."""
    def make(rows):
        full = [(i, t, None, "src", "made up", i) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, _row string, size long")

    return make


# Invented rows: nulls, empty texts, ties, repeats, odd characters and one very long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, "One two three four five six."), (4, "one two THREE four five six"), (5, "One two three four five six."),
    (6, "é È 漢字 \U0001f600 á"), (7, "   \n\t "), (8, "!!! ???"), (9, "word " * 60_000), (None, "no id"), (10, "x"),
]


@pytest.fixture
def odd(frame):
    return frame(ODD_ROWS)
