"""Stable row numbers without a global sort.

``monotonically_increasing_id`` counts rows inside each input split.  Its high
bits name the split, so shifting it right yields chunks of at most
``2**CHUNK_BITS`` neighbouring rows.  Work keyed by chunk never meets more than
one chunk's rows in a task, whatever the data's own keys look like.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BITS = 16
#: Bits that a row number spends on rows of one split.
SPLIT_BITS = 33

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def row_number() -> Column:
    """A number per row, unique in one evaluation: stage the rows before using it twice."""
    return F.monotonically_increasing_id()


def chunk_of(row: Column, level_bits: int = 0) -> Column:
    """The chunk that ``row`` belongs to; more ``level_bits`` join neighbouring chunks."""
    return F.shiftright(row, CHUNK_BITS + level_bits)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)
