"""Text columns as flat byte arrays, so that numpy handles many texts at once.

An Arrow string column already is one byte buffer with an offset per row.
Words, hashes and counts are computed over that buffer; only the results are
split up by row again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@dataclass(frozen=True)
class Block:
    """Neighbouring rows of a column: ``data`` holds row i from ``offsets[i]`` to ``offsets[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


#: Non-ASCII characters that are no part of a word, and letters of scripts that put no blanks between words.
NO_WORD_PART = r"[^\p{L}\p{N}\p{M}\x00-\x7F]+"
UNSPACED_LETTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def text_blocks(
    column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES, part_words: bool = False
) -> Iterator[Block]:
    """The column's texts in blocks; null is an empty text.

    With ``part_words``, :func:`find_words` also parts words at non-ASCII
    punctuation and blanks, and takes each letter of an unspaced script for a word.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1)
        part = texts.slice(row, end - row)
        if lower:
            part = pc.utf8_lower(part)
        if part_words:
            part = pc.replace_substring_regex(part, NO_WORD_PART, " ")
            part = pc.replace_substring_regex(part, UNSPACED_LETTER, r" \1 ")
        _, offset_buffer, data_buffer = part.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        yield Block(row, data[offsets[0] : offsets[-1]], offsets - offsets[0])
        row = end


def byte_table(characters: str, above_ascii: bool = False) -> np.ndarray:
    """Which byte values stand for one of ``characters``, or for part of a non-ASCII one."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    table[128:] = above_ascii
    return table


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Letters and digits; every non-ASCII character counts as a letter, see ``part_words`` of :func:`text_blocks`.
WORD_BYTES = byte_table(LETTERS + "0123456789", above_ascii=True)
BLANK_BYTES = byte_table(" \t\n\r\f\v")


@dataclass(frozen=True)
class Words:
    """Runs of word bytes: where each starts and ends, and the block's row it is in."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(block: Block, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """The block's words, in order; a word never runs over a row's end."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = word_bytes[block.data]
    edge = np.zeros(len(block.data) + 1, bool)
    edge[block.offsets] = True
    before, after = inside[:-1], inside[1:]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(starts, ends, np.searchsorted(block.offsets, starts, side="right") - 1)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all their bits stirred (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs."""
    n = max(BLOCK_BYTES, 1 << int(len(values)).bit_length())
    up, down = _powers(n) if n == BLOCK_BYTES else _powers.__wrapped__(n)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    # Dividing by the start's power makes equal runs equal wherever they stand.
    at_start = down[np.minimum(starts, n - 1)]
    return mixed((sums[ends] - sums[starts]) * at_start + (ends - starts).astype(np.uint64))


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values; ``offsets`` as in :class:`Block`."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
