"""Packing tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut: into full pieces, which fill a
sequence each, and a shorter first piece.  Everything shorter than a sequence
is packed by the sum-of-squares rule (Csirik et al., 2006): a piece goes into
the open sequence that leaves the squared counts of open sequences per gap
smallest, which avoids piling up many sequences with the same unusable gap.
Pieces are placed from long to short, and a new sequence is opened only when
none has room.

The rule needs only the length of a piece and one counter per gap.  Pieces are
dealt at random into groups of bounded size, which are packed independently.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proxylog.llm.tokens import PIECES, byte_characters, read_binary
from proxylog.sources.storage import stage

#: Pieces that one task packs, about.
GROUP_SIZE = 20_000
#: The fast encoder fails on runs of a million blanks; texts with a run this long take the slow one.
LONGEST_BLANK = 500_000


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; lengths are from 1 to ``capacity``."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)
    open_with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = np.flatnonzero(open_count[size:]) + size
        if len(gaps):
            # Moving one sequence from gap g to g - size changes the sum of squares by this;
            # a full sequence (gap 0) is no longer open.
            left = gaps - size
            change = -2 * open_count[gaps] + 1 + np.where(left > 0, 2 * open_count[left] + 1, 0)
            gap = int(gaps[np.argmin(change)])
            open_count[gap] -= 1
            sequence = open_with_gap[gap].pop()
        else:
            gap, sequence = capacity, opened
            opened += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            open_count[gap - size] += 1
            open_with_gap[gap - size].append(sequence)
    return sequences, offsets


@cache
def encoding_of(tokenizer_json: bytes) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level ``tokenizers`` file.

    Its merges must be in the order of the ids they make, so that ids serve as
    ranks; a file where they are not is refused.
    """
    model = json.loads(tokenizer_json)["model"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if made != sorted(made):
        raise ValueError("the tokenizer's merges are not in the order of its ids")
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, tokenizer_json: bytes) -> list[int]:
    """The ids of ``text``, without special tokens."""
    if len(text) > LONGEST_BLANK and any(len(run[0]) > LONGEST_BLANK for run in re.finditer(r"\s+", text)):
        tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids
    return encoding_of(tokenizer_json).encode_ordinary(text)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece.

    A document is its ids and ``end_id`` after them.
    """
    content = read_binary(docs, tokenizer_path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or "", content), end_id], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows) if rows else [()] * 5)], names
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``, the piece's place in its sequence.  Pieces fill
    a sequence from 0 without gaps.  Every document ends in ``end_id``, so null
    and empty texts are one piece of length 1.  Repeated rows are packed each.
    Other columns of ``docs`` are ignored.
    """
    pieces = stage(
        cut_documents(docs, tokenizer_path, capacity, end_id).withColumn("_row", F.monotonically_increasing_id()), "pieces"
    )
    full, short = pieces.filter(F.col("length") == capacity), pieces.filter(F.col("length") < capacity)
    groups = max(1, round(short.count() / GROUP_SIZE))

    def pack(group: pa.Table) -> pa.Table:
        sequences, offsets = place_pieces(group.column("length").to_numpy(), capacity)
        ids = sequences * groups + group.column("_group")[0].as_py()
        return group.drop(["_row", "_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    packed = short.withColumn("_group", F.pmod(F.xxhash64("_row"), groups)).groupBy("_group").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    # Full pieces need no neighbours: their sequences are numbered downwards from -1.
    alone = full.select(*packed.columns[:5], (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)
