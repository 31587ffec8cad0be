"""Byte-level BPE over Arrow batches.

A text is first cut into pieces (words with their leading blank, numbers,
punctuation, white space); merges never cross a piece.  Natural text repeats
its pieces, so each distinct piece is encoded once by the ``tokenizers``
library and kept in a bounded cache, from which whole texts are put together.

Byte-level vocabularies are written with one printable character per byte.
:func:`byte_characters` is that mapping; decoding reverses it, and works on
bytes, so that a character split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

#: How the rank files' tokenizer cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one worker keeps in each of two generations.
CACHED_PIECES = 500_000
#: Longer pieces hardly come twice and are not kept.
LONGEST_KEPT = 100


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the others are numbered from
    U+0100 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their rank, from a ``.tiktoken`` file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _merged_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge gives ``token``, or None if merging never gets there."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        rank = min(joined)
        if rank >= ranks[token]:
            return None
        i = joined.index(rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that encodes one piece at a time the way the ranks say.

    Ranks list merged tokens only, so the pair behind each merge is worked out
    again.  A piece that is a token itself is never merged.
    """
    letters = byte_characters()
    written = lambda token: "".join(letters[b] for b in token)
    pairs = ((_merged_pair(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1)
    merges = [(written(a), written(b)) for a, b in filter(None, pairs)]
    tokenizer = Tokenizer(models.BPE(vocab={written(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class RecentCache:
    """Values worked out once for keys that keep coming back, in bounded memory.

    Two generations: when the newer one is full it becomes the older one, whose
    keys move up again when they are asked for.  Frequent keys thus stay.
    """

    def __init__(self, compute: Callable[[list[str]], Iterator], size: int):
        self.compute, self.size = compute, size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.passing: list[str] = []

    def holding(self, keys: set[str]) -> dict[str, bytes]:
        """A table with the values of all ``keys``, valid until the next call."""
        for key in self.passing:
            del self.recent[key]
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        missing = keys.difference(self.recent)
        new = list(missing.difference(self.older))
        self.recent.update((k, self.older[k]) for k in missing.difference(new))
        self.recent.update(zip(new, self.compute(new)))
        self.passing = [k for k in new if len(k) > LONGEST_KEPT]
        return self.recent


class PieceCodec:
    """Encodes and decodes texts with a rank table, caching pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES, cached: int = CACHED_PIECES):
        self.split = regex.compile(pattern).findall
        self.tokenizer = tokenizer_from_ranks(ranks)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.written = str.maketrans(dict(enumerate(byte_characters())))
        self.known = RecentCache(self._encode_pieces, cached)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Each piece goes straight to the merges, as nothing in it is left to split."""
        merge = self.tokenizer.model.tokenize
        for piece in pieces:
            letters = piece.encode().decode("latin-1").translate(self.written)
            yield array("I", [token.id for token in merge(letters)]).tobytes()

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for text in texts:
            pieces = self.split(text)
            known = self.known.holding(set(pieces))
            yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind ``ids``; a character may be spread over several tokens."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        # Output byte i of a token that starts at byte s comes from letter start + i - s.
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.letters[shift + np.arange(len(shift))].tobytes()

    def offsets(self, ids: np.ndarray, text: str) -> np.ndarray:
        """First and last-plus-one character of ``text`` that each token touches."""
        if not len(ids):
            return np.zeros((0, 2), np.int64)
        ends = np.cumsum(self.lengths[ids])
        data = np.frombuffer(text.encode(), np.uint8)
        # Continuation bytes belong to the character before them.
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return np.stack([character[ends - self.lengths[ids]], character[ends - 1] + 1], axis=1)


@cache
def shared_codec(ranks_file: bytes, pattern: str) -> PieceCodec:
    """One codec for all tasks of a worker process, which also share its cached pieces.

    Spark already runs a worker per core, so the library gets no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceCodec(read_ranks(ranks_file), pattern)


def read_binary(docs: DataFrame, path: str) -> bytes:
    """A vocabulary file's content, from any store that Spark can read.

    Vocabularies are a few MB at most and go to the tasks with the function.
    """
    row = docs.sparkSession.read.format("binaryFile").load(path).select("content").first()
    if row is None:
        raise FileNotFoundError(path)
    return bytes(row.content)


def _over_texts(make: Callable[[], Callable[[list, list], dict]], schema: pa.Schema):
    """A function for ``mapInArrow`` that gives ids and texts to what ``make`` returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict(work(part.column("doc_id"), texts), schema=schema)

    return run


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PIECES, offsets: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and, if asked for, ``starts`` and ``ends`` of each token in characters.

    Every text is encoded whole, without special tokens; a null text has no ids.
    Other columns of ``docs`` are ignored.
    """
    content = read_binary(docs, ranks_path)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    if offsets:
        schema = schema.append(pa.field("starts", pa.list_(pa.int32()))).append(pa.field("ends", pa.list_(pa.int32())))

    def make():
        codec = shared_codec(content, pattern)

        def work(doc_ids, texts):
            ids = list(codec.encode_batch(texts))
            out = {"doc_id": doc_ids, "ids": ids}
            if offsets:
                spans = [codec.offsets(i, t) for i, t in zip(ids, texts)]
                out |= {"starts": [s[:, 0] for s in spans], "ends": [s[:, 1] for s in spans]}
            return out

        return work

    columns = "doc_id long, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(_over_texts(make, schema), columns)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``ids``; bytes that are no valid UTF-8 become U+FFFD.

    Null ids give an empty text.
    """
    content = read_binary(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(content, PIECES)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int64)).decode(errors="replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": texts})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str, pattern: str = PIECES) -> DataFrame:
    """Encode and decode every text, keeping only digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes), which equals the
    text's own digest when nothing was lost.  Ids never leave the task.
    """
    content = read_binary(docs, ranks_path)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()),
    ])

    def make():
        codec = shared_codec(content, pattern)
        decimal = [str(i) for i in range(len(codec.lengths))]

        def work(doc_ids, texts):
            counts, of_ids, of_bytes = [], [], []
            for ids in codec.encode_batch(texts):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            return {"doc_id": doc_ids, "n_tokens": counts, "ids_sha256": of_ids, "decoded_sha256": of_bytes}

        return work

    return docs.select("doc_id", "text").mapInArrow(
        _over_texts(make, schema), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
