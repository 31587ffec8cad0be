"""Token ids on disk as directly addressable codes.

Frequent tokens have small ids, so an id is cut into chunks, lowest bits first,
and stored with only as many chunks as it needs.  All first chunks lie in one
array, all second chunks in the next, and so on.  Beside each array a bitmap
says which ids continue on the next level, and a directory counts the set bits
before every 512th one.  Counting set bits thus leads from an id's chunk
straight to its next one: any token, or any run of tokens, is read from a few
small places, and nothing before it is decoded (Brisaboa, Ladra and Navarro,
"DACs: bringing direct access to variable-length codes", 2013).

One file holds the documents of one task, in segments of bounded size::

    levels of each segment | document ids | document ends | footer | length of the footer

:class:`TokenFiles` makes a folder of such files a Spark data source.  Tasks
write files under names of their own, and only the list written when all have
succeeded makes them part of the folder, so a task that ran twice or was lost
leaves no trace in the data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from proxylog.llm.word_tokens import encode_words

#: Bits of an id on each level, lowest first; each is the width of an integer type.
LEVEL_BITS = (8, 8, 16)
#: Bits of a bitmap that one entry of the directory stands for.
BITS_PER_RANK = 512
#: Ids in a segment, about; a longer document makes a longer one.
SEGMENT_IDS = 1 << 22
#: Ids that a scan reads at a time, about.
SCAN_IDS = 1 << 19
#: Stands for a missing doc_id, below all others.
NO_ID = -(2**63)
FILE_LIST = "_files.json"
SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


# ------------------------------------------------------------ the codes


@dataclass(frozen=True)
class Level:
    """Chunks of one level; ``more`` and ``ranks`` are empty on the last one."""

    codes: np.ndarray
    more: np.ndarray
    ranks: np.ndarray


def code_levels(ids: np.ndarray, level_bits: tuple[int, ...] = LEVEL_BITS) -> list[Level]:
    """``ids`` as levels of chunks; the last level takes all bits that are left."""
    rest, levels = ids.astype(np.uint32), []
    for bits in level_bits:
        codes = rest.astype(f"<u{bits // 8}")
        if bits == level_bits[-1] and len(levels) == len(level_bits) - 1:
            if len(rest) and int(rest.max()) >> bits:
                raise ValueError("an id does not fit into the levels")
            levels.append(Level(codes, np.zeros(0, np.uint8), np.zeros(0, "<u4")))
            break
        rest = rest >> np.uint32(bits)
        more = rest > 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), BITS_PER_RANK), dtype=np.int64) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(more) else np.zeros(0)
        levels.append(Level(codes, np.packbits(more, bitorder="little"), ranks.astype("<u4")))
        rest = rest[more]
    return levels


class StoredLevel:
    """A level that reads only the parts it is asked for."""

    def __init__(self, file: pa.NativeFile, bits: int, places: dict[str, list[int]]):
        self.file, self.bits, self.places = file, bits, places

    def _part(self, name: str, first: int, last: int, kind: str) -> np.ndarray:
        size = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((last - first) * size, self.places[name][0] + first * size), kind)

    def codes(self, first: int, last: int) -> np.ndarray:
        return self._part("codes", first, last, f"<u{self.bits // 8}")

    def continuing(self, first: int, last: int) -> np.ndarray:
        """For each code from ``first`` to ``last`` whether the next level has more of its id."""
        part = self._part("more", first // 8, -(-last // 8), "u1")
        return np.unpackbits(part, bitorder="little")[first % 8 : first % 8 + last - first].astype(bool)

    def rank(self, position: int) -> int:
        """How many codes before ``position`` continue on the next level."""
        block = position // BITS_PER_RANK
        if block * BITS_PER_RANK == position and block * 4 >= self.places["ranks"][1]:
            # Just behind the last full block there is no entry.
            return self.rank(position - 1) + int(self.continuing(position - 1, position)[0]) if position else 0
        before = int(self._part("ranks", block, block + 1, "<u4")[0])
        return before + int(self.continuing(block * BITS_PER_RANK, position).sum())


def stored_ids(levels: list[StoredLevel], first: int, last: int) -> np.ndarray:
    """The ids from ``first`` to ``last`` of one segment."""
    ids, open_ids, shift = np.zeros(last - first, np.uint32), np.arange(last - first), 0
    for level in levels:
        if first == last:
            break
        ids[open_ids] |= level.codes(first, last).astype(np.uint32) << np.uint32(shift)
        if not level.places["more"][1]:
            break
        open_ids = open_ids[level.continuing(first, last)]
        first = level.rank(first)
        last, shift = first + len(open_ids), shift + level.bits
    return ids


# ------------------------------------------------------------- one file


class FileWriter:
    """Writes documents one after another into one file."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.place = out, 0
        self.waiting: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def _array(self, values: np.ndarray) -> list[int]:
        """Write ``values``; returns where they start and how many bytes they take."""
        start, data = self.place, values.tobytes()
        self.out.write(data)
        self.place += len(data)
        return [start, len(data)]

    def _segment(self) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        levels = [{name: self._array(getattr(level, name)) for name in ("codes", "more", "ranks")} for level in code_levels(ids)]
        self.segments.append({"ids": len(ids), "levels": levels})
        self.waiting = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        if sum(self.lengths) - sum(s["ids"] for s in self.segments) >= SEGMENT_IDS:
            self._segment()

    def finish(self) -> None:
        self._segment()
        footer = {
            "segments": self.segments,
            "level_bits": LEVEL_BITS,
            "doc_ids": self._array(np.array(self.doc_ids, "<i8")),
            "ends": self._array(np.cumsum(self.lengths, dtype="<i8")),
        }
        data = json.dumps(footer).encode()
        self.out.write(data + len(data).to_bytes(8, "little"))


class TokenFile:
    """One file of documents, open for reading any run of its ids."""

    def __init__(self, file: pa.NativeFile):
        size = file.size()
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        footer = json.loads(file.read_at(length, size - 8 - length))
        array = lambda name: np.frombuffer(file.read_at(footer[name][1], footer[name][0]), "<i8")
        self.doc_ids, self.ends = array("doc_ids"), array("ends")
        self.segments = [
            [StoredLevel(file, bits, places) for bits, places in zip(footer["level_bits"], s["levels"])] for s in footer["segments"]
        ]
        self.segment_ends = np.cumsum([s["ids"] for s in footer["segments"]])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` to ``last``, counted through the whole file."""
        parts = []
        for levels, end, begin in zip(self.segments, self.segment_ends, [0, *self.segment_ends]):
            if first < end and last > begin:
                parts.append(stored_ids(levels, int(max(first, begin) - begin), int(min(last, end) - begin)))
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


# ------------------------------------------------------ the data source


@dataclass
class WrittenFile(WriterCommitMessage, InputPartition):
    """A file of the folder; ``start`` counts the ids in the files before it."""

    name: str
    first_id: int
    documents: int
    tokens: int
    start: int = 0


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class FolderWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = _folder(self.path)
        store.create_dir(folder, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{folder}/{name}") as out:
            writer = FileWriter(out)
            for batch in iterator:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                    writer.add(doc_id, np.frombuffer(ids.as_buffer() or b"", "<u4"))
            writer.finish()
        return WrittenFile(name, writer.doc_ids[0] if writer.doc_ids else NO_ID, len(writer.doc_ids), sum(writer.lengths))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = _folder(self.path)
        store.create_dir(folder, recursive=True)
        start, listed = 0, []
        for file in sorted((m for m in messages if m and m.documents), key=lambda m: m.first_id):
            listed.append({**asdict(file), "start": start})
            start += file.tokens
        with store.open_output_stream(f"{folder}/{FILE_LIST}") as out:
            out.write(json.dumps(listed).encode())


class FolderReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        store, folder = _folder(self.path)
        with store.open_input_stream(f"{folder}/{FILE_LIST}") as listed:
            return [WrittenFile(**file) for file in json.loads(listed.read())]

    def read(self, partition: WrittenFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark passes for a folder without files
            return
        store, folder = _folder(self.path)
        with store.open_input_file(f"{folder}/{partition.name}") as opened:
            file = TokenFile(opened)
            starts = np.concatenate([[0], file.ends[:-1]])
            row = 0
            while row < len(starts):
                end = max(row + 1, int(np.searchsorted(file.ends, starts[row] + SCAN_IDS, side="right")))
                ids = file.ids(int(starts[row]), int(file.ends[end - 1])).astype("<u4")
                offsets = (np.append(starts[row:end], file.ends[end - 1]) - starts[row]) * 4
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids[row:end], mask=file.doc_ids[row:end] == NO_ID),
                    pa.array(starts[row:end] + partition.start),
                    pa.array(file.ends[row:end] - starts[row:end]),
                    pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "n_tokens", "ids"])
                row = end


class TokenFiles(DataSource):
    """``spark.read.format("token_files").load(folder)``: every document's ids, see :data:`SCHEMA`.

    ``ids`` are little-endian 32-bit numbers.  Writing takes ``doc_id`` and ``ids``
    and needs a folder of its own.
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return FolderWriter(self.options["path"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the ids into the new folder ``path``, by ascending ``doc_id``.

    Texts are sorted in ranges before they are encoded, one file each, so no
    task ever holds more than its own range.  Every document ends in ``end_id``;
    null and empty texts have nothing else.  Rows without an id come first, and
    rows that share an id follow each other by their text.  Other columns of
    ``docs`` are ignored.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_words(ordered, tokenizer_path, end_id).write.format("token_files").mode("append").save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document in ``path``."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)
