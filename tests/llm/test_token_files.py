"""Stored token ids: random access, exact round trips, and what a folder holds."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from proxylog.llm import token_files
from proxylog.llm.jobs import store_document_tokens, vocabulary_path
from proxylog.llm.token_files import FileWriter, TokenFile, read_token_files, write_token_files
from proxylog.llm.word_tokens import WordEncoder
from proxylog.sources.storage import scratch_path

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("segment", [700, 1 << 22])
def test_any_run_of_ids_is_read_without_the_rest(segment, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment)
    draw = np.random.default_rng(3)
    docs = [(2.0 ** draw.uniform(0, 31.9, draw.integers(0, 900))).astype("<u4") for _ in range(9)] + [np.full(1024, 300, "<u4")]
    out = pa.BufferOutputStream()
    writer = FileWriter(out)
    for i, ids in enumerate(docs):
        writer.add(i, ids)
    writer.finish()
    file, whole = TokenFile(pa.BufferReader(out.getvalue())), np.concatenate(docs)
    assert (file.ids(0, len(whole)) == whole).all() and file.ends[-1] == len(whole)
    for first in draw.integers(0, len(whole), 200):
        last = min(len(whole), first + draw.integers(0, 700))
        assert (file.ids(int(first), int(last)) == whole[first:last]).all()
    assert all(file.ids(i, i + 1) == whole[i] for i in range(0, len(whole), 37))


def test_words_are_encoded_as_the_library_does(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        encoder = WordEncoder(f.read(), cached=3)
    parts = ["a", "B", "é", "É", "漢", "1", "!", " ", ".", ",", "\n", "\t", " ", "\x1c", "'s", "'LL", "́", "İ", "Σ", "<|endoftext|>"]
    draw = np.random.default_rng(4)
    for _ in range(3000):
        text = "".join(draw.choice(parts, draw.integers(0, 10)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, odd, frame, library):
    docs = odd.repartition(5).unionByName(frame([(10, "x"), (-4, "Before all others")]))
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, vocabulary_path(VOCABULARY), end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert [r.doc_id for r in rows] == [i if known else None for known, i, _ in texts]
    start = 0
    for row, (_, _, text) in zip(rows, texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents_make_an_empty_folder(spark, frame):
    path = scratch_path(spark, "tokens")
    write_token_files(frame([]), path, vocabulary_path(VOCABULARY), end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_the_job_describes_what_it_stored(spark, sf0001, library):
    rows = store_document_tokens(spark, sf0001).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    start = 0
    for row in rows:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
