"""Sharding, exact duplicates and packing."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from proxylog.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from proxylog.llm.jobs import vocabulary_path
from proxylog.llm.packing import encode, pack_documents, place_pieces
from proxylog.llm.sharding import add_shard, assign_shards, shard_tree


def test_a_new_shard_takes_rows_only_into_itself(frame):
    docs = frame([(i, f"text {i}") for i in range(6000)])
    tree = shard_tree(2, 3, 4)
    rows = assign_shards(docs, tree, add_shard(tree)).collect()
    assert len(rows) == 6000
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(24))
    assert max(counts.values()) < 1.4 * 6000 / 24
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sharding_odd_rows(odd):
    rows = assign_shards(odd, shard_tree(1, 1, 3)).collect()
    assert len(rows) == 11
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].size == by_id[2].size == 8
    assert by_id[6].text_crc32 == zlib.crc32("é È 漢字 \U0001f600 á".encode())
    assert all(r.grown_shard is None for r in rows)


def test_largest_id_of_equal_texts_stays(frame):
    docs = frame([(i, f"Text {i % 7}É") for i in range(300)] + [(500, "text 3É"), (501, "text 3é")])
    rows = {r.doc_id: r for r in exact_duplicates(docs.repartition(9)).collect()}
    assert rows[3].keep_id == 500 and rows[3].group_size == 44 and not rows[3].kept
    assert rows[500].kept and rows[501].kept and rows[501].group_size == 1
    assert sum(r.kept for r in rows.values()) == 8
    smallest = {r.doc_id: r.keep_id for r in exact_duplicates(docs, keep="smallest").collect()}
    assert smallest[500] == 3


def test_exact_duplicates_of_odd_rows(odd, frame):
    rows = {r.doc_id: r for r in exact_duplicates(odd).collect()}
    assert len(rows) == 11
    assert rows[1].keep_id == 2 and rows[1].group_size == 2
    assert rows[3].keep_id == 5 and rows[4].keep_id == 4
    repeated = exact_duplicates(frame([(1, "a"), (1, "a"), (None, "a")])).collect()
    assert [r.keep_id for r in repeated] == [1, 1, 1] and sum(r.kept for r in repeated) == 1
    assert exact_duplicates(frame([])).count() == 0
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 9


def test_one_row_of_every_text_stays_whatever_its_id(frame):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "d"), (3, "D"), (None, "e"), (None, "e")]
    kept = drop_exact_duplicates(frame(rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1].lower()) == [(1, "a"), (None, "b"), (2, "c"), (3, "D"), (None, "e")]


def test_pieces_fit_and_fill_sequences():
    lengths = np.random.default_rng(1).integers(1, 2048, 3000)
    sequences, offsets = place_pieces(lengths, 2048)
    used = defaultdict(list)
    for s, o, n in zip(sequences, offsets, lengths):
        used[s].append((o, n))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(used) <= np.ceil(lengths.sum() / 2048) * 1.01


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_ids_are_the_documents_ids(odd, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(odd, vocabulary_path("byte_bpe_50k.json"), capacity).collect()
    for row in odd.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == row.doc_id), key=lambda r: r.piece)
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.length == capacity for p in pieces[1:])
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= capacity


def test_a_million_blanks_are_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        content = f.read()
    plain = encode("two  words", content)
    ids = encode("two" + " " * 1_100_000 + "words", content)
    assert len(ids) == 1_100_001 and (ids[0], ids[-1]) == (plain[0], plain[-1]) and set(ids[1:-1]) == {plain[1]}
