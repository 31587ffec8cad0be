"""Ranked search against a version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from proxylog.llm import lexical_search
from proxylog.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def _plain(rows, items, k):
    bags = [(i, _terms(t)) for i, t in rows]
    n = sum(bool(b) for _, b in bags)
    length = sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in _terms(text) if bag[t]
            )
            if score > 0:
                scored.append((-score, -math.inf if i is None else i))
        out += [(item, r + 1, None if i == -math.inf else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return out


def _key(row):
    return tuple((v is not None, v or 0) for v in row)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_results_equal_those_of_scoring_everything(spark, frame, odd, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 50)
    draw = random.Random(2)
    words = ["the", "The", "of", "Été", "été", "漢字", "x1", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(draw.choice(words[: draw.randint(3, 67)]) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    rows = [(i, text(draw.randint(0, 40))) for i in range(300)]
    # Large groups of copies, some with the words in another order.
    rows += [(1000 - i, rows[5][1] if i % 2 else " ".join(reversed(TERM.findall(rows[5][1])))) for i in range(120)]
    docs = frame(rows).repartition(7).unionByName(odd)
    items = [(i, text(12)) for i in range(9)] + [(9, None), (10, "nowhere"), (3, "word w1 two"), (None, "x id"), (11, rows[5][1])]
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=20)
    want = _plain([(r.doc_id, r.text) for r in docs.collect()], items, 20)
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(want, key=_key)


def test_empty_tables(spark, frame):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(frame([]), items).count() == 0
    assert rank_documents(frame([(1, "a")]), items.limit(0)).count() == 0
    assert rank_documents(frame([(1, None)]), items).columns == ["item_id", "rank", "doc_id", "score"]
