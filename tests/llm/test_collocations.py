"""Phrase mining against a version that counts every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from proxylog.llm import collocations
from proxylog.llm.collocations import find_collocations


def _plain(rows, min_count, most, top):
    """Plain Python over all texts, with whole numbers of any size."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, most + 1):
                f.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= min_count}
    inside = Counter()
    for (lang, p), a in candidates.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                inside[lang, p[i : i + size]] = max(inside[lang, p[i : i + size]], a)
    found = {}
    for (lang, p), a in candidates.items():
        if inside[lang, p] >= a:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
        for lang, all_of in found.items() for i, (s, a, p, left, right) in enumerate(sorted(all_of)[:top])
    )


@pytest.mark.parametrize("at_once", [50, 1 << 22])
def test_phrases_equal_those_of_counting_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(collocations, "COUNTED_AT_ONCE", at_once)
    draw = random.Random(7)
    words = ["The", "the", "É", "é", "漢字", "it's", "a", "b", *(f"w{i}" for i in range(12))]
    phrases = ["New york City hall", "x y x y x", "machine  learning", "a\tb c", *words]
    text = lambda: "".join(draw.choice(phrases) + draw.choice([" "] * 12 + [", ", ".\n", "  ", "\t"]) for _ in range(draw.randint(0, 60)))
    rows = [(draw.choice(["en", "en", "fr", None]), text()) for _ in range(400)] + [("en", None), ("en", ""), ("", "w1 w2 " * 40), ("de", "lone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(5)
    for top in (15, 2000):
        got = sorted(map(tuple, find_collocations(docs, min_count=20, top=top).collect()))
        assert got == _plain(rows, 20, 5, top)


def test_counting_reads_phrases_without_their_places(spark):
    relation = collocations.word_occurrences(spark.createDataFrame([("en", "a b a"), ("en", "a")], "lang string, text string"))
    counts = collocations.frequent_groups(relation.select("phrases"), 1).collect()
    assert sorted(row.n for row in counts) == [1, 3]


def test_a_row_of_the_relation_covers_a_short_stretch_of_text(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("'en' AS lang", "repeat('one word ', 50) AS text")
    rows = collocations.word_occurrences(docs).selectExpr("length(phrases) AS size").collect()
    assert sum(row.size for row in rows) == 3000 * 100 * 8
    assert max(row.size for row in rows) <= 8 * collocations.STRETCH_BYTES // 4 < 1 << 18


def test_rare_phrases_are_left_out_before_the_exact_count(spark):
    # Made-up text: one frequent pair among many pairs that occur once.
    rows = [("en", f"new york r{i} s{i}.") for i in range(3000)]
    relation = collocations.word_occurrences(spark.createDataFrame(rows, "lang string, text string"))
    every = collocations.Sieve(np.full(1, np.iinfo(np.uint64).max, np.uint64))
    likely = collocations.likely_phrases(relation, 300, collocations.RANGE, every)
    assert 1 <= sum(int(word).bit_count() for word in likely.table) <= 2
    assert [row.n for row in collocations.frequent_groups(relation, 300, collocations.RANGE, every, likely).collect()] == [3000]


def test_only_words_asked_for_are_looked_up(spark):
    docs = spark.createDataFrame([("en", "New york, new york"), ("fr", "new")], "lang string, text string")
    words = collocations.frequent_groups(collocations.word_occurrences(docs), 2)
    assert {row.text for row in collocations.word_texts(docs, collocations.Sieve.of(words)).collect()} == {"new", "york"}


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert find_collocations(docs).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame(
        [("en", 0, "", 9 * 10**15), ("en", 1, "a", 3 * 10**13), ("en", 1, "b", 7 * 10**12), ("en", 2, "a b", 10**12 + 1)],
        "lang string, words long, phrase string, f long",
    )
    row = collocations.score_phrases(counts, 100).first()
    assert row.score == 1000 * (10**12 + 1) * 9 * 10**15 // (3 * 10**13 * 7 * 10**12)
