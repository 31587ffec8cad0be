"""Tokens, fingerprints, licences, urls and near duplicates, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import tiktoken

from proxylog.llm.fingerprints import compare_with_edits, term_hashes
from proxylog.llm.jobs import vocabulary_path
from proxylog.llm.license_texts import FULL_TEXTS
from proxylog.llm.licenses import known_licenses, scan_licenses
from proxylog.llm.near_duplicates import drop_near_duplicates, near_duplicates
from proxylog.llm.tokens import PIECES, PieceCodec, RecentCache, decode_documents, encode_documents, read_ranks, round_trip_digests
from proxylog.llm.url_filter import Rule, host_reputation, judge_urls, read_public_suffixes, with_domains

RANKS = "byte_bpe_multi_50k.tiktoken"


def test_tokens_equal_those_of_the_rank_library(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        library = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    encoded = encode_documents(odd, vocabulary_path(RANKS), offsets=True)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in encoded.collect():
        text = texts[row.doc_id]
        assert row.ids == library.encode_ordinary(text)
        assert all(a < b for a, b in zip(row.starts, row.ends)) and (not text or row.ends[-1] == len(text))
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary_path(RANKS)).collect()} == texts
    for row in round_trip_digests(odd, vocabulary_path(RANKS)).collect():
        text = texts[row.doc_id]
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_pieces_are_not_kept():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        codec = PieceCodec(read_ranks(f.read()))
    long = "ab" * 5_000
    first, second = codec.encode_batch([f"{long} and {long}", f"{long} and {long}"])
    assert (first == second).all() and codec.decode(first).decode() == f"{long} and {long}"
    assert set(codec.known.holding(set())) == {" and"}


def test_frequent_pieces_survive_a_full_cache():
    asked = []

    def compute(keys):
        asked.extend(keys)
        return (k.upper().encode() for k in keys)

    cache = RecentCache(compute, size=10)
    for i in range(50):
        assert cache.holding({"the", f"word{i}"})["the"] == b"THE"
    assert asked.count("the") == 1 and len(asked) == 51 and len(cache.recent) + len(cache.older) <= 24


def _prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 5))) for _ in range(words)]


def test_edits_overwrite_the_last_quarter(frame, odd):
    rows = [(i, " ".join(_prose(i % 90, 200 + i))) for i in range(0, 360, 3)]
    found = {r.doc_id: r for r in compare_with_edits(frame(rows)).collect()}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(r.near_edited for r in found.values()) > 5 * sum(r.near_next for r in found.values())
    odd_rows = {r.doc_id: r for r in compare_with_edits(odd).collect()}
    assert len(odd_rows) == 11 and odd_rows[1].fingerprint == odd_rows[2].fingerprint
    assert odd_rows[3].fingerprint == odd_rows[5].fingerprint
    assert compare_with_edits(frame([])).count() == 0


def test_every_term_in_the_band_takes_part(spark, frame):
    """Against a plain version: which texts share each division's groups of terms."""
    texts = [_prose(i // 2, 4000 if i < 4 else 60 + i) for i in range(60)]
    docs = frame([(i, " ".join(["common", *words, f"only{i}"])) for i, words in enumerate(texts)])
    found = {r.doc_id: r for r in compare_with_edits(docs, min_share=0.0, max_share=0.5).collect()}
    terms = {r.doc_id: set(r.t) for r in docs.select("doc_id", term_hashes(docs.text).alias("t")).collect()}
    counts = Counter(t for own in terms.values() for t in own)
    band = {i: {t for t in own if 2 <= counts[t] <= 30} for i, own in terms.items()}

    def groups(own, bits):
        cut = defaultdict(set)
        for t in own:
            cut[(t % 2**64) >> (64 - bits)].add(t)
        return {frozenset(g) for g in cut.values()}

    for i in range(60):
        a, b = band[i], band[(i + 1) % 60]
        sizes = [len(x).bit_length() - 1 for x in (a, b)]
        assert found[i].fingerprint.startswith(f"{sizes[0]}:")
        alike = 0.0
        if abs(sizes[0] - sizes[1]) <= 1:
            x, y = groups(a, min(sizes)), groups(b, min(sizes))
            alike = len(x & y) / max(len(x), len(y))
        # Hashes are shortened to 20 bits, so a few groups agree by chance.
        assert abs(found[i].near_next - alike) < 0.01
    assert len(found[0].fingerprint.split(":")[1].split(",")) > 1000


def test_licences_are_found_despite_their_variants(spark, frame, odd):
    mit = FULL_TEXTS["MIT"].replace("<year> <copyright holders>", "2020 Someone").upper().replace(",", " ,").replace("\n", "\r\n")
    docs = frame([(1, mit), (2, "Some text.\nReleased under the MIT Licence!"), (3, "Licensed under CC BY-NC 4.0."), (4, mit + " more")])
    found = {tuple(r) for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert found == {(1, "MIT", "text", None), (2, "MIT", "line", 2), (3, "CC-BY-NC-4.0", "text", None)}
    assert scan_licenses(odd, known_licenses(spark)).count() == 0


def test_whole_licences_are_found(spark, frame):
    names = [
        "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "ISC",
        "LGPL-3.0-only", "MIT", "MPL-2.0", "Unlicense",
    ]
    whole = [FULL_TEXTS[name].replace("https:", "http:").replace("\n", "\r\n") for name in names]
    terms = FULL_TEXTS["GPL-3.0-only"].split("How to Apply These Terms")[0]
    found = scan_licenses(frame([*enumerate(whole), (99, terms)]), known_licenses(spark)).filter("scope = 'text'").collect()
    assert {r.doc_id: r.license_id for r in found} == {**dict(enumerate(names)), 99: "GPL-3.0-only"}


def test_urls_follow_the_longest_rule_then_the_host(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/1?x"), (2, "http://a.example.org/en"), (3, "http://bad.net/x#y"), (4, "http://new.net"),
        (5, None), (6, "no scheme"), (7, "http://rare.net/"), (8, "http://notexample.org/es/"),
    ], "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("bad.net", 0)] * 40 + [("good.net", 1)] * 200 + [("rare.net", 0)] + [("x.com", 1)] * 50 + [(None, 1), ("x.com", None)],
        "host string, good int",
    )
    rules = [Rule("allow", "org/"), Rule("block", "example.org/es/")]
    rows = {r.page_id: r for r in judge_urls(pages, outcomes, rules).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [rows[i].verdict for i in range(2, 9)] == ["allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert rows[5].host == rows[5].path == rows[6].host == "" and rows[8].rule == "org/"
    shares = {r.host: r.alpha / (r.alpha + r.beta) for r in host_reputation(outcomes).collect()}
    assert shares["bad.net"] < shares["rare.net"] < shares["good.net"]
    assert judge_urls(pages, outcomes.limit(0), rules).filter("verdict = 'block'").count() == 1


def test_domains_follow_the_public_suffixes(spark, tmp_path):
    hosts = spark.createDataFrame(
        [(h,) for h in ["x.a.gov.uk:8080", "me@b.gov.uk", "gov.uk", "deep.blog.example.net", "a.b.shop.ck", "x.www.ck", "10.0.0.1:80", "local", ""]],
        "host string",
    )
    usual = {r.host: (r.domain, r.suffix) for r in with_domains(hosts).collect()}
    assert usual["x.a.gov.uk:8080"] == ("a.gov.uk", "gov.uk") and usual["me@b.gov.uk"] == ("b.gov.uk", "gov.uk")
    assert usual["deep.blog.example.net"] == ("example.net", "net") and usual["10.0.0.1:80"] == ("10.0.0.1", "10.0.0.1")
    # A made-up list of suffixes.
    rules = tmp_path / "suffixes.dat"
    rules.write_text("// comment\n\nuk\ngov.uk\nnet\nblog.example.net\n*.ck  // all\n!www.ck\n")
    listed = {r.host: (r.domain, r.suffix) for r in with_domains(hosts, read_public_suffixes(spark, str(rules))).collect()}
    assert listed == usual | {
        "deep.blog.example.net": ("deep.blog.example.net", "blog.example.net"), "a.b.shop.ck": ("b.shop.ck", "shop.ck"),
        "x.www.ck": ("www.ck", "ck"),
    }


def _shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_those_of_all_pairs(frame, monkeypatch):
    monkeypatch.setattr("proxylog.llm.near_duplicates.BLOCK_TEXTS", 40)
    draw, rows = random.Random(5), []
    for i in range(420):
        # One large group of near copies, several small ones, and loners.
        words = _prose(0 if i < 150 else i // 3 if i < 300 else i, 120)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(120)] = "changed" + str(draw.randrange(9))
        rows.append((i, " ".join(words)))
    sets = {i: _shingles(t) for i, t in rows}
    near = {
        i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets
    }
    found = {r.doc_id: r for r in near_duplicates(frame(rows)).collect()}
    assert {i: r.links for i, r in found.items()} == {i: len(n) for i, n in near.items()}
    assert all(found[i].class_id == found[j].class_id for i in near for j in near[i])


def test_links_of_very_long_texts_are_counted_once(frame, monkeypatch):
    monkeypatch.setattr("proxylog.llm.near_duplicates.BLOCK_SHINGLES", 100)
    texts = [_prose(i, 80) for i in range(12)]
    docs = frame([(2 * i + k, " ".join([*t[:-1], f"end{k}"])) for i, t in enumerate(texts) for k in range(2)])
    assert {r.links for r in near_duplicates(docs).collect()} == {1}


def test_near_duplicates_of_odd_rows(odd, frame):
    rows = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert None not in rows and len(rows) == 10
    assert {i for i, r in rows.items() if r.links} == {3, 4, 5} and rows[5].class_id == 3
    assert near_duplicates(frame([])).count() == 0
    assert drop_near_duplicates(odd).columns == odd.columns


def test_near_copies_are_told_by_text_not_by_id(frame):
    near, other = _prose(1, 80), " ".join(_prose(2, 80))
    text, copy = " ".join(near), " ".join([*near[:-1], "changed"])
    docs = frame([(3, copy), (5, text), (5, other), (6, other + " more"), (None, text + " more"), (None, "alone"), (7, "twice"), (7, "Twice!")])
    kept = {(r.doc_id, r.text.lower().strip("!")) for r in drop_near_duplicates(docs).collect()}
    assert kept == {(3, copy.lower()), (5, other.lower()), (None, "alone"), (7, "twice")}
    assert drop_near_duplicates(docs).count() == 4
    links = sorted((r.doc_id, r.class_id, r.links) for r in near_duplicates(docs).collect())
    assert links == [(3, 3, 1), (5, 3, 1), (5, 5, 1), (6, 5, 1), (7, 7, 1), (7, 7, 1)]


def test_near_copies_in_scripts_without_blanks_are_linked(frame):
    # Invented strings of characters, without a meaning.
    signs = "".join(chr(0x4E00 + 37 * i) for i in range(90))
    docs = frame([(1, signs[:40] + "、" + signs[40:]), (2, signs[:-1] + "。"), (3, signs[::-1]), (4, "one—two “three” four"), (5, "one two three four")])
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}
