"""Phrases whose words come together more often than chance, by set-oriented mining.

Frequent phrases are found level by level (SETM; Houtsma and Swami, 1995).  The
occurrences of all phrases of one length form a relation, sorted by position and
persisted.  Merge-joining it with itself, at adjacent positions of the same piece
of text, gives the occurrences one word longer.

Most of these are of rare phrases, so phrases are counted twice (PCY; Park, Chen
and Yu, 1995): first by numbered places that several phrases may share, which
takes two or three bytes a phrase to shuffle, then exactly where a place has enough.

A row of the relation holds the occurrences in a stretch of one language's texts: the
places where phrases start, each as its distance from the one before, and the phrases
there.  A place is left free between two pieces, so only words of one piece are
ever at adjacent places.  Phrases are 64-bit hashes, and a frequent one is known by
its two parts, until the strongest are found.  Only their words are looked up in the texts.

Sets of phrases are bit tables of bounded size (:class:`Sieve`).  They may let a
rare phrase pass, which the exact count takes out, so results don't depend on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.llm.lexical_search import LOWER
from proxylog.llm.text_blocks import Block, Words, byte_table, find_words, mixed, run_hashes, text_blocks
from proxylog.sources.storage import discard, session_setting, stage

#: Where a text is split into pieces, and pieces into words.
PIECE_ENDS = byte_table(".,;:!?\n\v\f\r")
WORD = ~(PIECE_ENDS | byte_table(" \t"))
#: Bits of the largest table that stands for frequent phrases.
MOST_BITS = 1 << 28
#: Places of a bit table that one row of counts is about.
RANGE = 1 << 16
#: Occurrences that one task counts at a time.
COUNTED_AT_ONCE = 1 << 20
#: Bytes of text that a row of the relation covers, unless a text is longer.  Parquet writes and
#: reads a hundred rows or more as one page, which it copies whole to memory outside the heap.
STRETCH_BYTES = 1 << 16
#: Bytes that a task hands to Python at a time.
BATCH_BYTES = 1 << 22
NO_LANGUAGE = "und"


@dataclass(frozen=True)
class Sieve:
    """A set of phrases as a table of bits; it has them all and few others."""

    table: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> Sieve:
        """From a column ``phrase``.  Tasks set the bits; 64 of them reach the driver as one row."""
        bits = min(MOST_BITS, max(1 << 16, 1 << (64 * phrases.count()).bit_length()))
        place = f"(phrase & {bits - 1}L)"
        words = phrases.select(
            F.expr(f"shiftright({place}, 6)").alias("word"), F.expr(f"shiftleft(1L, cast({place} & 63 AS int))").alias("bit")
        ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(bits // 64, np.int64)
        table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        return cls(table.view(np.uint64))

    @classmethod
    def of_full_places(cls, rows: DataFrame, places: int) -> Sieve:
        """From the bits of ranges of places: ``range`` and ``bits``."""
        table = np.zeros((places // RANGE, RANGE // 64), np.uint64)
        for row in rows.toLocalIterator():
            table[row.range] = np.frombuffer(row.bits, "<u8")
        return cls(table.reshape(-1))

    def has(self, phrases: np.ndarray) -> np.ndarray:
        """For each of ``phrases`` whether it passes."""
        place = phrases & np.uint64(len(self.table) * 64 - 1)
        return (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _phrase_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of the phrase that two overlapping parts make up."""
    return mixed(left * np.uint64(3) + right)


@dataclass(frozen=True)
class Occurrences:
    """Where phrases start, in order, and which ones; joined ones also have their parts."""

    at: np.ndarray
    phrases: np.ndarray
    left: np.ndarray | None = None
    right: np.ndarray | None = None

    def of(self, frequent: Sieve) -> Occurrences:
        kept = frequent.has(self.phrases)
        return Occurrences(*(c if c is None else c[kept] for c in (self.at, self.phrases, self.left, self.right)))

    def longer(self) -> Occurrences:
        """Each phrase joined with the one at the next place: phrases one word longer."""
        adjacent = np.flatnonzero(np.diff(self.at) == 1)
        left, right = self.phrases[adjacent], self.phrases[adjacent + 1]
        return Occurrences(self.at[adjacent], _phrase_of(left, right), left, right)

    def batch(self, language: str) -> pa.RecordBatch:
        gaps = np.diff(self.at, prepend=0).astype("<u4")
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([language]), "gaps": pa.array([gaps.tobytes()], pa.binary()), "phrases": pa.array([self.phrases.tobytes()], pa.binary())
        })

    @classmethod
    def stored(cls, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """The occurrences in each row; phrases are numbered where ``gaps`` isn't read."""
        for i, phrases in enumerate(batch.column("phrases")):
            found = np.frombuffer(phrases.as_buffer(), np.uint64)
            if "gaps" in batch.schema.names:
                yield cls(np.cumsum(np.frombuffer(batch.column("gaps")[i].as_buffer(), "<u4"), dtype=np.int64), found)
            else:
                yield cls(np.arange(len(found)), found)


RELATION = "lang string, gaps binary, phrases binary"


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, pa.Array]]:
    """Each language of the batch, a number that tells it, and its texts."""
    languages = pc.fill_null(batch.column("lang"), NO_LANGUAGE)
    for name in pc.unique(languages).to_pylist():
        seed = np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()))
        yield name, seed, batch.column("text").filter(pc.equal(languages, name))


def _words(block: Block, seed: np.uint64) -> tuple[Words, Occurrences]:
    """The block's words and, one for each, their occurrences."""
    words = find_words(block, WORD)
    pieces = np.append(0, np.cumsum(PIECE_ENDS[block.data]))[words.starts]
    new_piece = (np.diff(pieces, prepend=-1) != 0) | (np.diff(words.rows, prepend=-1) != 0)
    hashes = run_hashes(LOWER[block.data], words.starts, words.ends)
    return words, Occurrences(np.arange(len(pieces)) + np.cumsum(new_piece), mixed(hashes ^ seed))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The relation of single words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, seed, texts in _by_language(batch):
                for block in text_blocks(texts, block_bytes=STRETCH_BYTES):
                    yield _words(block, seed)[1].batch(language)

    return docs.select("lang", "text").mapInArrow(run, RELATION)


def longer_occurrences(relation: DataFrame, frequent: Sieve, longer: Sieve) -> DataFrame:
    """The relation of the phrases in ``longer``, each joined from two ``frequent`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, occurrences in zip(batch.column("lang").to_pylist(), Occurrences.stored(batch)):
                joined = occurrences.of(frequent).longer().of(longer)
                if len(joined.at):
                    yield joined.batch(language)

    return relation.mapInArrow(run, RELATION)


def _counted(batches: Iterator[pa.RecordBatch], parts: Sieve | None, likely: Sieve | None) -> Iterator[tuple[str | None, Occurrences]]:
    """The occurrences to count, many at a time, by language where ``lang`` is read."""
    waiting: dict[str | None, list[Occurrences]] = {}
    size = 0

    def taken() -> Iterator[tuple[str | None, Occurrences]]:
        for language, all_of in waiting.items():
            columns = zip(*((o.at, o.phrases, o.left, o.right) for o in all_of))
            yield language, Occurrences(*(None if c[0] is None else np.concatenate(c) for c in columns))

    for batch in batches:
        languages = batch.column("lang").to_pylist() if "lang" in batch.schema.names else [None] * len(batch)
        for language, found in zip(languages, Occurrences.stored(batch)):
            found = found.of(parts).longer() if parts else found
            found = found.of(likely) if likely else found
            waiting.setdefault(language, []).append(found)
            size += len(found.phrases)
            if size >= COUNTED_AT_ONCE:
                yield from taken()
                waiting, size = {}, 0
    yield from taken()


def _dealt(ranges: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row for each run of equal ``ranges``, with its part of every column as bytes."""
    starts = np.flatnonzero(np.diff(ranges.astype(np.int64), prepend=-1))
    edges = np.append(starts, len(ranges))
    rows = {"range": pa.array(ranges[starts].astype(np.int32))}
    for name, values in columns.items():
        offsets = (edges * values.itemsize).astype(np.int32)
        rows[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return rows


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def likely_phrases(relation: DataFrame, min_count: int, places: int, parts: Sieve | None = None) -> Sieve:
    """All phrases with at least ``min_count`` occurrences, and few others.

    Counts phrases by ``places``, a power of two.  A task's count of a place ends at
    255, which is enough for the place to pass.  ``parts`` as in :func:`frequent_groups`.
    """
    enough = min(min_count, 255)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _counted(batches, parts, None):
            at, counts = np.unique(found.phrases & np.uint64(places - 1), return_counts=True)
            rows = _dealt(at // np.uint64(RANGE), places=at.astype("<u2"), counts=np.minimum(counts, 255).astype("u1"))
            yield pa.RecordBatch.from_pydict(rows)

    def full(rows: pa.Table) -> pa.Table:
        sums = np.bincount(_joined(rows["places"], "<u2"), _joined(rows["counts"], "u1"), RANGE)
        bits = np.packbits(sums >= enough, bitorder="little").tobytes()
        return pa.table({"range": rows["range"][:1], "bits": pa.array([bits], pa.binary())})

    read = relation.select("gaps", "phrases") if parts else relation.select("phrases")
    counts = read.mapInArrow(run, "range int, places binary, counts binary")
    return Sieve.of_full_places(counts.groupBy("range").applyInArrow(full, "range int, bits binary"), places)


def frequent_groups(
    relation: DataFrame, min_count: int, places: int = RANGE, parts: Sieve | None = None, likely: Sieve | None = None
) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase with at least ``min_count`` occurrences.

    With ``parts``, phrases are one word longer than those of the relation, joined from
    two that pass, and have them as ``left`` and ``right``.  Only those in ``likely``
    are counted, in as many groups as there are ranges of ``places``.
    """
    shift = np.uint64(64 - (places // RANGE).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, found in _counted(batches, parts, likely):
            phrases, first, counts = np.unique(found.phrases, return_index=True, return_counts=True)
            sides = {"left": found.left[first], "right": found.right[first]} if parts else {"phrases": phrases}
            rows = _dealt(phrases >> shift, counts=counts.astype("<u4"), **sides)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(rows["range"]), pa.string()), **rows})

    def frequent(rows: pa.Table) -> pa.Table:
        sides = [_joined(rows[side], "<u8") for side in ("left", "right")] if parts else [_joined(rows["phrases"], "<u8")] * 2
        all_of = _phrase_of(*sides) if parts else sides[0]
        phrases, first, group = np.unique(all_of, return_index=True, return_inverse=True)
        n = np.bincount(group, _joined(rows["counts"], "<u4")).astype(np.int64)
        kept = n >= min_count
        phrase, left, right = (c.view(np.int64) for c in (phrases[kept], *(side[first][kept] for side in sides)))
        language = pa.array([rows["lang"][0].as_py()] * len(phrase), pa.string())
        return pa.table({"lang": language, "phrase": phrase, "n": n[kept], "left": left, "right": right})

    read = relation.select(*(c for c in relation.columns if parts or c != "gaps"))
    sides = "left binary, right binary" if parts else "phrases binary"
    counts = read.mapInArrow(run, f"lang string, range int, counts binary, {sides}")
    return counts.groupBy("lang", "range").applyInArrow(frequent, "lang string, phrase long, n long, left long, right long")


def with_words(groups: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """Add ``words`` to frequent phrases: the hashes of their words, joined by blanks.

    ``shorter`` has the phrases one word shorter with theirs, or is None for single words.
    """
    if shorter is None:
        return groups.select("lang", "phrase", "n", F.col("phrase").cast("string").alias("words"))
    part = lambda side: shorter.select(F.col("phrase").alias(side), F.col("words").alias(f"_{side}"))
    last = F.substring_index("_right", " ", -1)
    return groups.join(part("left"), "left").join(part("right"), "right").select("lang", "phrase", "n", F.concat_ws(" ", "_left", last).alias("words"))


def word_texts(docs: DataFrame, wanted: Sieve) -> DataFrame:
    """``word`` (its hash) and ``text`` of each word that passes ``wanted``; every task tells a word once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for batch in batches:
            for _, seed, texts in _by_language(batch):
                for block in text_blocks(texts):
                    words, single = _words(block, seed)
                    passing = np.flatnonzero(wanted.has(single.phrases))
                    hashes, first = np.unique(single.phrases[passing].view(np.int64), return_index=True)
                    new = [(h, i) for h, i in zip(hashes.tolist(), passing[first].tolist()) if h not in told]
                    told.update(h for h, _ in new)
                    lower = LOWER[block.data]
                    said = [lower[words.starts[i] : words.ends[i]].tobytes().decode() for _, i in new]
                    yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in new], pa.int64()), pa.array(said, pa.string())], ["word", "text"])

    return docs.select("lang", "text").mapInArrow(run, "word long, text string").groupBy("word").agg(F.min("text").alias("text"))


def in_words(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Turn the hashes in ``phrase`` into the words that ``docs`` have there."""
    words = phrases.select("lang", "phrase", F.posexplode(F.split("phrase", " ")).alias("_at", "_word")).withColumn("word", F.col("_word").cast("long"))
    texts = word_texts(docs, Sieve.of(words.select(F.col("word").alias("phrase")).distinct()))
    in_order = F.array_sort(F.collect_list(F.struct("_at", "text")))
    said = words.join(texts, "word").groupBy("lang", "phrase").agg(F.array_join(in_order["text"], " ").alias("_said"))
    return phrases.join(said, ["lang", "phrase"]).withColumn("phrase", F.col("_said")).drop("_said")


def _part(words: F.Column, start: F.Column | int, size: F.Column | int) -> F.Column:
    """``size`` of the words from ``start`` (1 for the first), joined by blanks."""
    return F.array_join(F.slice(words, start, size), " ")


def score_phrases(counts: DataFrame, min_count: int) -> DataFrame:
    """Every phrase of two or more words with its weakest cut: ``lang, phrase, a, l, r, n, score``.

    ``counts`` has ``lang``, ``words`` (how many), ``phrase`` and ``f`` of every frequent
    phrase, and each language's number of words as the ``f`` of 0 ``words``.  Phrases
    that only ever occur inside a longer one are left out.
    """
    exact = lambda c: F.col(c).cast("decimal(18, 0)")
    frequent = counts.filter((F.col("words") > 0) & (F.col("f") >= min_count))
    phrases = frequent.filter("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("_words"))
    parts = frequent.select("lang", F.col("phrase").alias("_part"), F.col("f").alias("_f"))
    cuts = phrases.select(
        "lang", "phrase", "a", "words", "_words", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", _part(F.col("_words"), 1, F.col("k")).alias("_left"),
        _part(F.col("_words"), F.col("k") + 1, F.size("_words") - F.col("k")).alias("_right"),
    )
    of_part = lambda side, name: parts.select("lang", F.col("_part").alias(side), F.col("_f").alias(name))
    # A language's number of words is one row per language.
    totals = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    scored = (
        cuts.join(of_part("_left", "l"), ["lang", "_left"]).join(of_part("_right", "r"), ["lang", "_right"]).join(totals, "lang")
        .withColumn("l_r", exact("l") * exact("r"))
        .withColumn("a_n", exact("a") * exact("n"))
        # 1000 * a * n may pass 38 digits only for corpora of more than 10**17 words.
        .withColumn("score", F.expr("cast(a_n * 1000 AS decimal(38, 0)) div l_r"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    )
    first = F.explode(F.sequence(F.lit(1), F.size("_words") - F.col("_size") + 1))
    inside = (
        phrases.filter("words > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)))
        .withColumn("_first", first)
        .groupBy("lang", _part(F.col("_words"), F.col("_first"), F.col("_size")).alias("phrase")).agg(F.max("a").alias("_longer"))
    )
    return scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (F.col("_longer") < F.col("a"))
    ).select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def find_collocations(docs: DataFrame, min_count: int = 100, most_words: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``most_words`` words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times (at least ``min_count``), within one piece of text
    between punctuation marks or line ends.  It is cut where its parts, which
    occur ``l`` and ``r`` times, go together least: ``score`` is a thousand times
    the ratio of ``a`` to what independent parts would give among the language's
    ``n`` words, rounded down.  Only A-Z are lower-cased.  Null texts are empty, a
    null language is ``und``, repeated rows count each, other columns are ignored.
    """
    spark = docs.sparkSession
    # Common words' hashes come again and again, which the default codec makes little use of.
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)),
        session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        relation = stage(word_occurrences(docs), "word-occurrences")
        totals = stage(relation.groupBy("lang").agg(F.sum(F.expr("length(phrases) div 8")).alias("f")), "words-by-language")
        all_words = totals.agg(F.sum("f")).first()[0] or 0
        places = min(MOST_BITS, max(RANGE, 1 << (all_words // 8).bit_length()))
        levels, frequent = [], None
        for words in range(1, most_words + 1):
            likely = likely_phrases(relation, min_count, places, frequent)
            groups = frequent_groups(relation, min_count, places, frequent, likely)
            levels.append(stage(with_words(groups, levels[-1] if levels else None), "frequent-phrases"))
            shorter, frequent = frequent, Sieve.of(levels[-1])
            if 1 < words < most_words:
                before, relation = relation, stage(longer_occurrences(relation, shorter, frequent), f"phrases-of-{words}")
                discard(before)
        discard(relation)
        counts = [level.select("lang", F.lit(i).alias("words"), F.col("words").alias("phrase"), F.col("n").alias("f")) for i, level in enumerate(levels, 1)]
        counts.append(totals.select("lang", F.lit(0).alias("words"), F.lit("").alias("phrase"), "f"))
        # Equals at the last rank are told apart by their texts, so all of them stay until then.
        strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
        scored = score_phrases(reduce(DataFrame.unionByName, counts), min_count)
        scored = stage(scored.withColumn("_rank", F.rank().over(strongest)).filter(F.col("_rank") <= top), "strongest-phrases")
        discard(totals, *levels)
        found = stage(in_words(scored, docs), "phrases-in-words")
        discard(scored)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
