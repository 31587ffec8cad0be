"""I-Match fingerprints: digests of a document's telling terms.

Terms that very many documents share say nothing about a document, and terms
that hardly any other document has are often noise, so only terms inside a band
of inverse document frequency count.  Hashing all of them at once would change
the fingerprint with every edit.  Instead the lexicon is cut into random
subsets, the document's terms of each subset are sorted and hashed, and two
texts are as alike as the share of subset hashes they have in common.

A subset is useful when it meets one or two terms of the document, so the
lexicon is cut into more subsets for long documents than for short ones: into
the largest power of two that is at most the document's number of terms.  A
fingerprint also holds the hashes for half as many subsets, so texts of similar
length always have one division in common.  Every term in the band takes part,
however long the text is.

The band is given as shares of all documents.  A corpus whose documents have
``t`` distinct terms on average can have at most ``t / min_share`` terms in at
least ``min_share`` of its documents, whatever its size.  The lexicon is thus
small enough to be sent to every task, and no term has to be shuffled to be
looked up.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxylog.sources.storage import stage

#: Parts of the lexicon, so that looking up a term reads only a few others.
LEXICON_PARTS = 8192
NOT_A_WORD = r"[^\p{L}\p{N}]+"
#: Stands for a missing doc_id, below all others.
NO_ID = -(2**63)


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-case words in ``text``."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def telling_terms(texts: DataFrame, min_docs: int, min_share: float, max_share: float) -> list[int]:
    """Hashes of the terms of ``text`` whose document frequency lies within the band.

    At least ``min_docs`` documents and ``min_share`` of all have such a term, and
    at most ``max_share`` of all (or ``min_docs``).
    """
    n_docs = texts.count()
    least = max(min_docs, min_share * n_docs)
    counts = texts.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("_docs"))
    return [r.term for r in counts.filter(F.col("_docs").between(least, max(least, max_share * n_docs))).select("term").collect()]


def in_lexicon(lexicon: list[int]) -> Callable[[Column], Column]:
    """A function telling whether a term's hash is in ``lexicon``, within an expression."""
    parts = [[] for _ in range(LEXICON_PARTS)]
    for term in lexicon:
        parts[term % LEXICON_PARTS].append(term)
    table = F.from_json(F.lit(json.dumps(parts)), "array<array<bigint>>")
    return lambda term: F.array_contains(F.get(table, F.pmod(term, LEXICON_PARTS).cast("int")), term)


def _subset_hashes(terms: Column, bits: Column) -> Column:
    """For each of ``2 ** bits`` subsets of the lexicon that has any of ``terms`` their hash.

    The highest bits of a term name its subset, so each subset is a run of the sorted ``terms``.
    """
    size = F.size(terms)
    subset = lambda i: F.call_function("shiftrightunsigned", F.get(terms, i), 64 - bits)
    starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | ((bits > 0) & (subset(i) != subset(i - 1))))
    ends = F.concat(F.slice(starts, 2, size), F.array(size))
    run_hash = lambda start, end: F.right(F.hex(F.xxhash64(F.slice(terms, start + 1, end - start))), F.lit(5))
    return F.array_join(F.zip_with(starts, ends, run_hash), ",")


def fingerprint(terms: Column) -> Column:
    """``bits:hashes:hashes`` of the sorted ``terms``, for ``2 ** bits`` subsets and for half as many."""
    bits = F.floor(F.log2(F.size(terms))).cast("int")
    coarser = F.greatest(bits - 1, F.lit(0))
    joined = F.concat_ws(":", bits.cast("string"), _subset_hashes(terms, bits), _subset_hashes(terms, coarser))
    return F.when(F.size(terms) > 0, joined).otherwise("none")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    The share of subset hashes that agree, in the finest division that both
    hold.  Without such a division the texts differ much in length: 0.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    step = F.get(y, F.lit(0)).try_cast("int") - F.get(x, F.lit(0)).try_cast("int")
    mine = F.split(F.get(x, F.when(step == -1, 2).otherwise(1)), ",")
    other = F.split(F.get(y, F.when(step == 1, 2).otherwise(1)), ",")
    shared = F.size(F.array_intersect(mine, other)) / F.greatest(F.size(mine), F.size(other))
    return F.when(a == b, F.lit(1.0)).when(F.abs(step) <= 1, shared).otherwise(F.lit(0.0))


def next_ids(ids: DataFrame) -> DataFrame:
    """For each distinct ``id`` the next larger one as ``next_id``; the first follows the last.

    Ids are sorted in ranges.  Only the smallest id of each range is looked at
    together, which is one row per partition.
    """
    ranged = stage(
        ids.select("id").distinct().repartitionByRange("id").withColumn("_range", F.spark_partition_id()), "id-ranges"
    )
    starts = ranged.groupBy("_range").agg(F.min("id").alias("_start"))
    all_ranges = Window.orderBy("_range")
    after = starts.select(
        "_range",
        F.coalesce(F.lead("_start").over(all_ranges), F.first("_start").over(all_ranges)).alias("_after"),
    )
    in_range = Window.partitionBy("_range").orderBy("id")
    return ranged.withColumn("_next", F.lead("id").over(in_range)).join(after, "_range").select(
        "id", F.coalesce("_next", "_after").alias("next_id")
    )


def with_edited_text(docs: DataFrame, mark: Callable[[Column], Column]) -> DataFrame:
    """``id``, ``text``, ``edited``, the text with its last quarter overwritten, and ``next_mark``.

    The last ``floor(n / 4)`` of its ``n`` characters give way to the first as
    many (or all) of the next document by ``doc_id``; after the last comes the
    first.  ``next_mark`` is what ``mark`` makes of the next document's text, which so
    travels only once.  A null text counts as empty and a null id as the smallest.
    Where rows repeat an id, each is edited, and the text with the smallest
    beginning stands for them as the next document.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    quarter = F.floor(F.length("text") / 4).cast("int")
    wanted = texts.groupBy("id").agg(F.max(quarter).alias("_chars"))
    links = stage(next_ids(wanted).join(wanted, "id"), "next-documents")
    starts = (
        texts.join(links.select(F.col("id").alias("_for"), F.col("next_id").alias("id"), "_chars"), "id")
        .select(F.col("_for").alias("id"), F.struct(F.expr("left(text, _chars)").alias("start"), mark(F.col("text")).alias("mark")).alias("_next"))
        .groupBy("id").agg(F.min("_next").alias("_next"))
    )
    cut = F.length("text") - quarter
    edited = F.concat(F.substring("text", F.lit(1), cut), F.substring("_next.start", F.lit(1), quarter))
    return texts.join(starts, "id").select("id", "text", edited.alias("edited"), F.col("_next.mark").alias("next_mark"))


def compare_with_edits(docs: DataFrame, min_docs: int = 2, min_share: float = 0.002, max_share: float = 0.05) -> DataFrame:
    """Fingerprint every text and its edited form, and compare them.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the
    next document's fingerprint; see :func:`with_edited_text` for the edit and
    for nulls and repeated ids, and :func:`telling_terms` for the band.  A text
    without any term in the band is described by all its terms, and one without
    words by ``none``.  Other columns are ignored.
    """
    known = in_lexicon(telling_terms(docs.select("text"), min_docs, min_share, max_share))

    def telling(terms: Column) -> Column:
        return F.array_sort(F.when(F.exists(terms, known), F.filter(terms, known)).otherwise(terms))

    def mark(text: Column) -> Column:
        return F.transform(F.transform(F.array(term_hashes(text)), telling), fingerprint)[0]

    marked = with_edited_text(docs, mark).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), mark(F.col("text")).alias("fingerprint"),
        mark(F.col("edited")).alias("edited_fingerprint"), "next_mark",
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_mark")).alias("near_next"),
    )
