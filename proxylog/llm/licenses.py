"""Finding known licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling
variants and the names in their copyright lines.  :func:`canonical_lines`
removes those differences, after which equal licences have equal digests, and
finding one is a hash join.  A document is looked up as a whole and line by
line, so that a one-line notice inside other text is found too.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.llm.license_texts import FULL_TEXTS, NAMES, OPENINGS

#: Spellings that mean the same in a licence: the left one becomes the right one.
SAME_SPELLINGS = (
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("https://", "http://"),
)
#: Some licences go on with advice on how to apply them, which copies may leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: A line that only names who holds the copyright.
COPYRIGHT_LINE = r"(?m)^[\s#*/;-]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|<year>|\[year\]|\(c\)|©)[^\n]*$"
NOT_A_WORD = r"[^\p{L}\p{N}\n]+"
PADDING = r"(?m)^ +| +$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form: lower case, words parted by one blank.

    Copyright lines, punctuation and empty lines are gone.  A null text has none.
    """
    lower = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    same = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SAME_SPELLINGS, lower)
    words = F.regexp_replace(F.regexp_replace(same, NOT_A_WORD, " "), PADDING, "")
    return F.filter(F.split(words, "\n"), lambda line: line != "")


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text, whatever the line breaks were."""
    return F.array_join(lines, " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``digest`` of every known licence text and notice."""
    texts = {name: [] for name in NAMES}
    for name, text in FULL_TEXTS.items():
        terms, end, _ = text.partition(END_OF_TERMS)
        texts[name] += [text, terms, terms + end] if end else [text]
    for name, calls in NAMES.items():
        texts[name] += [f"{opening} {called}" for called in calls for opening in OPENINGS]
    listed = F.from_json(F.lit(json.dumps(texts)), "map<string, array<string>>")
    one_each = (
        spark.range(1).select(F.explode(listed).alias("license_id", "texts"))
        .select("license_id", F.explode("texts").alias("text"))
    )
    digest = F.sha2(whole_text(canonical_lines(F.col("text"))), 256)
    return one_each.select("license_id", digest.alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every licence text and notice found in ``docs``.

    ``known`` has ``license_id`` and ``digest``; it is broadcast, being a list of
    licences and not data that grows.  Returns one row per find: ``doc_id``,
    ``license_id``, ``scope`` (``text`` when the whole document is the licence,
    else ``line``) and ``line_no``, counted from 1 over canonical lines (null for
    whole texts).  A one-line document that is a notice counts as a whole text.
    Null and empty texts, and texts without a licence, have no row; repeated
    rows are found each.  Other columns of ``docs`` are ignored.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("_lines"))
    whole = F.struct(F.lit(None).cast("int").alias("line_no"), whole_text(F.col("_lines")).alias("words"))
    single = F.when(
        F.size("_lines") > 1,
        F.transform("_lines", lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("words"))),
    ).otherwise(F.array())
    units = lines.select("doc_id", F.explode(F.concat(F.array(whole), single)).alias("_unit"))
    return (
        units.select("doc_id", "_unit.line_no", F.sha2("_unit.words", 256).alias("digest"))
        .join(F.broadcast(known), "digest")
        .select("doc_id", "license_id", F.when(F.col("line_no").isNull(), "text").otherwise("line").alias("scope"), "line_no")
    )
