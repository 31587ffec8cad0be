"""Ranked lexical search: the best documents for each of a set of items.

A score depends only on how often a document has the items' own terms and on
its length, so documents are first reduced to that: a bag of (term, count)
pairs and a length factor.  Documents with the same bag and factor form a class
and have the same score for every item.  Classes are found by a hash of both
and told apart by their content; each is scored once, and the best ones are
turned back into documents by ascending ``doc_id``.  Copies, however many, thus
cost no more than one text.

Items are searched in blocks, which bounds the vocabulary that goes to the
tasks and the classes that come back.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.llm.text_blocks import WORD_BYTES, Block, find_words, run_hashes, text_blocks
from proxylog.sources.storage import discard, stage

#: Items that are searched together.
ITEMS_AT_ONCE = 1_000
#: Pairs of classes and items that one task scores at a time, about.
SCORES_AT_ONCE = 1 << 21
#: Stands for a missing doc_id, below all others.
NO_ID = -(2**63)
#: A-Z become a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term in the block: runs of ASCII letters, digits and other characters."""
    words = find_words(block, WORD_BYTES)
    return run_hashes(LOWER[block.data], words.starts, words.ends), words.rows


@dataclass(frozen=True)
class Vocabulary:
    """The distinct terms of some items, sorted by hash, and which items have each.

    Term ``t`` is in ``items[starts[t]:starts[t + 1]]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Vocabulary:
        found = [(h, rows + block.first_row) for block in text_blocks(texts) for h, rows in [_terms(block)]]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        rows = np.concatenate([np.zeros(0, np.int64), *(r for _, r in found)])
        pairs = np.unique(np.rec.fromarrays([hashes, rows], names="term,item"))
        terms, starts = np.unique(pairs["term"], return_index=True)
        return cls(terms, np.append(starts, len(pairs)), np.array(pairs["item"]))


def term_bags(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as ``id``, ``n`` (all its terms) and ``bag``: pairs of 32-bit term number and count, by term."""
    known = vocabulary.hashes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, rows = _terms(block)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                pairs, counts = np.unique(rows[hit] * max(len(known), 1) + place[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(len(known), 1))
                ends = np.searchsorted(owner, np.arange(len(block) + 1))
                bags = np.column_stack([term, counts]).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first_row, len(block)),
                    pa.array(np.bincount(rows, minlength=len(block)).astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(bags.tobytes())]),
                ], ["id", "n", "bag"])

    ids = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"), "text")
    return ids.mapInArrow(run, "id long, n long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every pair in ``bags``."""
    _, offsets, data = bags.buffers()
    ends = np.frombuffer(offsets, np.int32)[bags.offset : bags.offset + len(bags) + 1] // 8
    pairs = np.frombuffer(data or b"", "<u4").reshape(-1, 2)[ends[0] : ends[-1]]
    return np.repeat(np.arange(len(bags)), np.diff(ends)), pairs[:, 0].astype(np.int64), pairs[:, 1].astype(np.int64)


def document_frequencies(bags: DataFrame, terms: int) -> np.ndarray:
    """How many bags have each of the vocabulary's ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("bag"))[1], minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some, "docs": total[some]})

    rows = bags.select("bag").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect()
    found = np.zeros(terms, np.int64)
    for row in rows:
        found[row.term] = row.docs
    return found


def _best(scored: pa.Table, k: int) -> pa.Table:
    """For each item the ``k`` classes with the highest scores, equal ones by their first document."""
    item, score, first = (scored.column(c).to_numpy() for c in ("item", "score", "first_id"))
    order = np.lexsort((first, -score, item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return scored.take(order[rank < k])


def score_classes(classes: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` classes of every task for each item, with their scores above 0.

    Sums stay below 2**53, where doubles hold whole numbers exactly, for items
    of up to 100,000 terms.
    """
    starts, items = vocabulary.starts, vocabulary.items
    n_items = int(items.max()) + 1 if len(items) else 0

    def scores(part: pa.RecordBatch) -> np.ndarray:
        row, term, count = _unpacked(part.column("bag"))
        factor = part.column("m").to_numpy()[row]
        value = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * factor))
        wide = starts[term + 1] - starts[term]
        ends = np.cumsum(wide)
        item = items[np.repeat(starts[term] - ends + wide, wide) + np.arange(ends[-1] if len(ends) else 0)]
        flat = np.repeat(row, wide) * n_items + item
        return np.bincount(flat, np.repeat(value.astype(float), wide), len(part) * n_items).astype(np.int64).reshape(-1, n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("item", "score", "class_id", "first_id", "members")])
        best, least = schema.empty_table(), np.ones(n_items, np.int64)
        step = max(1, SCORES_AT_ONCE // max(n_items, 1))
        for batch in batches:
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                found = scores(part)
                row, item = np.nonzero(found >= least)
                columns = [part.column(c).take(pa.array(row)) for c in ("class_id", "first_id", "members")]
                new = pa.Table.from_arrays([pa.array(item), pa.array(found[row, item]), *columns], schema=schema)
                best = _best(pa.concat_tables([best, new]), k)
                of_item = best.column("item").to_numpy()
                full = np.flatnonzero(np.bincount(of_item, minlength=n_items) == k)
                # An item's classes are in order, so its last one has the lowest score that still counts.
                least[full] = best.column("score").to_numpy()[np.searchsorted(of_item, full, side="right") - 1]
        yield from best.combine_chunks().to_batches()

    return classes.select("class_id", "first_id", "members", "m", "bag").mapInArrow(
        run, "item long, score long, class_id long, first_id long, members long"
    )


def _search(docs: DataFrame, item_ids: list, texts: pa.Array, k: int) -> DataFrame:
    """The result for one block of items."""
    spark = docs.sparkSession
    vocabulary = Vocabulary.of(texts)
    bags = stage(term_bags(docs, vocabulary), "term-bags")
    totals = bags.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = totals.docs, totals.terms or 1
    weights = np.array([
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_frequencies(bags, len(vocabulary.hashes))
    ], np.int64)

    # Products with the number of documents may pass 64 bits.
    factor = F.expr(f"50 + ((cast(n AS decimal(18, 0)) * cast({50 * n_docs} AS decimal(18, 0))) div {n_terms})")
    of_class = ["key", "m", "bag"]
    members = bags.filter(F.length("bag") > 0).select("id", factor.alias("m"), "bag").withColumn("key", F.xxhash64("m", "bag"))
    classes = stage(
        members.groupBy(*of_class).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("members"))
        .withColumn("class_id", F.monotonically_increasing_id()),
        "term-classes",
    )
    by_item = Window.partitionBy("item")
    place = F.row_number().over(by_item.orderBy(F.desc("score"), "first_id"))
    better = F.sum("members").over(by_item.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, -1))
    top = (
        score_classes(classes, vocabulary, weights, k).withColumn("_place", place).filter(F.col("_place") <= k)
        .withColumn("_left", k - F.coalesce(better, F.lit(0))).filter("_left > 0")
        .select("item", "score", "class_id", "_left")
    )
    # At most k classes an item, so both broadcasts are bounded by the block of items.
    chosen = stage(classes.join(F.broadcast(top), "class_id").select("item", "score", "_left", *of_class), "best-classes")
    first_members = (
        members.join(F.broadcast(chosen.select("key").distinct()), "key")
        .withColumn("_nth", F.row_number().over(Window.partitionBy(*of_class).orderBy("id"))).filter(F.col("_nth") <= k)
    )
    rank = F.row_number().over(by_item.orderBy(F.desc("score"), "id"))
    names = spark.createDataFrame(list(enumerate(item_ids)), "item long, item_id long")
    found = (
        chosen.join(first_members, of_class).filter(F.col("_nth") <= F.col("_left"))
        .withColumn("rank", rank).filter(F.col("rank") <= k)
        .join(F.broadcast(names), "item")
        .select("item_id", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score")
    )
    result = stage(found, "search-results")
    discard(bags, classes, chosen)
    return result


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score sums, over the item's distinct terms, the term's weight
    (a logarithm of how rare it is) times its saturated count in the document,
    which counts less in long documents.  Only scores above 0 are returned; equal
    ones go by ascending ``doc_id``, a missing id first.  Null texts have no
    terms.  Repeated documents are ranked each, repeated items answered each.
    Other columns are ignored.
    """
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), blocks).alias("_block"))
    results = []
    for block in range(blocks):
        part = numbered.filter(F.col("_block") == block).toArrow()
        results.append(_search(docs, part.column("item_id").to_pylist(), part.column("text").combine_chunks(), k))
    return reduce(DataFrame.unionByName, results)
