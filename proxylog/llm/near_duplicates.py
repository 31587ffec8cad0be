"""Joining documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

1. Texts with the same words are copies: one of them stands for all.
2. Every text gets a MinHash signature.  Texts that agree in all values of one
   band of it meet in a bucket.  Inside a bucket, pairs are compared value by
   value, and a pair is dropped as soon as the values seen so far make a
   similarity of 0.8 too unlikely (BayesLSH, Satuluri and Parthasarathy, 2012).
3. The surviving pairs tie texts into clusters.  Each cluster's shingles are
   then brought together once, and its pairs are verified exactly.

Pairs never leave a task.  What is passed on is each text's number of links and
enough links to hold its group together, so a group of thousands of near copies
costs rows in proportion to its size.  Buckets and clusters that are too large
for one task are cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.llm.chunks import row_number
from proxylog.llm.text_blocks import Block, find_words, mixed, run_hashes, text_blocks
from proxylog.operators.graph import connected_components
from proxylog.sources.storage import stage

WIDTH = 5
SIMILARITY = 0.8
#: A pair at the threshold misses every band once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
#: Pairs are looked at again after so many values.
STEP = 25
#: A pair is dropped when its chance of reaching the threshold is below this.
TOLERANCE = 0.001
#: Texts of a bucket or cluster in one block, and their shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 1_000_000
#: Rows that a task compares at a time, about.
TASK_TEXTS, TASK_SHINGLES = 20_000, 3_000_000

_random = np.random.default_rng(20_240_229)
FACTORS = _random.integers(0, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[int]:
    """How many values must match after ``STEP``, twice ``STEP``, ... values for a pair to stay.

    Values are compared by one byte, so different ones match once in 256 times.
    All similarities are equally likely beforehand.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256
    bounds = []
    for seen in range(STEP, VALUES + 1, STEP):
        hits = np.arange(seen + 1)[:, None]
        logs = hits * np.log(match) + (seen - hits) * np.log1p(-match)
        density = np.exp(logs - logs.max(axis=1, keepdims=True))
        above = density[:, grid >= similarity].sum(axis=1) / density.sum(axis=1)
        bounds.append(int(np.argmax(above >= tolerance)))
    return bounds


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their rows, and a hash of each row's word sequence (0 without words).

    ``block`` is lower-cased and has its words parted.  Words are runs of letters
    and digits, or single letters of scripts without blanks.  A text of fewer than
    five words is one shingle.
    """
    words = find_words(block)
    hashes = run_hashes(block.data, words.starts, words.ends)
    count = np.bincount(words.rows, minlength=len(block))
    first = np.cumsum(count) - count
    some = np.flatnonzero(count)
    texts = np.zeros(len(block), np.uint64)
    texts[some] = run_hashes(hashes, first[some], first[some] + count[some])
    starts = np.arange(max(len(hashes) - WIDTH + 1, 0))
    starts = starts[words.rows[starts] == words.rows[starts + WIDTH - 1]] if len(starts) else starts
    short = np.flatnonzero((count > 0) & (count < WIDTH))
    rows = np.concatenate([words.rows[starts], short])
    order = np.argsort(rows, kind="stable")
    begin = np.concatenate([starts, first[short]])[order].astype(np.int64)
    end = np.concatenate([starts + WIDTH, first[short] + count[short]])[order].astype(np.int64)
    return run_hashes(hashes, begin, end), rows[order], texts


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values for each run of shingles that starts at ``begin``."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begin), VALUES), np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat(low * FACTORS[k] + SHIFTS[k], begin)
    return out


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``words`` (a digest of the word sequence), ``shingles``, ``bands`` and ``values``.

    ``words``, ``bands`` and ``values`` are null for texts without words.
    """
    names = ["doc_id", "row", "words", "shingles", "bands", "values"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True, part_words=True):
                hashes, rows, texts = shingles(block)
                some, begin = np.unique(rows, return_index=True)
                counts = np.bincount(rows, minlength=len(block))
                bands, values = [None] * len(block), [None] * len(block)
                if len(some):
                    signed = signatures(hashes, begin)
                    wide = signed.astype(np.uint64).ravel()
                    ends = np.arange(BAND_VALUES, len(wide) + 1, BAND_VALUES)
                    keys = run_hashes(wide, ends - BAND_VALUES, ends).reshape(-1, BANDS)
                    keys = mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    low = (signed & np.uint32(255)).astype(np.uint8)
                    for i, row in enumerate(some):
                        bands[row], values[row] = keys[i], low[i].tobytes()
                digest = [f"{t:016x}{n:x}" if n else None for t, n in zip(texts.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(block.first_row, len(block)) for c in names[:2]), pa.array(digest, pa.string()),
                    pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(values, pa.binary()),
                ], names)

    return docs.select("doc_id", "row", "text").mapInArrow(
        run, "doc_id long, row long, words string, shingles long, bands array<long>, values binary"
    )


def groups_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first item that the pairs tie it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def in_blocks(members: DataFrame, key: str, blocks: Column, part: Column, tasks: int) -> DataFrame:
    """``members`` once for every pair of blocks that their group's task compares.

    A group of one block appears once.  Adds ``_own`` (the row's block), ``_pair``
    (the two blocks), ``_apart`` (whether they differ; one of them may be empty),
    and ``_task``, which spreads all pairs over ``tasks``.
    """
    return (
        members.withColumns({"_blocks": blocks, "_own": F.pmod(part, blocks)})
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("_pair", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumns({"_apart": F.col("_own") != F.col("_other"), "_task": F.pmod(F.xxhash64("_pair"), tasks)})
        .drop("_blocks", "_other")
    )


def _pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with the same key; ``keys`` is sorted."""
    change = np.flatnonzero(np.concatenate([keys[1:] != keys[:-1], [True]])) + 1
    end = np.repeat(change, np.diff(change, prepend=0))
    left, apart = np.arange(len(keys)), 1
    while True:
        left = left[left + apart < end[left]]
        if not len(left):
            return
        yield left, left + apart
        apart += 1


def _edges(ids: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold the same groups together as all pairs do, one per text at most."""
    if not left:
        return ids[:0], ids[:0]
    label = groups_of(len(ids), np.concatenate(left), np.concatenate(right))
    tied = np.flatnonzero(label != np.arange(len(ids)))
    return ids[tied], ids[label[tied]]


def likely_links(bounds: list[int]) -> Callable[[pa.Table], pa.Table]:
    """Compares the signatures of all texts that share a bucket, for ``applyInArrow``."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("_pair")
        ids = group.column("text_row").to_numpy()
        values = np.frombuffer(b"".join(group.column("values").to_pylist()), np.uint8).reshape(len(ids), VALUES)
        kept_left, kept_right = [], []
        # A text may stand in several buckets: the same text is the same item.
        texts, item = np.unique(ids, return_inverse=True)
        for left, right in _pairs_in_runs(group.column("_pair").to_numpy()):
            matches = np.zeros(len(left), np.int64)
            for i, least in enumerate(bounds):
                part = slice(i * STEP, (i + 1) * STEP)
                matches += (values[left, part] == values[right, part]).sum(axis=1)
                stay = matches >= least
                left, right, matches = left[stay], right[stay], matches[stay]
                if not len(left):
                    break
            if len(left):
                kept_left.append(item[left])
                kept_right.append(item[right])
        src, dst = _edges(texts, kept_left, kept_right)
        return pa.table({"src": src, "dst": dst})

    return compare


def verified_links(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the shingle sets of all texts of a cluster exactly, for ``applyInArrow``.

    Returns per text the copies behind its links, and one link that ties it to its group.
    """
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("_pair").combine_chunks()
        ids, own, copies = (group.column(c).to_numpy() for c in ("text_row", "_own", "copies"))
        pairs, apart = group.column("_pair").to_numpy(), group.column("_apart").to_numpy()
        sets: list[np.ndarray] = []
        for block in text_blocks(group.column("text").chunk(0), lower=True, part_words=True):
            hashes, rows, _ = shingles(block)
            sets += [np.unique(part) for part in np.split(hashes, np.searchsorted(rows, np.arange(1, len(block))))]
        sizes = np.array([len(s) for s in sets])
        links = np.zeros(len(ids), np.int64)
        tied = np.arange(len(ids))
        for begin, end in zip(*_runs(pairs)):
            _, codes = np.unique(np.concatenate(sets[begin:end]), return_inverse=True)
            offsets = np.concatenate([[0], np.cumsum(sizes[begin:end])])
            marked = np.zeros(codes.max() + 1, np.int32)
            left, right = [], []
            for i in range(end - begin - 1):
                mine = codes[offsets[i] : offsets[i + 1]]
                marked[mine] = 1
                shared = np.add.reduceat(marked[codes[offsets[i + 1] :]], offsets[i + 1 : -1] - offsets[i + 1])
                marked[mine] = 0
                like = shared >= similarity * (sizes[begin + i] + sizes[begin + i + 1 : end] - shared) - 1e-9
                if apart[begin]:
                    like &= own[begin + i + 1 : end] != own[begin + i]
                others = np.flatnonzero(like) + i + 1
                left.append(np.full(len(others), i))
                right.append(others)
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                np.add.at(links, begin + a, copies[begin + b])
                np.add.at(links, begin + b, copies[begin + a])
                tied[begin:end] = begin + groups_of(end - begin, a, b)
        return pa.table({"text_row": ids, "links": links, "tied_to": ids[tied]})

    return compare


def _runs(keys: np.ndarray) -> tuple[list[int], list[int]]:
    ends = (np.flatnonzero(np.concatenate([keys[1:] != keys[:-1], [True]])) + 1).tolist()
    return [0, *ends[:-1]], ends


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    """For every row the first rows of its text and of its group, and its links.

    ``docs`` is staged and has ``doc_id``, ``text`` and ``row``, which tells rows
    apart.  Returns ``doc_id``, ``row``, ``text_first``, ``group_first`` and ``links``.
    The first of several rows is the one with the smallest id, or any without an
    id if none has one; it is given as ``no_id``, ``doc_id`` and ``row``.  Rows
    without words have nulls.
    """
    sketches = stage(sketch_documents(docs), "sketches")
    texts = stage(
        sketches.filter(F.col("words").isNotNull()).groupBy("words").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("text_first"),
            F.count(F.lit(1)).alias("copies"), F.first("shingles").alias("shingles"),
        ).withColumn("text_row", F.col("text_first.row")),
        "texts",
    )
    signed = sketches.select(F.col("row").alias("text_row"), "bands", "values").join(texts.select("text_row"), "text_row")
    placed = signed.select("text_row", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    members = stage(placed.join(shared, "bucket"), "bucket-members")
    blocks = F.ceil(F.col("_n") / BLOCK_TEXTS)
    tasks = max(1, (members.agg(F.sum(blocks)).first()[0] or 0) // TASK_TEXTS)
    spread = in_blocks(
        members.join(signed.select("text_row", "values"), "text_row"), "bucket", blocks, F.xxhash64("text_row"), tasks
    )
    likely = (
        spread.select("text_row", "values", "_pair", "_task").groupBy("_task")
        .applyInArrow(likely_links(least_matches(similarity)), "src long, dst long")
    )
    clusters = connected_components(likely)

    found = clusters.select(F.col("node").alias("text_row"), F.col("component").alias("cluster")).join(
        texts.select("text_row", "copies", "shingles"), "text_row"
    )
    sizes = found.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("_n")
    )
    grouped = stage(found.join(sizes, "cluster"), "clusters")
    total = grouped.agg(F.sum(F.col("shingles") * F.col("_n"))).first()[0] or 0
    whole = docs.select(F.col("row").alias("text_row"), "text").join(grouped, "text_row")
    verified = stage(
        in_blocks(whole, "cluster", F.col("_n"), F.xxhash64("text_row"), max(1, total // TASK_SHINGLES))
        .select("text_row", "text", "copies", "_own", "_pair", "_apart", "_task").groupBy("_task")
        .applyInArrow(verified_links(similarity), "text_row long, links long, tied_to long"),
        "links",
    )
    ties = verified.filter(F.col("text_row") != F.col("tied_to")).select(F.col("text_row").alias("src"), F.col("tied_to").alias("dst"))
    tied = connected_components(ties).withColumnRenamed("node", "text_row").join(texts.select("text_row", "text_first"), "text_row")
    groups = tied.groupBy("component").agg(F.min("text_first").alias("group_first"))
    linked = (
        texts.select("words", "text_row", "text_first", "copies")
        .join(verified.groupBy("text_row").agg(F.sum("links").alias("_links")), "text_row", "left")
        .join(tied.select("text_row", "component").join(groups, "component"), "text_row", "left")
        .select(
            "words", "text_first", F.coalesce("group_first", "text_first").alias("group_first"),
            (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return sketches.select("doc_id", "row", "words").join(linked, "words", "left").drop("words")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every document its group of near duplicates and how many documents it is linked to.

    Returns ``doc_id``, ``class_id`` (the smallest id of all documents reached over
    links), ``text_id`` (the smallest id with the same words) and ``links``: the
    number of other documents whose sets of five-word shingles have a Jaccard
    similarity of ``similarity`` or more, copies included.  Case and punctuation do
    not count.  A text without words, null included, is linked to nothing.  Rows
    that repeat an id count as documents of their own, whatever their texts.  Rows
    without an id are left out, as nothing could refer to them.  Other columns of
    ``docs`` are ignored.
    """
    known = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text", row_number().alias("row"))
    return _grouped(stage(known, "numbered-texts"), similarity).select(
        "doc_id", F.coalesce("group_first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("text_first.doc_id", "doc_id").alias("text_id"), F.coalesce("links", F.lit(0)).alias("links"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``; all columns stay.

    Rows are told apart by a number of their own, so ids may repeat or be missing.
    """
    rows = stage(docs.select(F.struct("*").alias("_doc"), row_number().alias("_row")), "numbered-documents")
    texts = rows.select("_doc.doc_id", "_doc.text", F.col("_row").alias("row"))
    others = _grouped(texts, similarity).filter(F.col("row") != F.col("group_first.row")).select(F.col("row").alias("_row"))
    return rows.join(others, "_row", "left_anti").select("_doc.*")
