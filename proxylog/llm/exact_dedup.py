"""Exact de-duplication by merging runs of text digests in a tree.

Every chunk of input rows first becomes a run: one entry per distinct digest,
with its count and the row to keep.  Neighbouring runs are merged sixteen at a
time, level by level, until one run is left.  The verdicts then go down the
same tree.  A text that fills a third of the corpus is one entry per run at
every level, so no task receives all of its copies, on the way up or down.

An entry's key is the SHA-256 digest together with the text's length in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.llm.chunks import CHUNK_BITS, SPLIT_BITS, ascii_lower, chunk_of, row_number
from proxylog.sources.storage import stage

#: Runs merged into one at each level: two to this power.
FAN_IN_BITS = 4
KEY = ["text_sha256", "_bytes"]


def _levels(highest_row: int) -> list[int]:
    """Bits by which row chunks are joined at each level, from single chunks upwards."""
    bits, levels = SPLIT_BITS - CHUNK_BITS, [0]
    while highest_row >> (CHUNK_BITS + levels[-1]):
        levels.append(bits if levels == [0] else levels[-1] + FAN_IN_BITS)
    return levels


def _normal(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _verdicts(texts: DataFrame, keep: str) -> DataFrame:
    """The columns of :func:`exact_duplicates` and ``_row``; ``texts`` has ``doc_id``, ``_text`` and ``_row``."""
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    order = F.col("doc_id") if keep == "largest" else -F.col("doc_id")
    rows = stage(
        texts.select(
            "doc_id", F.sha2("_text", 256).alias("text_sha256"), F.octet_length("_text").alias("_bytes"), "_row",
            F.struct(order.alias("order"), (-F.col("_row")).alias("row"), F.col("doc_id").alias("doc_id")).alias("_best"),
        ),
        "digests",
    )
    levels = _levels(rows.agg(F.max("_row")).first()[0] or 0)
    runs = [
        rows.withColumn("_run", chunk_of(F.col("_row"))).groupBy(*KEY, "_run")
        .agg(F.max("_best").alias("_best"), F.count(F.lit(1)).alias("_n"))
    ]
    for bits, below in zip(levels[1:], levels):
        merged = runs[-1].withColumn("_run", F.shiftright("_run", bits - below))
        runs.append(merged.groupBy(*KEY, "_run").agg(F.max("_best").alias("_best"), F.sum("_n").alias("_n")))
    verdict = runs[-1].select(*KEY, "_run", "_best", "_n")
    for k in range(len(runs) - 2, -1, -1):
        step = levels[k + 1] - levels[k]
        entries = runs[k].select(*KEY, F.col("_run").alias("_own"), F.shiftright("_run", step).alias("_run"))
        verdict = entries.join(verdict, [*KEY, "_run"]).select(*KEY, F.col("_own").alias("_run"), "_best", "_n")
    return (
        rows.withColumn("_run", chunk_of(F.col("_row")))
        .select("doc_id", "_row", "_run", *KEY)
        .join(verdict, [*KEY, "_run"])
        .select(
            "_row",
            "doc_id",
            F.col("_best.doc_id").alias("keep_id"),
            F.col("_n").alias("group_size"),
            (F.col("_best.row") == -F.col("_row")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicates(docs: DataFrame, text: Column | None = None, keep: str = "largest") -> DataFrame:
    """For every row, the row of the same text that stays.

    Texts are equal when identical after lower-casing A-Z; pass ``text`` to
    compare something else.  ``keep`` is ``largest`` or ``smallest`` and refers
    to ``doc_id``.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  A null text counts as empty.
    Rows without an id lose to rows with one; of rows that repeat an id, one is
    kept.  Other columns of ``docs`` are ignored.
    """
    normal = _normal(ascii_lower(F.col("text")) if text is None else text)
    return _verdicts(docs.select("doc_id", normal.alias("_text"), row_number().alias("_row")), keep).drop("_row")


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row of every text, as :func:`exact_duplicates` chooses it; all columns stay.

    Rows are told apart by a number of their own, so ids may repeat or be missing.
    """
    rows = stage(docs.select(F.struct("*").alias("_doc"), row_number().alias("_row")), "numbered-documents")
    texts = rows.select("_doc.doc_id", _normal(ascii_lower(F.col("_doc.text"))).alias("_text"), "_row")
    losers = _verdicts(texts, keep).filter(~F.col("kept")).select("_row")
    return rows.join(losers, "_row", "left_anti").select("_doc.*")
