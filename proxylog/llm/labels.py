"""Labels for training, with every fourth document held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.sources.storage import stage

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_DOCUMENTS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Whether no label of this document may be learnt from: its id's CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` documents that may be learnt from.

    ``labels`` has ``doc_id`` and ``column``.  Null labels and held-out documents
    are left out; of contradicting labels for one document the larger counts.
    Documents are drawn by a hash of their id, the same ones in every run.  The
    labels drawn are broadcast, which ``limit`` bounds, so texts do not move.
    """
    usable = F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~is_held_out(F.col("doc_id"))
    drawn = (
        labels.filter(usable).groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return stage(texts.join(F.broadcast(drawn), "doc_id").select("text", "label"), f"labelled-{column}")
