"""From raw documents to packed training sequences.

Each stage takes a session, the documents that its predecessor kept, and the
folder of tables, and returns a DataFrame.  Between stages the documents are
written as Parquet and read again, so that a lost executor repeats at most the
running stage.  All stages but the last return the columns of ``documents``.

Stages hand texts to Python in small batches.  A stage's documents are worked out
when they are written, so the batch size stays set in the session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from proxylog.llm.exact_dedup import drop_exact_duplicates
from proxylog.llm.jobs import vocabulary_path
from proxylog.llm.near_duplicates import drop_near_duplicates
from proxylog.llm.packing import pack_documents
from proxylog.llm.quality import drop_low_quality
from proxylog.llm.toxicity import drop_toxic
from proxylog.sources.storage import discard, stage
from proxylog.sources.tables import read_table

#: Bytes that a task hands to Python at a time; both processes hold a batch several times over.
BATCH_BYTES = 1 << 22

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(work: Stage) -> Stage:
    """``work``, with :data:`BATCH_BYTES` as the session's batch size from then on."""
    @wraps(work)
    def stage_work(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return work(spark, docs, tables_dir)

    return stage_work


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_duplicates(docs)


@in_small_batches
def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_good),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, one after another.

    A stage's documents are removed once the next one has written its own.
    """
    kept = read_table(spark, tables_dir, "documents")
    for name, work in STAGES[:-1]:
        done, kept = kept, stage(work(spark, kept, tables_dir), name.replace(" ", "-"))
        discard(done)
    return STAGES[-1][1](spark, kept, tables_dir)
