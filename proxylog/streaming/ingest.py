"""Streaming ingest: raw log lines to the request table, continuously.

Lines arrive as files (for example one Parquet or text file per delivered
segment) and are read with Structured Streaming.  Every micro-batch is one run
of the batch ingest (:mod:`proxylog.plans.ingest`) into the same table:

* lines delivered before are found in the ledger of delivered spans, so the
  stream keeps no state and never drops a line for lateness;
* a batch that stopped half-way is completed from its staged rows when the
  stream starts again, with the same ids, and its replay then adds nothing.

Small batches leave small files; :func:`compact_log` rewrites the days that
gained rows from time to time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxylog.plans.ingest import ingest_log_lines
from proxylog.sources.schema import require_log_table
from proxylog.sources.sinks import overwrite_partitions
from proxylog.sources.storage import discard, stage
from proxylog.sources.tables import current_table

LINE_SCHEMA = "log_file string, line_no bigint, value string"

BatchHandler = Callable[[DataFrame, int], None]


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Arriving line files as a stream of ``log_file, line_no, value``."""
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def stream_ingest(
    spark: SparkSession,
    lines: DataFrame,
    log_table: str,
    quarantine_table: str,
    checkpoint: str,
    tz: str = "UTC",
    available_now: bool = True,
    wrap: Callable[[BatchHandler], BatchHandler] | None = None,
    ledger_table: str | None = None,
    summary_table: str | None = None,
) -> StreamingQuery:
    """Start ingesting the line stream ``lines`` into ``log_table``.

    With ``available_now`` the query drains what has arrived and stops; otherwise
    it keeps running.  ``wrap`` may decorate the batch function (for example to
    add monitoring).  The tables are those of the batch ingest.
    """
    require_log_table(spark, log_table)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_log_lines(
            batch.sparkSession, batch, log_table, quarantine_table, tz, ledger_table, summary_table
        )

    stream = lines.writeStream.foreachBatch(wrap(ingest) if wrap else ingest).option(
        "checkpointLocation", checkpoint
    )
    stream = stream.trigger(availableNow=True) if available_now else stream
    return stream.start()


def compact_log(spark: SparkSession, log_table: str, after_id: int) -> list:
    """Rewrite the days that gained rows with ids above ``after_id`` into few files.

    A rebalance merges small days and splits large ones, so no task holds a
    whole busy day.  The rows are staged first and the staged copy is removed
    only once the table holds them again.  Run it while no ingest is writing.
    Returns the rewritten days.
    """
    log = current_table(spark, log_table)
    days = log.filter(F.col("id") > after_id).select("date_day").distinct()
    changed = [row.date_day for row in days.collect()]
    known = [day for day in changed if day is not None]
    of_changed_days = F.col("date_day").isin(known)
    if None in changed:
        of_changed_days = of_changed_days | F.col("date_day").isNull()
    if changed:
        rows = stage(log.filter(of_changed_days), "compact")
        overwrite_partitions(rows.hint("rebalance", "date_day"), log_table, ["date_day"])
        discard(rows)
    return changed
