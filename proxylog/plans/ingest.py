"""Exactly-once ingest of raw log lines into the request table.

Plan, for new lines ``L`` and table ``T``:

1. check that ``T`` has every required column, before anything is written;
2. finish any run that an earlier process left open (see below);
3. drop the lines that lie in spans delivered before, by the ledger;
4. parse every line with built-in expressions, then put the typed rows in
   arrival order with one range shuffle and stage them;
5. record the run in the journal: its staged rows and the ids it will use,
   which follow the highest id ever given out;
6. append refused lines to the quarantine table, accepted rows to ``T``
   (partitioned by ``date_day``) and delivered spans to the ledger;
7. mark the run finished.

A stop before step 5 leaves no trace.  After it, the next ingest into ``T``
repeats step 6 from the staged rows, adding only what is missing, so no line is
lost or stored twice and every row keeps its id.  One ingest may write to a
table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from proxylog.operators.ids import apply_offsets, partition_offsets
from proxylog.operators.maintenance import ROLLED_TO
from proxylog.operators.parse import (
    FIELD_COUNT_REASON,
    LINE_KEYS,
    accepted_rows,
    classify_lines,
    in_arrival_order,
    parsed_lines,
    rejected_lines,
    repaired_lines,
)
from proxylog.operators.spans import delivered_spans, drop_seen_lines
from proxylog.sources.schema import ACCESS_LOG_COLUMNS, require_log_table
from proxylog.sources.sinks import append_log, append_rejected, append_rows
from proxylog.sources.storage import discard, stage, staged_path
from proxylog.sources.tables import current_table

JOURNAL_SCHEMA = (
    "run string, first_id long, next_id long, rows_path string, spans_path string, "
    "quarantine_table string, ledger_table string, finished boolean"
)
SPAN_KEYS = ["log_file", "first_line", "last_line"]


def journal_of(log_table: str) -> str:
    """The table that records every ingest run into ``log_table``."""
    return f"{log_table}_runs"


def ledger_of(log_table: str) -> str:
    """The default table of spans already ingested into ``log_table``."""
    return f"{log_table}_ingested"


def highest_id(spark: SparkSession, log_table: str, summary_table: str | None = None) -> int:
    """The highest id ever given out in ``log_table``, 0 when none.

    Finished runs and roll-ups remember their highest ids, which also covers
    rows deleted since.  The table itself is then read only for ids above
    those, a filter that skips whole row groups.
    """
    known = 0
    if spark.catalog.tableExists(journal_of(log_table)):
        known = (current_table(spark, journal_of(log_table)).agg(F.max("next_id")).first()[0] or 1) - 1
    if summary_table and ROLLED_TO in current_table(spark, summary_table).columns:
        known = max(known, current_table(spark, summary_table).agg(F.max(ROLLED_TO)).first()[0] or 0)
    above = current_table(spark, log_table).filter(F.col("id") > known).agg(F.max("id")).first()[0]
    return int(above or known)


def _record(spark: SparkSession, log_table: str, run: Row) -> None:
    append_rows(spark.createDataFrame([run], JOURNAL_SCHEMA).coalesce(1), journal_of(log_table))


def _write_run(spark: SparkSession, log_table: str, run: Row, resumed: bool) -> None:
    """Write a recorded run's rows, rejects and spans, then mark it finished.

    A resumed run may have written some of them already; those are left out by
    their ids and keys.
    """
    def missing(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
        if not resumed or not spark.catalog.tableExists(table):
            return rows
        stored = current_table(spark, table)
        if keys == ["id"]:
            stored = stored.filter(F.col("id").between(run.first_id, run.next_id - 1))
        return rows.join(stored.select(*keys), keys, "left_anti")

    staged = spark.read.parquet(run.rows_path)
    refused = staged.filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "value", "reason")
    append_rejected(missing(refused, run.quarantine_table, list(LINE_KEYS)), run.quarantine_table)
    accepted = accepted_rows(staged)
    numbered = apply_offsets(accepted, partition_offsets(accepted, run.first_id)[0])
    append_log(missing(numbered, log_table, ["id"]), log_table)
    append_rows(missing(spark.read.parquet(run.spans_path), run.ledger_table, SPAN_KEYS), run.ledger_table)
    _record(spark, log_table, Row(**{**run.asDict(), "finished": True}))


def finish_open_runs(spark: SparkSession, log_table: str) -> int | None:
    """Complete the runs into ``log_table`` that stopped half-way.

    Returns the first id of the earliest one, or None when there was none.
    Their staged rows belong to the process that stopped and are left in place.
    """
    if not spark.catalog.tableExists(journal_of(log_table)):
        return None
    journal = current_table(spark, journal_of(log_table))
    done = journal.filter("finished").select("run")
    still_open = journal.filter("NOT finished").join(done, "run", "left_anti").orderBy("first_id").collect()
    for run in still_open:
        _write_run(spark, log_table, run, resumed=True)
    return still_open[0].first_id if still_open else None


def append_parsed(
    spark: SparkSession,
    parsed: DataFrame,
    delivered: DataFrame,
    log_table: str,
    quarantine_table: str,
    ledger_table: str,
    summary_table: str | None = None,
) -> int:
    """Store parsed lines as one recorded run; returns its first id.

    ``delivered`` holds the keys of all lines the run covers, ignored ones
    included.  Call :func:`finish_open_runs` first.
    """
    rows = stage(in_arrival_order(parsed), "ingest-rows")
    spans = stage(delivered_spans(delivered), "ingest-spans")
    first_id = highest_id(spark, log_table, summary_table) + 1
    run = Row(
        run=uuid.uuid4().hex,
        first_id=first_id,
        next_id=first_id + accepted_rows(rows).count(),
        rows_path=staged_path(rows),
        spans_path=staged_path(spans),
        quarantine_table=quarantine_table,
        ledger_table=ledger_table,
        finished=False,
    )
    _record(spark, log_table, run)
    _write_run(spark, log_table, run, resumed=False)
    discard(rows, spans)
    return first_id


def ingest_log_lines(
    spark: SparkSession,
    lines: DataFrame,
    log_table: str,
    quarantine_table: str,
    tz: str = "UTC",
    ledger_table: str | None = None,
    summary_table: str | None = None,
) -> DataFrame:
    """Append the accepted lines to ``log_table`` and quarantine the rest.

    Lines delivered to an earlier run are skipped, so running the job again over
    the same segments appends nothing.  Name the ``summary_table`` when old days
    are rolled up and deleted, so that their ids are never given out again.
    Returns the appended rows, those of a completed earlier run included, read
    back from the table.
    """
    require_log_table(spark, log_table)
    ledger_table = ledger_table or ledger_of(log_table)
    resumed_id = finish_open_runs(spark, log_table)
    if spark.catalog.tableExists(ledger_table):
        lines = drop_seen_lines(lines, current_table(spark, ledger_table))
    first_id = append_parsed(
        spark, parsed_lines(lines, tz), lines, log_table, quarantine_table, ledger_table, summary_table
    )
    appended = F.col("id") >= (resumed_id or first_id)
    return current_table(spark, log_table).filter(appended).select(*ACCESS_LOG_COLUMNS)


def recover_rejected_lines(
    spark: SparkSession,
    log_table: str,
    quarantine_table: str,
    tz: str = "UTC",
    summary_table: str | None = None,
) -> DataFrame:
    """Append the quarantined lines that a known repair makes acceptable.

    Repairs lines with a wrong field count (see
    :func:`proxylog.functions.fields.repair_fields`).  The quarantine keeps all
    its lines; those recovered are remembered in a ledger of their own, so that
    running the job again appends nothing.  Returns the appended rows.
    """
    require_log_table(spark, log_table)
    ledger_table = f"{log_table}_recovered"
    resumed_id = finish_open_runs(spark, log_table)
    refused = current_table(spark, quarantine_table).filter(F.col("reason") == FIELD_COUNT_REASON).drop("reason")
    if spark.catalog.tableExists(ledger_table):
        refused = drop_seen_lines(refused, current_table(spark, ledger_table))
    repaired = repaired_lines(refused, tz)
    first_id = append_parsed(
        spark, repaired, repaired, log_table, quarantine_table, ledger_table, summary_table
    )
    appended = F.col("id") >= (resumed_id or first_id)
    return current_table(spark, log_table).filter(appended).select(*ACCESS_LOG_COLUMNS)


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Account for every line of every segment.

    Per ``log_file``: ``lines`` distinct line numbers, ``redelivered`` copies
    beyond the first, and how many distinct lines were ``ignored`` (not
    requests), ``rejected`` and ``accepted``, so that
    ``lines = ignored + rejected + accepted``.  Each line is reduced to its kind
    before anything is shuffled.
    """
    kind = (
        F.when(~F.coalesce(F.col("value").startswith("L"), F.lit(False)), F.lit("ignored"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    per_line = (
        classify_lines(lines).select(*LINE_KEYS, kind.alias("_kind"))
        .groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("_copies"), F.min("_kind").alias("_kind"))
    )
    return (
        per_line.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("_copies") - 1).alias("redelivered"),
            F.count(F.when(F.col("_kind") == "ignored", 1)).alias("ignored"),
            F.count(F.when(F.col("_kind") == "rejected", 1)).alias("rejected"),
            F.count(F.when(F.col("_kind") == "accepted", 1)).alias("accepted"),
        )
        .orderBy("log_file")
    )


def quarantine_lines(spark: SparkSession, lines: DataFrame, quarantine_table: str) -> DataFrame:
    """Add the request lines ingest refuses to ``quarantine_table``; returns the table.

    Lines it already holds are not added again.
    """
    refused = rejected_lines(lines)
    if spark.catalog.tableExists(quarantine_table):
        refused = refused.join(current_table(spark, quarantine_table).select(*LINE_KEYS), list(LINE_KEYS), "left_anti")
    append_rejected(refused, quarantine_table)
    return current_table(spark, quarantine_table)
