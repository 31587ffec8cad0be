"""Reports kept up to date while log lines stream in.

Two forms, both with their progress in a checkpoint and no watermark: a line
that arrives days late still counts towards its own day, as the batch reports
do.  After every micro-batch the current result is written whole, so readers
always see a complete, consistent snapshot.

* A streaming aggregation over the accepted lines, with its state in the state
  store.  The aggregates are small (one row per day, domain, or day and
  address), but dropping redelivered lines keeps every line key ever seen.
* The ``*_folded`` form keeps no stream state: redelivered lines are found in
  a compact ledger, and each batch is folded into a snapshot versioned by
  batch.  It suits logs that grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxylog.functions.numeric import percent_or_zero
from proxylog.functions.status import is_hit
from proxylog.operators.parse import (
    LINE_KEYS,
    accepted_rows,
    cast_log_fields,
    classify_lines,
    parsed_lines,
    select_log_records,
)
from proxylog.operators.reports import DAY, IP, URL
from proxylog.operators.spans import delivered_spans, drop_seen_lines
from proxylog.sources.sinks import overwrite_partitions

BATCH_COLUMN = "ingest_batch"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(log_file, line_no)`` once."""
    return lines.dropDuplicates(list(LINE_KEYS))


def accepted_line_stream(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted request rows (without ids) of a line stream, each line once."""
    parsed = cast_log_fields(classify_lines(select_log_records(distinct_lines(lines))), tz)
    return parsed.filter(F.col("reason").isNull())


def _snapshot_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").saveAsTable(table)

    return write


def _start(frame: DataFrame, mode: str, table: str, checkpoint: str, available_now: bool, handler=None) -> StreamingQuery:
    stream = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(handler or _snapshot_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def live_daily_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep requests, bytes, hits and hit bytes per day in ``table``."""
    hit = is_hit()
    totals = accepted_line_stream(lines).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("reply_size").alias("total_traffic"),
        F.count(F.when(hit, 1)).alias("hit_requests"),
        F.sum(F.when(hit, F.col("reply_size"))).alias("hit_traffic"),
    )
    return _start(totals, "complete", table, checkpoint, available_now)


def live_domain_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the request count of every domain in ``table``."""
    counts = accepted_line_stream(lines).groupBy(URL).agg(F.count(F.lit(1)).alias("num_requests"))
    return _start(counts, "complete", table, checkpoint, available_now)


def live_client_days(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new (day, address) pair to ``table`` the first time it is seen.

    The state keeps the pairs seen so far; each batch only appends new pairs,
    and a replayed batch overwrites its own partition.
    """
    pairs = accepted_line_stream(lines).select(DAY, IP).dropDuplicates([DAY, IP])

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        overwrite_partitions(rows, table, [BATCH_COLUMN])

    return _start(pairs, "append", table, checkpoint, available_now, append)


# ------------------------------------------------- reading the snapshots


def requests_by_day_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Requests and bytes per day from a :func:`live_daily_totals` table."""
    return spark.table(table).select(DAY, "total_requests", "total_traffic").orderBy(DAY)


def hit_ratios_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Daily request and byte hit ratios from a :func:`live_daily_totals` table."""
    t = spark.table(table)
    known = F.col(DAY).isNotNull()
    zero = F.lit(0).cast("decimal(38,4)")
    return t.select(
        DAY,
        F.when(known, percent_or_zero(F.col("hit_requests"), F.col("total_requests"))).otherwise(zero).alias(
            "request_hit_ratio"
        ),
        F.when(known, percent_or_zero(F.col("hit_traffic"), F.col("total_traffic"))).otherwise(zero).alias(
            "byte_hit_ratio"
        ),
    ).orderBy(DAY)


def top_domains_snapshot(spark: SparkSession, table: str, k: int = 100) -> DataFrame:
    """The ``k`` most requested domains from a :func:`live_domain_counts` table."""
    return (
        spark.table(table)
        .orderBy(F.col("num_requests").desc(), F.col(URL).asc_nulls_first())
        .limit(k)
    )


def client_days_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The (day, address) pairs from a :func:`live_client_days` table."""
    return spark.table(table).select(DAY, IP).orderBy(DAY, IP)


# ------------------------------------------------- state-free live reports
#
# The state store above keeps every line key ever seen, which grows with the
# log.  These variants keep no stream state: each micro-batch drops the lines
# that earlier batches handled (spans of line numbers per segment in a ledger
# table), aggregates itself, and folds that into the previous snapshot.
# Snapshots are versioned by batch (``snapshot[b] = snapshot[b-1] + batch b``)
# and written by partition overwrite, so a replayed batch rewrites the same
# version; only the two newest versions are kept.  The list of clients per day
# only ever gains rows, so each of its batches stores the new ones alone.

SNAPSHOT_BATCH = "snapshot_batch"


def _daily_part(accepted: DataFrame) -> DataFrame:
    hit = is_hit()
    return accepted.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("reply_size").alias("total_traffic"),
        F.count(F.when(hit, 1)).alias("hit_requests"),
        F.sum(F.when(hit, F.col("reply_size"))).alias("hit_traffic"),
    )


def _daily_merge(previous: DataFrame, part: DataFrame) -> DataFrame:
    return previous.unionByName(part).groupBy(DAY).agg(
        F.sum("total_requests").alias("total_requests"),
        F.sum("total_traffic").alias("total_traffic"),
        F.sum("hit_requests").alias("hit_requests"),
        F.sum("hit_traffic").alias("hit_traffic"),
    )


def _domain_part(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(URL).agg(F.count(F.lit(1)).alias("num_requests"))


def _domain_merge(previous: DataFrame, part: DataFrame) -> DataFrame:
    return previous.unionByName(part).groupBy(URL).agg(F.sum("num_requests").alias("num_requests"))


def _pairs_part(accepted: DataFrame) -> DataFrame:
    return accepted.select(DAY, IP).distinct()


class FoldingWriter:
    """``foreachBatch`` function folding each batch into a versioned snapshot."""

    def __init__(self, spark: SparkSession, table: str, ledger_table: str, part, merge, tz: str = "UTC") -> None:
        self.spark = spark
        self.table = table
        self.ledger_table = ledger_table
        self.part = part
        self.merge = merge
        self.tz = tz

    def _versions(self) -> list[int]:
        if not self.spark.catalog.tableExists(self.table):
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        return sorted(int(row[0].split("=", 1)[1]) for row in rows)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        lines = batch
        if spark.catalog.tableExists(self.ledger_table):
            # A replayed batch must see its own lines again.
            lines = drop_seen_lines(batch, spark.table(self.ledger_table).filter(F.col(BATCH_COLUMN) < batch_id))
        current = self.part(distinct_lines(accepted_rows(parsed_lines(lines, self.tz))))
        earlier = [v for v in self._versions() if v < batch_id]
        if earlier:
            current = self._fold(spark.table(self.table), earlier, current)
        tag = F.lit(batch_id).cast("long")
        overwrite_partitions(current.select("*", tag.alias(SNAPSHOT_BATCH)), self.table, [SNAPSHOT_BATCH])
        spans = delivered_spans(lines).select("*", tag.alias(BATCH_COLUMN))
        overwrite_partitions(spans, self.ledger_table, [BATCH_COLUMN])
        self._drop_old(earlier)

    def _fold(self, stored: DataFrame, earlier: list[int], part: DataFrame) -> DataFrame:
        return self.merge(stored.filter(F.col(SNAPSHOT_BATCH) == earlier[-1]).drop(SNAPSHOT_BATCH), part)

    def _drop_old(self, earlier: list[int]) -> None:
        for old in earlier[:-1]:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION ({SNAPSHOT_BATCH} = {old})")


class NewPairsWriter(FoldingWriter):
    """``foreachBatch`` function storing the (day, address) pairs not stored before."""

    def __init__(self, spark: SparkSession, table: str, ledger_table: str, tz: str = "UTC") -> None:
        super().__init__(spark, table, ledger_table, _pairs_part, None, tz)

    def _fold(self, stored: DataFrame, earlier: list[int], part: DataFrame) -> DataFrame:
        known = stored.filter(F.col(SNAPSHOT_BATCH) <= earlier[-1])
        same = part[DAY].eqNullSafe(known[DAY]) & part[IP].eqNullSafe(known[IP])
        return part.join(known, same, "left_anti")

    def _drop_old(self, earlier: list[int]) -> None:
        """Every batch's pairs stay."""


def _start_folding(lines: DataFrame, writer: FoldingWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def live_daily_totals_folded(lines: DataFrame, table: str, checkpoint: str, ledger_table: str, available_now: bool = True) -> StreamingQuery:
    """:func:`live_daily_totals` without stream state (see above)."""
    writer = FoldingWriter(lines.sparkSession, table, ledger_table, _daily_part, _daily_merge)
    return _start_folding(lines, writer, checkpoint, available_now)


def live_domain_counts_folded(lines: DataFrame, table: str, checkpoint: str, ledger_table: str, available_now: bool = True) -> StreamingQuery:
    """:func:`live_domain_counts` without stream state."""
    writer = FoldingWriter(lines.sparkSession, table, ledger_table, _domain_part, _domain_merge)
    return _start_folding(lines, writer, checkpoint, available_now)


def live_client_days_folded(lines: DataFrame, table: str, checkpoint: str, ledger_table: str, available_now: bool = True) -> StreamingQuery:
    """:func:`live_client_days` without stream state; read it with :func:`client_days_snapshot`."""
    return _start_folding(lines, NewPairsWriter(lines.sparkSession, table, ledger_table), checkpoint, available_now)


def latest_snapshot(spark: SparkSession, table: str) -> str:
    """A view of the newest snapshot version of a folded live table; returns its name."""
    newest = spark.table(table).agg(F.max(SNAPSHOT_BATCH)).first()[0]
    view = f"{table.replace('.', '_')}_latest"
    spark.table(table).filter(F.col(SNAPSHOT_BATCH) == newest).drop(SNAPSHOT_BATCH).createOrReplaceTempView(view)
    return view
