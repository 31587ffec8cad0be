"""All standard reports, kept up to date while log lines stream in.

After every micro-batch of the streaming ingest, the rows it added are rolled up
and stored as increments of three roll-up tables (the ones that publishing
uses).  A report adds up the increments.  A batch thus writes in proportion to
its own rows, however large the log is, and :func:`merge_increments` joins
increments from time to time.

An increment is named by the range of ids that it covers.  Each table goes on
behind the highest id that it has, so an increment that a stop has prevented is
made up for by the next one, and nothing is counted twice.  Increments that lie
within the range of a merged one are left out by readers until they are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxylog.operators.reports import BYTES, N
from proxylog.plans.ingest import highest_id
from proxylog.plans.publish import ROLLUP_KEYS, register_reports, reports_from, roll_up
from proxylog.sources.sinks import overwrite_partitions
from proxylog.sources.storage import discard, stage
from proxylog.sources.tables import current_table
from proxylog.streaming.ingest import BatchHandler, stream_ingest

FROM, UPTO = "from_id", "upto_id"


def rollup_table(log_table: str, name: str) -> str:
    """The table with the increments of one roll-up of ``log_table``."""
    return f"{log_table}_by_{name}"


def _stored_ranges(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """The id ranges of all increments in ``table``, from the catalog alone."""
    if not spark.catalog.tableExists(table):
        return []
    parts = [dict(p.split("=") for p in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted((int(p[FROM]), int(p[UPTO])) for p in parts)


def _in_force(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges that no other range contains."""
    return [r for r in ranges if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in ranges)]


def _of_ranges(frame: DataFrame, ranges: list[tuple[int, int]]) -> DataFrame:
    return frame.filter(F.struct(FROM, UPTO).isin([F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in ranges]))


def add_increments(spark: SparkSession, log_table: str) -> None:
    """Roll up the rows of ``log_table`` that the roll-up tables don't cover yet."""
    upto = highest_id(spark, log_table)
    for name, keys in ROLLUP_KEYS.items():
        table = rollup_table(log_table, name)
        covered = max((b for _, b in _stored_ranges(spark, table)), default=0)
        if covered < upto:
            # Ids grow with arrival, so the filter skips all older row groups.
            new = current_table(spark, log_table).filter((F.col("id") > covered) & (F.col("id") <= upto))
            increment = roll_up(new, keys).select("*", F.lit(covered + 1).cast("long").alias(FROM), F.lit(upto).cast("long").alias(UPTO))
            overwrite_partitions(increment.coalesce(8) if covered else increment, table, [FROM, UPTO])


def merge_increments(spark: SparkSession, log_table: str) -> None:
    """Replace the increments of each roll-up by one, while no ingest is writing.

    The merged increment is written first and takes effect at once, so a stop at
    any point leaves every row counted once.
    """
    for name, keys in ROLLUP_KEYS.items():
        table = rollup_table(log_table, name)
        ranges = _in_force(_stored_ranges(spark, table))
        if len(ranges) > 1:
            low, high = F.lit(ranges[0][0]).cast("long"), F.lit(ranges[-1][1]).cast("long")
            merged = stage(_of_ranges(current_table(spark, table), ranges).groupBy(*keys).agg(F.sum(N).alias(N), F.sum(BYTES).alias(BYTES)), "merge")
            overwrite_partitions(merged.select("*", low.alias(FROM), high.alias(UPTO)), table, [FROM, UPTO])
            discard(merged)
        stored = _stored_ranges(spark, table)
        for a, b in set(stored) - set(_in_force(stored)):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({FROM} = {a}, {UPTO} = {b})")


def live_reports(spark: SparkSession, log_table: str) -> dict[str, DataFrame]:
    """Every standard report over ``log_table`` as of the last increment, by name."""
    rollups = {}
    for name in ROLLUP_KEYS:
        table = rollup_table(log_table, name)
        rollups[name] = _of_ranges(current_table(spark, table), _in_force(_stored_ranges(spark, table))).drop(FROM, UPTO)
    return reports_from(current_table(spark, log_table), rollups)


def stream_reports(
    spark: SparkSession,
    lines: DataFrame,
    log_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    wrap=None,
) -> StreamingQuery:
    """Ingest the line stream ``lines`` and keep all standard reports up to date.

    After each micro-batch every report can be read in ``spark`` as a view under its
    own name.  ``wrap`` may decorate the batch function, as in
    :func:`~proxylog.streaming.ingest.stream_ingest`, whose tables these are.
    """
    add_increments(spark, log_table)

    def reporting(ingest: BatchHandler) -> BatchHandler:
        def handle(batch: DataFrame, batch_id: int) -> None:
            ingest(batch, batch_id)
            add_increments(spark, log_table)
            register_reports(current_table(spark, log_table), live_reports(spark, log_table))

        return wrap(handle) if wrap else handle

    return stream_ingest(spark, lines, log_table, quarantine_table, checkpoint, available_now=available_now, wrap=reporting)
