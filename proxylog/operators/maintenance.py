"""Keeping the request table small: noise filtering, roll-up and expiry.

The raw table grows without bound.  Old days are rolled up into a summary
table (requests and bytes by day, client, user, domain and cache result),
which still answers every standard report, and their raw partitions are then
dropped.  Both tables are catalog tables partitioned by ``date_day``, so a
roll-up rewrites only the day partitions it changes and expiry drops whole day
partitions through the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.functions.status import is_auth_challenge
from proxylog.operators.reports import BYTES, DAY, N
from proxylog.sources.schema import SUMMARY_KEYS
from proxylog.sources.sinks import overwrite_partitions
from proxylog.sources.storage import discard, stage

#: Column of a stored summary: the highest raw id rolled into the row's day.
ROLLED_TO = "rolled_to_id"


def drop_auth_challenges(log: DataFrame) -> DataFrame:
    """Drop denied requests answered 407: the proxy's authentication challenges.

    Both tests are exact and NULL-safe: rows with a NULL status or code are
    kept, as are other denial codes and ``TCP_DENIED_REPLY``.
    """
    return log.filter(~is_auth_challenge())


def summarize_log(log: DataFrame, before: dt.date | str | None = None) -> DataFrame:
    """Requests and bytes by day, client, user, domain and status.

    Only days before ``before`` when given (a NULL day is never included then).
    NULL keys form groups; ``traffic_bytes`` is NULL when every size is NULL.
    """
    if before is not None:
        log = log.filter(F.col(DAY) < F.lit(before).cast("date"))
    return log.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias(N), F.sum("reply_size").alias(BYTES)
    )


def as_summary_rows(log: DataFrame) -> DataFrame:
    """Every request as a summary row of its own, for :func:`merge_summaries` to add up.

    Grouping requests beforehand would shuffle them twice.
    """
    return log.select(*SUMMARY_KEYS, F.lit(1).cast("long").alias(N), F.col("reply_size").alias(BYTES))


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` summary rows into ``old``: counts and bytes add per group.

    Identical repeated rows of ``old`` count once; ``new`` may have any number
    of rows per group.  A NULL byte term counts as nothing and the sum is NULL
    only when all are.  Done as a union and one aggregation, which needs no join
    on NULL-able keys and absorbs hot groups in the map-side aggregate.
    """
    both = old.distinct().select(*SUMMARY_KEYS, N, BYTES).unionByName(new.select(*SUMMARY_KEYS, N, BYTES))
    return both.groupBy(*SUMMARY_KEYS).agg(F.sum(N).alias(N), F.sum(BYTES).alias(BYTES))


def rollup_expired_days(log: DataFrame, summary: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """The summary after merging in the raw rows of days before ``cutoff``."""
    return merge_summaries(summary, as_summary_rows(log.filter(F.col(DAY) < F.lit(cutoff).cast("date"))))


def _with_marks(spark: SparkSession, summary_table: str) -> DataFrame:
    """``summary_table``, given a column for the highest raw id rolled into each day if it has none."""
    if ROLLED_TO not in spark.table(summary_table).columns:
        spark.sql(f"ALTER TABLE {summary_table} ADD COLUMNS ({ROLLED_TO} BIGINT)")
    return spark.table(summary_table)


def _days_rolled(summary: DataFrame) -> DataFrame:
    """For each summary day the highest raw id it holds; null for days rolled up elsewhere."""
    return summary.groupBy(DAY).agg(F.max(ROLLED_TO).alias(ROLLED_TO))


def _row_digests(summary: DataFrame) -> DataFrame:
    """Each row's day and a 64-bit digest of the row, which is much shorter to shuffle.

    Should two different rows of a day ever share one, the day is merged without need.
    """
    nulls = [F.col(c).isNull() for c in summary.columns]
    return summary.select(DAY, F.xxhash64(*summary.columns, *nulls).alias("_digest"))


def write_rollup(spark: SparkSession, log_table: str, summary_table: str, cutoff: dt.date | str) -> list:
    """Roll the raw days before ``cutoff`` into ``summary_table``, in place.

    Every summary day records the highest raw id rolled into it, written
    together with its counts.  Only rows above that id are added, so repeating
    a roll-up changes nothing and a late row is added once.

    Rewrites only the summary's day partitions that gain rows, plus any day
    holding identical repeated rows, so the table ends with one row per group.
    The rewritten days are staged first, since a table cannot be overwritten
    while it is being read.  Returns the rewritten days.
    """
    summary = _with_marks(spark, summary_table)
    marks = _days_rolled(summary)
    raw = spark.table(log_table).filter(F.col(DAY) < F.lit(cutoff).cast("date"))
    # One row per summary day is small enough to broadcast.
    fresh = raw.join(F.broadcast(marks), DAY, "left").filter(
        F.col(ROLLED_TO).isNull() | (F.col("id") > F.col(ROLLED_TO))
    )
    reached = fresh.groupBy(DAY).agg(F.max("id").alias(ROLLED_TO))
    repeated_days = _row_digests(summary).groupBy(DAY, "_digest").count().filter(F.col("count") > 1).select(DAY)
    days = stage(
        reached.unionByName(repeated_days.join(marks, DAY)).groupBy(DAY).agg(F.max(ROLLED_TO).alias(ROLLED_TO)),
        "rollup-days",
    )
    changed = merge_summaries(summary.join(days, DAY, "left_semi"), as_summary_rows(fresh)).join(F.broadcast(days), DAY)
    staged = stage(changed, "rollup")
    overwrite_partitions(staged, summary_table, [DAY])
    rewritten = [row[DAY] for row in days.collect()]
    discard(staged, days)
    return rewritten


def _partition_days(spark: SparkSession, table: str) -> list[str]:
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [row[0].split("=", 1)[1] for row in rows]


def expire_log(spark: SparkSession, log_table: str, summary_table: str, cutoff: dt.date | str) -> list[str]:
    """Drop the raw day partitions before ``cutoff`` once the summary holds them.

    A day is dropped only when none of its raw rows has an id above the one up
    to which the day was rolled up, so neither a day that never was rolled up
    nor a row that came late can be lost.  Any such row stops the job before
    anything is dropped.  The NULL day is never dropped.
    """
    cutoff_text = str(cutoff)
    candidates = [
        day
        for day in _partition_days(spark, log_table)
        if day != "__HIVE_DEFAULT_PARTITION__" and day < cutoff_text
    ]
    if not candidates:
        return []
    highest = spark.table(log_table).filter(F.col(DAY) < F.lit(cutoff_text).cast("date")).groupBy(DAY).agg(F.max("id").alias("_highest"))
    missing = (
        highest.join(_days_rolled(_with_marks(spark, summary_table)), DAY, "left")
        .filter(F.col(ROLLED_TO).isNull() | (F.col("_highest") > F.col(ROLLED_TO)))
        .orderBy(DAY).collect()
    )
    if missing:
        raise AnalysisException(f"days with rows not rolled up yet: {', '.join(str(row[DAY]) for row in missing)}")
    for day in candidates:
        spark.sql(f"ALTER TABLE {log_table} DROP IF EXISTS PARTITION ({DAY} = DATE'{day}')")
    return candidates
