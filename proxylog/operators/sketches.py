"""Distinct users and response times of days whose raw rows are gone.

Neither can be added up from daily figures.  Before a day's rows are deleted it
is therefore summarised by two sketches of bounded size, which can be merged:
HyperLogLog for the distinct users and KLL for the quantiles of response times.
Weeks are reported from the sketches of their expired days and of the rows still
there, so that an estimate's error stays the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.operators.maintenance import ROLLED_TO
from proxylog.operators.reports import DAY, USER
from proxylog.sources.sinks import overwrite_partitions
from proxylog.sources.storage import discard, stage
from proxylog.sources.tables import current_table

#: Log2 of the user sketch's registers (a standard error of 0.6 %), and the size of the time sketch (0.2 % of ranks).
USER_REGISTERS = 14
TIME_ITEMS = 1600
SKETCH_SCHEMA = f"requests long, users binary, times binary, {ROLLED_TO} long, {DAY} date"


def sketch_days(log: DataFrame) -> DataFrame:
    """``requests``, ``users``, ``times`` and the highest id of every day of ``log``, the null day left out.

    Users are all names but null and ``-``.
    """
    known = F.when(F.col(USER) != "-", F.col(USER))
    return log.filter(F.col(DAY).isNotNull()).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg(known, USER_REGISTERS).alias("users"),
        F.kll_sketch_agg_bigint(F.col("response_time").cast("long"), TIME_ITEMS).alias("times"),
        F.max("id").alias(ROLLED_TO),
    )


def _merged(sketches: DataFrame, key: str | Column) -> DataFrame:
    return sketches.groupBy(key).agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_bigint("times", TIME_ITEMS).alias("times"), F.max(ROLLED_TO).alias(ROLLED_TO),
    )


def write_sketches(spark: SparkSession, log_table: str, sketch_table: str, cutoff: dt.date | str) -> None:
    """Add the raw rows of days before ``cutoff`` to the days' sketches in ``sketch_table``.

    A day remembers the highest id in its sketches, so rows are added once, late
    ones included, and repeating the call changes nothing.  Creates the table when
    missing.  Afterwards :func:`~proxylog.operators.maintenance.expire_log` may delete the rows.
    """
    if not spark.catalog.tableExists(sketch_table):
        spark.createDataFrame([], SKETCH_SCHEMA).write.partitionBy(DAY).saveAsTable(sketch_table)
    stored = current_table(spark, sketch_table)
    marks = stored.select(DAY, F.col(ROLLED_TO).alias("_upto"))
    raw = current_table(spark, log_table).filter(F.col(DAY) < F.lit(cutoff).cast("date"))
    # One row per expired day is small enough to broadcast.
    fresh = raw.join(F.broadcast(marks), DAY, "left").filter(F.col("_upto").isNull() | (F.col("id") > F.col("_upto")))
    added = stage(sketch_days(fresh), "day-sketches")
    changed = stage(_merged(stored.join(added.select(DAY), DAY, "left_semi").unionByName(added), DAY), "merged-sketches")
    if not changed.isEmpty():
        overwrite_partitions(changed, sketch_table, [DAY])
    discard(added, changed)


def weekly_users_and_latency(log: DataFrame, sketches: DataFrame) -> DataFrame:
    """Requests, distinct users and response-time quantiles per week, from Monday on.

    ``log`` has the raw rows that are left, ``sketches`` the expired days.
    ``requests`` is exact; the others are estimates, except in small weeks.  ``p50``,
    ``p95`` and ``p99`` occur in the week and are null when it has no response time.
    """
    columns = [DAY, "requests", "users", "times", ROLLED_TO]
    days = sketches.select(*columns).unionByName(sketch_days(log).select(*columns))
    some = F.kll_sketch_get_n_bigint("times") > 0
    quantile = lambda q: F.when(some, F.kll_sketch_get_quantile_bigint("times", F.lit(q))).cast("int")
    return _merged(days, F.trunc(DAY, "week").alias("week_start")).select(
        "week_start", "requests", F.hll_sketch_estimate("users").cast("double").alias("est_users"),
        quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99"),
    )
