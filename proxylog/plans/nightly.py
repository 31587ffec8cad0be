"""The nightly maintenance of the request table and its summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.operators.maintenance import expire_log, write_rollup
from proxylog.operators.reports import BYTES, DAY, N
from proxylog.plans.ingest import ingest_log_lines


def nightly_cycle(
    spark: SparkSession,
    lines: DataFrame | None,
    log_table: str,
    summary_table: str,
    quarantine_table: str,
    cutoff: dt.date | str,
) -> None:
    """Ingest new lines, roll days before ``cutoff`` into the summary, delete their raw rows.

    Late lines of days already deleted are added to the summary.  Every step
    can be repeated: a night without new lines changes nothing.
    """
    if lines is not None:
        ingest_log_lines(spark, lines, log_table, quarantine_table, summary_table=summary_table)
    write_rollup(spark, log_table, summary_table, cutoff)
    expire_log(spark, log_table, summary_table, cutoff)


def requests_by_storage(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Per day, how many requests the summary and the raw table hold, and their bytes."""
    none = F.lit(0).cast("long")
    rolled = summary.select(DAY, F.col(N).alias("_rolled"), none.alias("_raw"), F.col(BYTES).alias("_bytes"))
    raw = log.select(DAY, none.alias("_rolled"), F.lit(1).cast("long").alias("_raw"), F.col("reply_size").alias("_bytes"))
    return rolled.unionByName(raw).groupBy(DAY).agg(
        F.sum("_rolled").alias("rolled_up_requests"),
        F.sum("_raw").alias("raw_requests"),
        F.sum("_bytes").alias("total_traffic"),
    )
