"""Reports over the whole history: rolled-up days together with raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylog.functions.status import is_hit
from proxylog.operators.reports import BYTES, DAY, N, request_weights
from proxylog.sources.schema import SUMMARY_KEYS


def with_history(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Raw rows and summary rows as one weighted frame the reports accept.

    Identical repeated summary rows count once.  A day present in both adds up.
    """
    raw = request_weights(log).select(*SUMMARY_KEYS, N, BYTES)
    return raw.unionByName(summary.distinct().select(*SUMMARY_KEYS, N, BYTES))


def reports_with_history(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Daily requests, bytes, hits and hit bytes over summary and raw days.

    Hit counts are 0 on a day without hits; byte sums skip NULLs and are NULL
    when nothing non-NULL remains.  The NULL day is its own row.
    """
    both = with_history(log, summary)
    hit = is_hit()
    return (
        both.groupBy(DAY)
        .agg(
            F.sum(N).alias("total_requests"),
            F.sum(BYTES).alias("total_traffic"),
            F.coalesce(F.sum(F.when(hit, F.col(N))), F.lit(0).cast("long")).alias("hit_requests"),
            F.sum(F.when(hit, F.col(BYTES))).alias("hit_traffic"),
        )
        .orderBy(DAY)
    )
