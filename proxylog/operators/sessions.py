"""Reports on how each client's requests follow each other in time.

One client may hold a large share of all requests, so none of these orders a
client's raw rows in one task: rows are first reduced within slices of time,
and only the slices of a client are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.operators.reports import IP, URL

TIME = "time_since_epoch"
#: Seconds in one slice when looking for neighbouring contacts.
CONTACT_SLICE = 3600


def client_sessions(log: DataFrame, gap: int = 1800) -> DataFrame:
    """Browsing sessions: a client's requests with at most ``gap`` seconds between them.

    Per session its first and last time, requests, bytes and distinct domains.
    Requests within one slice of ``gap`` seconds always share a session, so
    sessions are runs of slices.  Rows without an address or time are left out.
    """
    slices = [IP, "_slice"]
    known = log.filter(F.col(IP).isNotNull() & F.col(TIME).isNotNull())
    by_domain = (
        known.groupBy(IP, F.floor(F.col(TIME) / gap).alias("_slice"), URL)
        .agg(
            F.min(TIME).alias("_first"),
            F.max(TIME).alias("_last"),
            F.count(F.lit(1)).alias("_requests"),
            F.sum("reply_size").alias("_traffic"),
        )
    )
    in_order = Window.partitionBy(IP).orderBy("_slice")
    continues = F.col("_first") - F.lag("_last").over(in_order) <= gap
    sessions = (
        by_domain.groupBy(*slices).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .withColumn("_opens", F.when(continues, F.lit(None)).otherwise(F.col("_first")))
        .withColumn("session_start", F.last("_opens", ignorenulls=True).over(in_order))
        .select(*slices, "session_start")
    )
    return (
        by_domain.join(sessions, slices)
        .groupBy(IP, "session_start", URL)
        .agg(F.max("_last").alias("_last"), F.sum("_requests").alias("_requests"), F.sum("_traffic").alias("_traffic"))
        .groupBy(IP, "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            F.sum("_requests").alias("requests"),
            F.sum("_traffic").alias("traffic"),
            F.count(URL).alias("domains"),
        )
    )


def regular_contacts(log: DataFrame, min_contacts: int = 10) -> DataFrame:
    """How evenly spaced each client's requests to each domain are.

    Software that calls home does so at steady intervals.  ``irregularity`` is
    the standard deviation of the intervals between distinct request times,
    divided by their mean: 0 is perfectly steady.  Pairs with fewer than
    ``min_contacts`` times, and rows without address, domain or time, are left
    out.
    """
    pair = [IP, URL]
    times = (
        log.select(*pair, TIME).dropna().distinct()
        .withColumn("_slice", F.floor(F.col(TIME) / CONTACT_SLICE))
    )
    in_slice = Window.partitionBy(*pair, "_slice").orderBy(TIME)
    within = times.select(*pair, (F.col(TIME) - F.lag(TIME).over(in_slice)).alias("_interval"))
    in_order = Window.partitionBy(*pair).orderBy("_slice")
    between = (
        times.groupBy(*pair, "_slice").agg(F.min(TIME).alias("_first"), F.max(TIME).alias("_last"))
        .select(*pair, (F.col("_first") - F.lag("_last").over(in_order)).alias("_interval"))
    )
    interval = F.col("_interval").cast("double")
    return (
        within.unionByName(between).filter(F.col("_interval").isNotNull())
        .groupBy(*pair)
        .agg(
            (F.count(F.lit(1)) + 1).alias("contacts"),
            F.avg(interval).alias("mean_interval"),
            F.stddev_pop(interval).alias("_deviation"),
        )
        .filter(F.col("contacts") >= min_contacts)
        .select(*pair, "contacts", "mean_interval", (F.col("_deviation") / F.col("mean_interval")).alias("irregularity"))
    )
