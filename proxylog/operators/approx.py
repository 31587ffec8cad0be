"""Approximate distinct counts, quantiles and heavy hitters, in bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged across tasks, instead of shuffling every distinct
  value.  A relative standard deviation of 1% keeps estimates well inside 5%.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Distinct domains per client use sketches that are small while they hold little
  (``hll_sketch_agg``), as there are many clients.
* Heavy domains use Spark's frequent-items sketch (``approx_top_k``), whose size
  is fixed whatever the number of domains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylog.operators.reports import DAY, IP, URL, USER

DISTINCT_RSD = 0.01


def approx_clients_per_day(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct client addresses per day."""
    return (
        log.filter(F.col(DAY).isNotNull() & F.col(IP).isNotNull())
        .groupBy(DAY)
        .agg(F.approx_count_distinct(IP, rsd).cast("double").alias("est"))
        .orderBy(DAY)
    )


def approx_users_per_day(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authenticated users (not ``-``) per day."""
    return (
        log.filter(F.col(DAY).isNotNull() & F.col(USER).isNotNull() & (F.col(USER) != "-"))
        .groupBy(DAY)
        .agg(F.approx_count_distinct(USER, rsd).cast("double").alias("est"))
        .orderBy(DAY)
    )


def approx_domains_per_client(log: DataFrame, buckets_log2: int = 14) -> DataFrame:
    """Estimated distinct domains each client address visited.

    Sketches start as short lists and grow with what they hold, so the many
    clients with few domains cost little.
    """
    return (
        log.filter(F.col(IP).isNotNull() & F.col(URL).isNotNull())
        .groupBy(IP)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(URL, buckets_log2)).cast("double").alias("est"))
        .orderBy(IP)
    )


def approx_response_time_quantiles_by_day(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile response time per day, and exact request counts.

    Each quantile is a value occurring that day whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (
        log.filter(F.col(DAY).isNotNull() & F.col("response_time").isNotNull())
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            DAY,
            "requests",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy(DAY)
    )


def approx_heavy_domains(log: DataFrame, share: float = 0.01, tracked: int = 16384) -> DataFrame:
    """Domains taking at least ``share`` of all requests, with estimated counts.

    One pass: a frequent-items sketch of at most ``tracked`` domains per task,
    merged across tasks, beside the exact row count.  Estimates are never below
    the true count, so no heavy domain is missed, and exceed it by a few
    ``tracked``-ths of all requests at most.  NULL is a domain.
    """
    most = math.ceil(2 / share)
    top = log.agg(F.expr(f"approx_top_k({URL}, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    return (
        top.select("_n", F.explode("_top").alias("_domain"))
        .select(F.col("_domain.item").alias(URL), F.col("_domain.count").cast("double").alias("est"), "_n")
        .filter(F.col("est") >= F.col("_n") * share)
        .select(URL, "est")
        .orderBy(F.col("est").desc(), F.col(URL).asc_nulls_first())
    )


def response_time_by_domain(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail response times per domain, to find slow upstream sites.

    One row per domain (NULL is a domain) with its exact request count and the
    approximate 50th, 95th and 99th percentile of ``response_time`` (ranks
    within ``n / accuracy``), slowest median first.  Each domain keeps one
    bounded quantile sketch, merged across tasks, so a domain holding a large
    share of all requests costs no more memory than any other.
    """
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (
        log.filter(F.col("response_time").isNotNull())
        .groupBy(URL)
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            URL,
            "requests",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy(F.col("p50").desc(), F.col(URL).asc_nulls_first())
    )
