"""Combined and per-client usage reports beyond the standard 27.

Same conventions as :mod:`proxylog.operators.reports`: case-sensitive status
tests, byte-for-byte keys, NULL keys as their own groups, byte sums that skip
NULL sizes.  Each report is a single aggregation (with partial aggregation
before its shuffle) or a few of them joined on small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.functions.numeric import percent_or_zero
from proxylog.functions.status import (
    AUTH_CHALLENGE_CODE,
    FORBIDDEN_CODE,
    is_denied,
    is_hit,
    is_miss,
    is_saved,
)
from proxylog.operators.reports import BYTES, DAY, IP, N, URL, USER, request_weights


def _sum_where(cond, column):
    return F.sum(F.when(cond, F.col(column)))


def _count_where(cond):
    return F.coalesce(F.sum(F.when(cond, F.col(N))), F.lit(0).cast("long"))


def daily_overview(log: DataFrame) -> DataFrame:
    """One dashboard row per day, the NULL day included.

    Request counts (0 when none), byte sums (NULL when no non-NULL size
    matches), and both hit ratios (0 where undefined or on the NULL day).
    """
    w = request_weights(log)
    daily = w.groupBy(DAY).agg(
        F.sum(N).alias("total_requests"),
        _count_where(is_hit()).alias("hit_requests"),
        _count_where(is_miss()).alias("miss_requests"),
        F.sum(BYTES).alias("total_traffic"),
        _sum_where(is_hit(), BYTES).alias("hit_traffic"),
        _sum_where(is_denied(), BYTES).alias("denied_traffic"),
        _sum_where(is_saved(), BYTES).alias("saved_traffic_bytes"),
    )
    known = F.col(DAY).isNotNull()
    zero = F.lit(0).cast("decimal(38,4)")
    return daily.select(
        "*",
        F.when(known, percent_or_zero(F.col("hit_requests"), F.col("total_requests")))
        .otherwise(zero)
        .alias("request_hit_ratio"),
        F.when(known, percent_or_zero(F.col("hit_traffic"), F.col("total_traffic")))
        .otherwise(zero)
        .alias("byte_hit_ratio"),
    ).orderBy(DAY)


def client_daily_activity(log: DataFrame) -> DataFrame:
    """Per day and client address: requests, bytes, hits, hit bytes, denials."""
    w = request_weights(log)
    return (
        w.groupBy(DAY, IP)
        .agg(
            F.sum(N).alias("requests"),
            F.sum(BYTES).alias("traffic"),
            _count_where(is_hit()).alias("hit_requests"),
            _sum_where(is_hit(), BYTES).alias("hit_traffic"),
            _count_where(is_denied()).alias("denied_requests"),
        )
        .orderBy(DAY, IP)
    )


def top_domains_by_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested domains of each day, ranked without gaps.

    Ties are broken by domain ascending, NULL first.  The ranking window runs
    over the per-day domain counts, never over raw rows, and Spark keeps only
    the top ``k`` of each day while ranking (a group limit below the window).
    """
    w = request_weights(log)
    counts = w.groupBy(DAY, URL).agg(F.sum(N).alias("num_requests"))
    rank = F.row_number().over(
        Window.partitionBy(DAY).orderBy(F.col("num_requests").desc(), F.col(URL).asc_nulls_first())
    )
    return (
        counts.withColumn("day_rank", rank)
        .filter(F.col("day_rank") <= k)
        .select(DAY, "day_rank", URL, "num_requests")
        .orderBy(DAY, "day_rank")
    )


def status_counts_by_day(log: DataFrame) -> DataFrame:
    """Requests and bytes per day for every cache result code."""
    w = request_weights(log)
    return (
        w.groupBy(DAY, "squid_request_status")
        .agg(F.sum(N).alias("requests"), F.sum(BYTES).alias("traffic"))
        .orderBy(DAY, "squid_request_status")
    )


def denied_requests_by_client(log: DataFrame) -> DataFrame:
    """Refused requests per client address, split by answer code.

    ``auth_challenges`` were answered 407 (authentication required) and
    ``forbidden`` 403; ``first_day`` and ``last_day`` bound the refusals.
    """
    code = F.col("http_status_code")
    return (
        log.filter(is_denied())
        .groupBy(IP)
        .agg(
            F.count(F.lit(1)).alias("denied_requests"),
            F.count(F.when(code == AUTH_CHALLENGE_CODE, 1)).alias("auth_challenges"),
            F.count(F.when(code == FORBIDDEN_CODE, 1)).alias("forbidden"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .orderBy(IP)
    )


def authenticated(log: DataFrame) -> DataFrame:
    """Rows with a known user (not NULL, not ``-``) and a known address."""
    return log.filter(
        F.col(USER).isNotNull() & (F.col(USER) != "-") & F.col(IP).isNotNull()
    )


def user_client_pairs_by_day(log: DataFrame) -> DataFrame:
    """Which authenticated users used which addresses each day, with request counts."""
    w = request_weights(authenticated(log))
    return (
        w.groupBy(DAY, USER, IP)
        .agg(F.sum(N).alias("requests"))
        .orderBy(DAY, USER, IP)
    )


def new_clients_by_day(log: DataFrame) -> DataFrame:
    """How many client addresses were seen for the first time on each day."""
    firsts = (
        log.filter(F.col(DAY).isNotNull() & F.col(IP).isNotNull())
        .groupBy(IP)
        .agg(F.min(DAY).alias(DAY))
    )
    return firsts.groupBy(DAY).agg(F.count(F.lit(1)).alias("new_clients")).orderBy(DAY)


def late_arrivals_by_day(log: DataFrame) -> DataFrame:
    """Per day, its requests that arrived after a request of a later day.

    A row is late when some row with a smaller ``id`` has a later day.  With
    ``first(D)`` the smallest id of day ``D``, a row of day ``d`` is late exactly
    when its id exceeds the smallest ``first(D)`` over days ``D > d``; and the
    latest day seen before a row grows with its id, so a day's largest lateness
    is measured at its last row.  Both need only per-day tables (one row per
    day), so the raw rows are scanned twice with map-side aggregation and never
    sorted or windowed.
    """
    rows = log.filter(F.col(DAY).isNotNull()).select("id", DAY)
    days = rows.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("id").alias("_first"),
        F.max("id").alias("_last"),
    )
    later = Window.orderBy(F.col(DAY).desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = days.withColumn("_later_first", F.min("_first").over(later))
    late = (
        rows.join(F.broadcast(bounds.select(DAY, "_later_first")), DAY)  # one row per day
        .filter(F.col("id") > F.col("_later_first"))
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("late_requests"))
    )
    # Latest day among rows with an id below each day's last id: the running
    # maximum of days ordered by their first id, probed at the last id.
    events = bounds.select(
        F.col("_first").alias("_at"), F.lit(0).alias("_probe"), F.col(DAY).alias("_seen"), F.lit(None).cast("date").alias(DAY)
    ).unionByName(
        bounds.select(
            F.col("_last").alias("_at"), F.lit(1).alias("_probe"), F.lit(None).cast("date").alias("_seen"), F.col(DAY)
        )
    )
    running = Window.orderBy("_at", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    seen = (
        events.withColumn("_max_seen", F.max("_seen").over(running))
        .filter(F.col("_probe") == 1)
        .select(DAY, "_max_seen")
    )
    return (
        bounds.join(late, DAY, "left")
        .join(seen, DAY, "left")
        .select(
            DAY,
            "requests",
            F.coalesce("late_requests", F.lit(0).cast("long")).alias("late_requests"),
            F.when(
                F.col("late_requests").isNotNull(),
                F.greatest(F.datediff("_max_seen", DAY), F.lit(0)),
            )
            .otherwise(0)
            .alias("max_days_late"),
        )
        .orderBy(DAY)
    )


def client_traffic_outlier_days(log: DataFrame, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Client days whose bytes exceed the client's mean by more than ``sigmas`` deviations.

    Daily totals per client; clients with at least ``min_days`` days; mean and
    population standard deviation over those days; only when the deviation is
    positive.  The per-client statistics come from a second aggregate over the
    daily totals and are joined back on the client key.
    """
    daily = (
        log.filter(F.col(DAY).isNotNull() & F.col(IP).isNotNull() & F.col("reply_size").isNotNull())
        .groupBy(IP, DAY)
        .agg(F.sum("reply_size").alias("total_traffic"))
    )
    stats = (
        daily.groupBy(IP)
        .agg(
            F.count(F.lit(1)).alias("_days"),
            F.avg(F.col("total_traffic").cast("double")).alias("_mean"),
            F.stddev_pop(F.col("total_traffic").cast("double")).alias("_sd"),
        )
        .filter((F.col("_days") >= min_days) & (F.col("_sd") > 0))
    )
    return (
        daily.join(stats, IP)
        .filter(F.col("total_traffic") > F.col("_mean") + sigmas * F.col("_sd"))
        .select(
            IP,
            DAY,
            "total_traffic",
            ((F.col("total_traffic") - F.col("_mean")) / F.col("_sd")).alias("z_score"),
        )
        .orderBy(IP, DAY)
    )


def daily_requests_traffic_hits(log: DataFrame) -> DataFrame:
    """Per day (the NULL day included): requests, bytes, and hits (0 when none).

    The daily request, traffic and hit reports side by side, from one scan.
    """
    w = request_weights(log)
    return (
        w.groupBy(DAY)
        .agg(
            F.sum(N).alias("total_requests"),
            F.sum(BYTES).alias("total_traffic"),
            _count_where(is_hit()).alias("hit_requests"),
        )
        .orderBy(DAY)
    )


def requests_by_hour(log: DataFrame) -> DataFrame:
    """Requests, bytes and hits per day and hour of day, for capacity planning.

    The hour is taken from the stored ``date_time`` (the zone of ingest); rows
    without a time form the NULL hour of their day.
    """
    w = request_weights(log)
    hour = F.substring("date_time", 1, 2).cast("int")
    return (
        w.groupBy(DAY, hour.alias("hour"))
        .agg(
            F.sum(N).alias("requests"),
            F.sum(BYTES).alias("traffic"),
            _count_where(is_hit()).alias("hit_requests"),
        )
        .orderBy(DAY, "hour")
    )


def status_mix_by_client(log: DataFrame) -> DataFrame:
    """Requests and bytes per client address and cache result code.

    Shows clients that bypass the cache.  NULL addresses and codes form groups,
    and codes compare byte for byte; ``traffic`` is NULL when every size is.
    """
    return (
        log.groupBy(IP, "squid_request_status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("reply_size").alias("traffic"))
        .orderBy(IP, "squid_request_status")
    )
