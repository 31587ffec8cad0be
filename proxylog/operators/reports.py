"""The 27 standard reports over the request log.

Every report is a function from a log DataFrame to a DataFrame, with the
report's own name and column names.  The log may be raw ``access_log`` rows
(each one request of ``reply_size`` bytes) or rolled-up rows carrying
``num_requests`` and ``traffic_bytes`` (see :func:`request_weights`), so the
same code reports over raw days, summarised history, or both together.

Semantics shared by all reports:

* a hit is a status ending in ``HIT``, a miss one ending in ``MISS``, a denial
  one equal to ``TCP_DENIED`` (case-sensitive; see :mod:`proxylog.functions.status`);
* keys compare byte for byte, and a NULL key is a group of its own;
* a day (or day and client) without matching rows is absent, not zero;
* byte sums skip NULL sizes and are NULL when every size is NULL;
* ratios are percentages to four places, rounded half up (exact decimals).

Physical plan: each report is one scan of the columns it needs, a partial
aggregate before the shuffle (which absorbs hot keys such as one very busy
domain), a final aggregate, and a sort of the small result.  The per-client
ratio reports join per-client rows to per-day totals; that side has one row per
day, so adaptive execution broadcasts it once its measured size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.functions.numeric import RATIO_TYPE, kilobytes, megabytes, percent
from proxylog.functions.status import is_denied, is_hit, is_miss, is_saved
from proxylog.sources.schema import ACCESS_LOG_COLUMNS

DAY = "date_day"
IP = "client_src_ip_addr"
USER = "username"
URL = "request_url"
STATUS = "squid_request_status"
N = "num_requests"
BYTES = "traffic_bytes"


# ---------------------------------------------------------------- weights


def request_weights(log: DataFrame) -> DataFrame:
    """The log with a request count and a byte total on every row.

    Raw rows weigh one request of ``reply_size`` bytes.  Rolled-up rows that
    already have ``num_requests`` and ``traffic_bytes`` keep them.
    """
    if N in log.columns:
        return log
    return log.withColumn(N, F.lit(1).cast("long")).withColumn(BYTES, F.col("reply_size"))


def _requests(where: Column | None = None) -> Column:
    """Requests, optionally only those matching ``where``; NULL when none match."""
    weight = F.col(N) if where is None else F.when(where, F.col(N))
    return F.sum(weight)


def _bytes(where: Column | None = None) -> Column:
    """Bytes of matching requests; NULL when no non-NULL size matches."""
    weight = F.col(BYTES) if where is None else F.when(where, F.col(BYTES))
    return F.sum(weight)


def _count_report(log: DataFrame, keys: list[str], where: Column | None, name: str) -> DataFrame:
    w = request_weights(log)
    if where is not None:
        w = w.filter(where)
    return w.groupBy(*keys).agg(_requests().alias(name)).orderBy(*keys)


def _bytes_report(log: DataFrame, keys: list[str], where: Column | None, name: str) -> DataFrame:
    w = request_weights(log)
    if where is not None:
        w = w.filter(where)
    return w.groupBy(*keys).agg(_bytes().alias(name)).orderBy(*keys)


# ------------------------------------------------------ recent and clients


def last_100_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently arrived requests, by ``id`` descending.

    Arrival order is ``id``, not the request time: an old request that arrived
    last comes first.  Two passes keep the full rows off the scan: a top-k over
    the ``id`` column alone finds the ``k``-th highest id, then a filter
    ``id >= that id`` is pushed into the Parquet reader, which skips every row
    group whose largest id is smaller (ids grow with arrival, so nearly all).
    Ids are unique, so the filter keeps exactly the ``k`` rows.
    """
    threshold = log.select("id").orderBy(F.col("id").desc()).limit(k).agg(F.min("id")).first()[0]
    recent = log if threshold is None else log.filter(F.col("id") >= F.lit(threshold))
    return recent.select(*ACCESS_LOG_COLUMNS).orderBy(F.col("id").desc()).limit(k)


def cache_clients_by_day_ipaddr(log: DataFrame) -> DataFrame:
    """The distinct client addresses seen on each day (listed, not counted)."""
    return log.select(DAY, IP).distinct().orderBy(DAY, IP)


def cache_clients_by_day_username(log: DataFrame) -> DataFrame:
    """The distinct user names seen on each day, ``-`` included."""
    return log.select(DAY, USER).distinct().orderBy(DAY, USER)


# ----------------------------------------------------------- daily totals


def requests_by_day(log: DataFrame) -> DataFrame:
    """Requests per day, denied ones included."""
    return _count_report(log, [DAY], None, "total_requests")


def total_traffic_by_day(log: DataFrame) -> DataFrame:
    """Bytes sent to clients per day."""
    return _bytes_report(log, [DAY], None, "total_traffic")


def hit_requests_by_day(log: DataFrame) -> DataFrame:
    """Requests served from the cache per day."""
    return _count_report(log, [DAY], is_hit(), "hit_requests")


def miss_requests_by_day(log: DataFrame) -> DataFrame:
    """Requests the cache could not serve per day."""
    return _count_report(log, [DAY], is_miss(), "miss_requests")


def hit_traffic_by_day(log: DataFrame) -> DataFrame:
    """Bytes served from the cache per day."""
    return _bytes_report(log, [DAY], is_hit(), "hit_traffic")


def denied_traffic_by_day(log: DataFrame) -> DataFrame:
    """Bytes of denied requests per day."""
    return _bytes_report(log, [DAY], is_denied(), "denied_traffic")


def denied_or_hit_traffic_by_day(log: DataFrame) -> DataFrame:
    """Bytes per day not fetched upstream: cache hits plus denied requests."""
    return _bytes_report(log, [DAY], is_saved(), "saved_traffic_bytes")


# ------------------------------------------------ daily totals per client


def total_traffic_by_day_by_client_ipaddr(log: DataFrame) -> DataFrame:
    """Bytes per day and client address."""
    return _bytes_report(log, [DAY, IP], None, "total_traffic")


def total_traffic_by_day_by_client_username(log: DataFrame) -> DataFrame:
    """Bytes per day and user name."""
    return _bytes_report(log, [DAY, USER], None, "total_traffic")


def hit_traffic_by_day_by_client_ipaddr(log: DataFrame) -> DataFrame:
    """Hit bytes per day and client address."""
    return _bytes_report(log, [DAY, IP], is_hit(), "hit_traffic")


def hit_requests_by_day_by_client_ipaddr(log: DataFrame) -> DataFrame:
    """Hits per day and client address."""
    return _count_report(log, [DAY, IP], is_hit(), "hit_requests")


def hit_traffic_by_day_by_client_username(log: DataFrame) -> DataFrame:
    """Hit bytes per day and user name."""
    return _bytes_report(log, [DAY, USER], is_hit(), "hit_traffic")


def hit_requests_by_day_by_client_username(log: DataFrame) -> DataFrame:
    """Hits per day and user name."""
    return _count_report(log, [DAY, USER], is_hit(), "hit_requests")


# ------------------------------------------------------------------ ratios


def _zero_filled(frame: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(RATIO_TYPE)
    return frame.withColumn(
        "request_hit_ratio", F.coalesce("request_hit_ratio", zero)
    ).withColumn("byte_hit_ratio", F.coalesce("byte_hit_ratio", zero))


def _hit_ratios_by_day(log: DataFrame) -> DataFrame:
    """Request and byte hit ratios per day; NULL where undefined.

    NULL on a day without hits, when a byte sum is NULL or the day's bytes are
    0, and for the NULL day (whose lookups by equality match nothing).  One
    aggregate computes the day's totals and hits together.
    """
    w = request_weights(log)
    day_known = F.col(DAY).isNotNull()
    daily = w.groupBy(DAY).agg(
        _requests().alias("_n"),
        _bytes().alias("_bytes"),
        _requests(is_hit()).alias("_hits"),
        _bytes(is_hit()).alias("_hit_bytes"),
    )
    return daily.select(
        DAY,
        F.when(day_known, percent(F.col("_hits"), F.col("_n"))).alias("request_hit_ratio"),
        F.when(day_known, percent(F.col("_hit_bytes"), F.col("_bytes"))).alias("byte_hit_ratio"),
    ).orderBy(DAY)


def hit_ratios_by_day(log: DataFrame) -> DataFrame:
    """Request and byte hit ratios per day, 0 where undefined (flagship report)."""
    return _zero_filled(_hit_ratios_by_day(log)).orderBy(DAY)


def _client_hit_ratios(log: DataFrame, client: str, one_per_day: bool) -> DataFrame:
    """Each client's hits and hit bytes as percentages of the whole day's totals.

    The denominators are the day's totals, not the client's, so a day's
    client values add up to that day's ratio (apart from rounding).  NULL where
    undefined, including a NULL day or client.
    """
    w = request_weights(log)
    per_client = w.groupBy(DAY, client).agg(
        _requests().alias("_n"),
        _bytes().alias("_bytes"),
        _requests(is_hit()).alias("_hits"),
        _bytes(is_hit()).alias("_hit_bytes"),
    )
    known = F.col(DAY).isNotNull() & F.col(client).isNotNull()
    if one_per_day:
        # The clients' own totals add up to the day's, so the log is read once.
        lowest = F.min(F.when(known, F.struct(client, "_hits", "_hit_bytes")))
        chosen = (
            per_client.groupBy(DAY)
            .agg(lowest.alias("_lowest"), F.sum("_n").alias("_day_n"), F.sum("_bytes").alias("_day_bytes"))
            .filter(F.col("_lowest").isNotNull())
            .select(DAY, "_lowest.*", "_day_n", "_day_bytes")
        )
    else:
        # Day totals straight from the log: a two-column scan whose map-side
        # aggregate leaves one row per day and task, so its shuffle is tiny and
        # adaptive execution broadcasts the result.
        daily = w.groupBy(F.col(DAY).alias("_day")).agg(
            _requests().alias("_day_n"), _bytes().alias("_day_bytes")
        )
        chosen = per_client.join(daily, per_client[DAY] == daily["_day"], "left")
    return (
        chosen.select(
            DAY,
            client,
            F.when(known, percent(F.col("_hits"), F.col("_day_n"))).alias("request_hit_ratio"),
            F.when(known, percent(F.col("_hit_bytes"), F.col("_day_bytes"))).alias(
                "byte_hit_ratio"
            ),
        )
        .orderBy(DAY, client)
    )


def _hit_ratios_by_day_by_client_ipaddr(log: DataFrame, one_per_day: bool = False) -> DataFrame:
    """Per address: its hits over the day's requests, its hit bytes over the day's bytes.

    One row per day and address.  ``one_per_day=True`` keeps only each day's
    lowest address, the shape of a grouping by day alone.
    """
    return _client_hit_ratios(log, IP, one_per_day)


def hit_ratios_by_day_by_client_ipaddr(log: DataFrame, one_per_day: bool = False) -> DataFrame:
    """:func:`_hit_ratios_by_day_by_client_ipaddr` with 0 where undefined."""
    return _zero_filled(_client_hit_ratios(log, IP, one_per_day)).orderBy(DAY, IP)


def _hit_ratios_by_day_by_client_username(log: DataFrame, one_per_day: bool = False) -> DataFrame:
    """Per user: its hits over the day's requests, its hit bytes over the day's bytes."""
    return _client_hit_ratios(log, USER, one_per_day)


def hit_ratios_by_day_by_client_username(log: DataFrame, one_per_day: bool = False) -> DataFrame:
    """:func:`_hit_ratios_by_day_by_client_username` with 0 where undefined."""
    return _zero_filled(_client_hit_ratios(log, USER, one_per_day)).orderBy(DAY, USER)


def traffic_savings_by_day(log: DataFrame) -> DataFrame:
    """Per day: total bytes, bytes saved by hits and denials, saved percentage.

    Only days with at least one hit or denial, and never the NULL day (the
    inner join of the daily total and savings reports).  No order.
    """
    w = request_weights(log)
    daily = w.groupBy(DAY).agg(
        _bytes().alias("total_traffic"),
        _bytes(is_saved()).alias("saved_traffic_bytes"),
        F.max(F.when(is_saved(), F.lit(1))).alias("_any_saved"),
    )
    return daily.filter(F.col(DAY).isNotNull() & F.col("_any_saved").isNotNull()).select(
        DAY,
        "total_traffic",
        "saved_traffic_bytes",
        percent(F.col("saved_traffic_bytes"), F.col("total_traffic")).alias(
            "saved_bytes_percent"
        ),
    )


# ----------------------------------------------------------------- domains


def most_requested_domains(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` domains with the most requests; ties by domain, NULL first."""
    w = request_weights(log)
    return (
        w.groupBy(URL)
        .agg(_requests().alias("num_requests"))
        .orderBy(F.col("num_requests").desc(), F.col(URL).asc_nulls_first())
        .limit(k)
    )


def highest_traffic_domains(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` domains that sent the most bytes, in bytes, KB and MB.

    NULL byte sums rank last; ties by domain, NULL first.
    """
    w = request_weights(log)
    return (
        w.groupBy(URL)
        .agg(_bytes().alias("traffic_bytes"))
        .orderBy(F.col("traffic_bytes").desc_nulls_last(), F.col(URL).asc_nulls_first())
        .limit(k)
        .select(
            URL,
            "traffic_bytes",
            kilobytes(F.col("traffic_bytes")).alias("traffic_kb"),
            megabytes(F.col("traffic_bytes")).alias("traffic_mb"),
        )
    )


def most_requested_domains_by_day(log: DataFrame, more_than: int = 100) -> DataFrame:
    """Per day, every domain with strictly more than ``more_than`` requests.

    A threshold, not a top-k.  By day, then requests descending.
    """
    w = request_weights(log)
    return (
        w.groupBy(DAY, URL)
        .agg(_requests().alias("num_requests"))
        .filter(F.col("num_requests") > more_than)
        .orderBy(F.col(DAY), F.col("num_requests").desc(), F.col(URL).asc_nulls_first())
    )


def highest_traffic_domains_by_day(log: DataFrame, more_than: int = 5_000_000) -> DataFrame:
    """Per day, every domain that sent strictly more than ``more_than`` bytes."""
    w = request_weights(log)
    return (
        w.groupBy(DAY, URL)
        .agg(_bytes().alias("traffic_bytes"))
        .filter(F.col("traffic_bytes") > more_than)
        .orderBy(F.col(DAY), F.col("traffic_bytes").desc(), F.col(URL).asc_nulls_first())
        .select(
            DAY,
            URL,
            "traffic_bytes",
            kilobytes(F.col("traffic_bytes")).alias("traffic_kb"),
            megabytes(F.col("traffic_bytes")).alias("traffic_mb"),
        )
    )


# The reports in the order a database would list them, each under its name.
REPORTS = {
    "last_100_queries": last_100_queries,
    "cache_clients_by_day_ipaddr": cache_clients_by_day_ipaddr,
    "cache_clients_by_day_username": cache_clients_by_day_username,
    "requests_by_day": requests_by_day,
    "total_traffic_by_day": total_traffic_by_day,
    "hit_requests_by_day": hit_requests_by_day,
    "miss_requests_by_day": miss_requests_by_day,
    "hit_traffic_by_day": hit_traffic_by_day,
    "denied_traffic_by_day": denied_traffic_by_day,
    "denied_or_hit_traffic_by_day": denied_or_hit_traffic_by_day,
    "total_traffic_by_day_by_client_ipaddr": total_traffic_by_day_by_client_ipaddr,
    "total_traffic_by_day_by_client_username": total_traffic_by_day_by_client_username,
    "hit_traffic_by_day_by_client_ipaddr": hit_traffic_by_day_by_client_ipaddr,
    "hit_requests_by_day_by_client_ipaddr": hit_requests_by_day_by_client_ipaddr,
    "hit_traffic_by_day_by_client_username": hit_traffic_by_day_by_client_username,
    "hit_requests_by_day_by_client_username": hit_requests_by_day_by_client_username,
    "_hit_ratios_by_day": _hit_ratios_by_day,
    "hit_ratios_by_day": hit_ratios_by_day,
    "_hit_ratios_by_day_by_client_ipaddr": _hit_ratios_by_day_by_client_ipaddr,
    "hit_ratios_by_day_by_client_ipaddr": hit_ratios_by_day_by_client_ipaddr,
    "_hit_ratios_by_day_by_client_username": _hit_ratios_by_day_by_client_username,
    "hit_ratios_by_day_by_client_username": hit_ratios_by_day_by_client_username,
    "traffic_savings_by_day": traffic_savings_by_day,
    "most_requested_domains": most_requested_domains,
    "highest_traffic_domains": highest_traffic_domains,
    "most_requested_domains_by_day": most_requested_domains_by_day,
    "highest_traffic_domains_by_day": highest_traffic_domains_by_day,
}
