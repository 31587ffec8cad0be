"""Runnable jobs: each takes a session and a folder of tables.

Every job reads the tables it needs from ``tables_dir`` (see
:mod:`proxylog.sources.tables`) and returns its result as a DataFrame without
collecting it, so a scheduler can write it anywhere or chain it further.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.operators import activity as A
from proxylog.operators import approx as X
from proxylog.operators import capacity as CA
from proxylog.operators import fetches as FE
from proxylog.operators import graph as G
from proxylog.operators import jumps as J
from proxylog.operators import maintenance as M
from proxylog.operators import models as ML
from proxylog.operators import moments as MO
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.operators import sessions as SE
from proxylog.operators.parse import parse_log
from proxylog.operators.pseudonyms import pseudonymize
from proxylog.plans import history as H
from proxylog.plans.ingest import quarantine_lines, reconcile_lines
from proxylog.plans import search
from proxylog.plans.publish import publish_reports as publish
from proxylog.sources import schema as S
from proxylog.sources.sinks import append_log, work_database
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import read_access_log, read_log_lines, read_table

#: Names the secret behind the pseudonyms of shared logs.
SECRET_SETTING = "PROXYLOG_SECRET"

Job = Callable[[SparkSession, str], DataFrame]


def _over_access_log(report: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(read_access_log(spark, tables_dir))

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = f"{report.__doc__}\n\nRuns over the ``access_log`` table of ``tables_dir``."
    return job


last_100_queries = _over_access_log(R.last_100_queries)
cache_clients_by_day_ipaddr = _over_access_log(R.cache_clients_by_day_ipaddr)
cache_clients_by_day_username = _over_access_log(R.cache_clients_by_day_username)
requests_by_day = _over_access_log(R.requests_by_day)
total_traffic_by_day = _over_access_log(R.total_traffic_by_day)
hit_requests_by_day = _over_access_log(R.hit_requests_by_day)
miss_requests_by_day = _over_access_log(R.miss_requests_by_day)
hit_traffic_by_day = _over_access_log(R.hit_traffic_by_day)
denied_traffic_by_day = _over_access_log(R.denied_traffic_by_day)
denied_or_hit_traffic_by_day = _over_access_log(R.denied_or_hit_traffic_by_day)
total_traffic_by_day_by_client_ipaddr = _over_access_log(R.total_traffic_by_day_by_client_ipaddr)
total_traffic_by_day_by_client_username = _over_access_log(
    R.total_traffic_by_day_by_client_username
)
hit_traffic_by_day_by_client_ipaddr = _over_access_log(R.hit_traffic_by_day_by_client_ipaddr)
hit_requests_by_day_by_client_ipaddr = _over_access_log(R.hit_requests_by_day_by_client_ipaddr)
hit_traffic_by_day_by_client_username = _over_access_log(R.hit_traffic_by_day_by_client_username)
hit_requests_by_day_by_client_username = _over_access_log(
    R.hit_requests_by_day_by_client_username
)
hit_ratios_by_day_unfilled = _over_access_log(R._hit_ratios_by_day)
_hit_ratios_by_day = hit_ratios_by_day_unfilled
hit_ratios_by_day = _over_access_log(R.hit_ratios_by_day)
hit_ratios_by_day_by_client_ipaddr_unfilled = _over_access_log(
    R._hit_ratios_by_day_by_client_ipaddr
)
hit_ratios_by_day_by_client_ipaddr = _over_access_log(R.hit_ratios_by_day_by_client_ipaddr)
_hit_ratios_by_day_by_client_ipaddr = hit_ratios_by_day_by_client_ipaddr_unfilled
hit_ratios_by_day_by_client_username_unfilled = _over_access_log(
    R._hit_ratios_by_day_by_client_username
)
hit_ratios_by_day_by_client_username = _over_access_log(R.hit_ratios_by_day_by_client_username)
_hit_ratios_by_day_by_client_username = hit_ratios_by_day_by_client_username_unfilled
traffic_savings_by_day = _over_access_log(R.traffic_savings_by_day)
most_requested_domains = _over_access_log(R.most_requested_domains)
highest_traffic_domains = _over_access_log(R.highest_traffic_domains)
most_requested_domains_by_day = _over_access_log(R.most_requested_domains_by_day)
highest_traffic_domains_by_day = _over_access_log(R.highest_traffic_domains_by_day)


def hit_ratios_by_day_one_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-address hit ratios for each day's lowest client address only.

    The shape of a per-address report grouped by day alone: one row per day
    that has a known address, 0 where a ratio is undefined.
    """
    return R.hit_ratios_by_day_by_client_ipaddr(read_access_log(spark, tables_dir), one_per_day=True)


# ------------------------------------------------------------ raw lines


def parse_log_lines(spark: SparkSession, tables_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    """The raw lines of ``log_lines`` as typed request rows, days local to ``tz``.

    Writes nothing; ids run from 1 in arrival order.
    """
    return parse_log(read_log_lines(spark, tables_dir), tz=tz)


def request_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted line's URL beside the domain the log stores for it."""
    return P.request_domains(read_log_lines(spark, tables_dir))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the request lines ingest refuses, with the reason, to their own table; return it."""
    return quarantine_lines(spark, read_log_lines(spark, tables_dir), f"{work_database(spark)}.quarantine")


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: lines, redelivered copies, ignored, rejected and accepted lines."""
    return reconcile_lines(read_log_lines(spark, tables_dir))


# -------------------------------------------------------------- checks


def check_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether ``access_log`` has each column ingest writes (schema only)."""
    return S.check_log_table(read_access_log(spark, tables_dir))


def drop_auth_challenges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the requests left after removing authentication challenges."""
    return M.drop_auth_challenges(read_access_log(spark, tables_dir)).select("id")


# ------------------------------------------------------- more reports


daily_overview = _over_access_log(A.daily_overview)
client_daily_activity = _over_access_log(A.client_daily_activity)
top_domains_by_day = _over_access_log(A.top_domains_by_day)
status_counts_by_day = _over_access_log(A.status_counts_by_day)
denied_requests_by_client = _over_access_log(A.denied_requests_by_client)
user_client_pairs_by_day = _over_access_log(A.user_client_pairs_by_day)
new_clients_by_day = _over_access_log(A.new_clients_by_day)
late_arrivals_by_day = _over_access_log(A.late_arrivals_by_day)
client_traffic_outlier_days = _over_access_log(A.client_traffic_outlier_days)
status_mix_by_client = _over_access_log(A.status_mix_by_client)
requests_by_hour = _over_access_log(A.requests_by_hour)
client_sessions = _over_access_log(SE.client_sessions)
regular_contacts = _over_access_log(SE.regular_contacts)
domain_jumps = _over_access_log(J.domain_jumps)
likely_users = _over_access_log(MO.likely_users)
peak_parallel_requests_by_day = _over_access_log(MO.peak_parallel_requests_by_day)
user_address_groups = _over_access_log(G.user_address_groups)
approx_clients_per_day = _over_access_log(X.approx_clients_per_day)
approx_users_per_day = _over_access_log(X.approx_users_per_day)
approx_domains_per_client = _over_access_log(X.approx_domains_per_client)
approx_heavy_domains = _over_access_log(X.approx_heavy_domains)
approx_response_time_quantiles_by_day = _over_access_log(X.approx_response_time_quantiles_by_day)
response_time_by_domain = _over_access_log(X.response_time_by_domain)


def refetched_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs each proxy fetched more than once, from the raw lines of ``log_lines``."""
    return FE.refetched_urls(read_log_lines(spark, tables_dir))


def cache_size_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests each proxy would serve from caches of 10 MB to 10 GB, from the raw lines of ``log_lines``."""
    return CA.cache_size_curve(read_log_lines(spark, tables_dir))


def pseudonymize_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of ``access_log`` without client, user or credential names; return it.

    The secret comes from the argument or from the environment variable
    ``PROXYLOG_SECRET``.  Without either a fresh one is drawn and forgotten, so
    the pseudonyms match no other copy.
    """
    secret = secret or os.environ.get(SECRET_SETTING) or secrets.token_hex(32)
    table = f"{work_database(spark)}.access_log_pseudonyms"
    append_log(pseudonymize(read_access_log(spark, tables_dir), secret), table)
    return spark.table(table).select(*S.ACCESS_LOG_COLUMNS)


def find_requests(spark: SparkSession, tables_dir: str, client: str | None = None, domain: str | None = None) -> DataFrame:
    """Write a copy of ``access_log`` for searches; return all requests of ``client`` or to ``domain``.

    Without either, those of the latest request that has both.
    """
    log = read_access_log(spark, tables_dir)
    if client is None and domain is None:
        latest = log.select("id", R.IP, R.URL).dropna().orderBy(F.desc("id")).first()
        client, domain = (latest[R.IP], latest[R.URL]) if latest else (None, None)
    table = f"{work_database(spark)}.access_log_search"
    search.write_search_copy(log, table)
    return search.find_requests(spark, table, client, domain)


def reports_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests, bytes and hits over the summary history and the raw log."""
    return H.reports_with_history(
        read_access_log(spark, tables_dir), read_table(spark, tables_dir, "log_summary")
    )


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register all 27 reports over ``access_log`` and write each out.

    Reports go to a new folder under the shared checkpoint folder; returns
    each report's name and row count.
    """
    out_dir = scratch_path(spark, "published-reports")
    return publish(spark, read_access_log(spark, tables_dir), out_dir)


# ------------------------------------------------------------- models


client_usage_clusters = _over_access_log(ML.client_usage_clusters)
hit_likelihood_model = _over_access_log(ML.hit_likelihood_model)
client_daily_anomaly_model = _over_access_log(ML.client_daily_anomaly_model)


def daily_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily requests and bytes, fitted on summary and raw days."""
    history = H.with_history(read_access_log(spark, tables_dir), read_table(spark, tables_dir, "log_summary"))
    return ML.daily_traffic_forecast(history)
