"""Properties that hold whatever the data: partitioning, time zones, sums, round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import bag, rows_of
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.sources.tables import read_access_log

CHECKED = [
    "requests_by_day",
    "hit_ratios_by_day",
    "hit_ratios_by_day_by_client_ipaddr",
    "traffic_savings_by_day",
    "most_requested_domains",
    "highest_traffic_domains_by_day",
    "cache_clients_by_day_username",
]


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_access_log(spark, sf001)


def test_results_ignore_partitioning_and_session_zone(spark, log):
    base = {name: bag(rows_of(R.REPORTS[name](log))) for name in CHECKED}
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shuffled = log.repartition(11)
        for name in CHECKED:
            assert bag(rows_of(R.REPORTS[name](shuffled))) == base[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])


def test_client_totals_add_up_to_day_totals(log):
    daily = {r.date_day: r.total_traffic for r in R.total_traffic_by_day(log).collect()}
    for report in (R.total_traffic_by_day_by_client_ipaddr, R.total_traffic_by_day_by_client_username):
        summed = report(log).groupBy("date_day").agg(F.sum("total_traffic").alias("t")).collect()
        assert {r.date_day: r.t for r in summed} == daily
    hits = {r.date_day: r.hit_requests for r in R.hit_requests_by_day(log).collect()}
    per_client = R.hit_requests_by_day_by_client_ipaddr(log).groupBy("date_day").agg(F.sum("hit_requests").alias("h"))
    assert {r.date_day: r.h for r in per_client.collect()} == hits


def test_rendered_rows_parse_back(spark, log):
    # Rows with every field present render to lines that parse to the same values.
    fields = [
        "response_time", "client_src_ip_addr", "squid_request_status", "http_status_code", "reply_size",
        "request_method", "request_url", "username", "squid_hier_status", "server_ip_addr", "mime_type",
    ]
    no_blanks = [~F.col(c).cast("string").rlike(r"\s") for c in fields]
    clean = log.dropna(subset=["time_since_epoch", *fields]).filter(
        ~F.col("request_url").rlike("[/?#:]") & (F.col("request_url") != "0") & (F.col("request_url") != "")
    )
    for condition in no_blanks:
        clean = clean.filter(condition)
    lines = clean.select(
        F.lit("seg").alias("log_file"),
        F.col("id").alias("line_no"),
        F.format_string(
            "L%s %6d %s %s %s %d %s http://%s/x %s %s %s %s",
            F.col("time_since_epoch").cast("string"), *[F.col(c) for c in fields],
        ).alias("value"),
    )
    parsed = P.parse_log(lines, start_id=1)
    cols = ["time_since_epoch", "date_day", "date_time", *fields]
    want = bag(rows_of(clean.orderBy("id").select(*cols)))
    got = bag(rows_of(parsed.select(*cols)))
    assert want == got
    assert parsed.count() == clean.count() > 1000
