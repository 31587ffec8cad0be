"""The standard reports on a hand-made log with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_LINES, by_key, line_frame
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.sources.schema import ACCESS_LOG_SCHEMA

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def log(spark):
    return P.parse_log(line_frame(spark, GOLDEN_LINES)).cache()


def values(df, key, column):
    return {k: v[column] for k, v in by_key(df, key).items()}


def test_daily_totals(log):
    assert values(R.requests_by_day(log), "date_day", "total_requests") == {D1: 6, D2: 1, D3: 1, D4: 1}
    assert values(R.total_traffic_by_day(log), "date_day", "total_traffic") == {D1: 8600, D2: 2048, D3: 0, D4: 0}
    assert values(R.hit_requests_by_day(log), "date_day", "hit_requests") == {D1: 2, D4: 1}
    assert values(R.miss_requests_by_day(log), "date_day", "miss_requests") == {D1: 2, D2: 1}
    assert values(R.hit_traffic_by_day(log), "date_day", "hit_traffic") == {D1: 1032, D4: 0}
    assert values(R.denied_traffic_by_day(log), "date_day", "denied_traffic") == {D1: 512, D3: 0}
    assert values(R.denied_or_hit_traffic_by_day(log), "date_day", "saved_traffic_bytes") == {
        D1: 1544,
        D3: 0,
        D4: 0,
    }


def test_day_ratios_null_and_zero(log):
    raw = by_key(R._hit_ratios_by_day(log), "date_day")
    assert raw[D1]["request_hit_ratio"] == Decimal("33.3333")
    assert raw[D1]["byte_hit_ratio"] == Decimal("12.0000")
    assert raw[D2]["request_hit_ratio"] is None and raw[D3]["byte_hit_ratio"] is None
    assert raw[D4]["request_hit_ratio"] == Decimal("100.0000") and raw[D4]["byte_hit_ratio"] is None
    filled = by_key(R.hit_ratios_by_day(log), "date_day")
    assert filled[D2]["request_hit_ratio"] == 0 and filled[D4]["byte_hit_ratio"] == 0
    assert filled[D4]["request_hit_ratio"] == Decimal("100.0000")


def test_savings_drop_days_without_savings(log):
    rows = by_key(R.traffic_savings_by_day(log), "date_day")
    assert set(rows) == {D1, D3, D4}
    assert rows[D1]["saved_bytes_percent"] == Decimal("17.9535")
    assert rows[D3]["saved_bytes_percent"] is None


def test_client_ratios_use_the_days_totals(log):
    day1 = log.filter(F.col("date_day") == D1)
    ip = {r.client_src_ip_addr: r for r in R._hit_ratios_by_day_by_client_ipaddr(day1).collect()}
    assert (ip["10.0.0.1"].request_hit_ratio, ip["10.0.0.1"].byte_hit_ratio) == (
        Decimal("16.6667"),
        Decimal("11.6279"),
    )
    assert ip["10.0.0.2"].byte_hit_ratio == Decimal("0.3721")
    assert ip["10.0.0.3"].request_hit_ratio is None
    users = {r.username: r for r in R.hit_ratios_by_day_by_client_username(day1).collect()}
    assert users["-"].request_hit_ratio == 0
    assert users["bob"].byte_hit_ratio == Decimal("0.3721")
    assert values(R.total_traffic_by_day_by_client_ipaddr(day1), "client_src_ip_addr", "total_traffic") == {
        "10.0.0.1": 4000,
        "10.0.0.2": 544,
        "10.0.0.3": 4056,
    }
    assert values(R.total_traffic_by_day_by_client_username(day1), "username", "total_traffic") == {
        "alice": 4000,
        "bob": 32,
        "carol": 4056,
        "-": 512,
    }


def test_one_client_per_day(log):
    rows = R.hit_ratios_by_day_by_client_ipaddr(log, one_per_day=True).collect()
    assert [(r.date_day, r.client_src_ip_addr) for r in rows] == [
        (D1, "10.0.0.1"),
        (D2, "10.0.0.1"),
        (D3, "10.0.0.2"),
        (D4, "10.0.0.1"),
    ]
    every = {(r.date_day, r.client_src_ip_addr): r for r in R.hit_ratios_by_day_by_client_ipaddr(log).collect()}
    assert all(r == every[r.date_day, r.client_src_ip_addr] for r in rows)


def test_domains_with_exact_half_up_rounding(log):
    rows = R.highest_traffic_domains(log).collect()
    assert [(r.request_url, r.traffic_bytes, r.traffic_kb, r.traffic_mb) for r in rows] == [
        ("a.example", 6104, Decimal("5.9609"), Decimal("0.0058")),
        ("c.example", 4000, Decimal("3.9063"), Decimal("0.0038")),
        ("b.example:8080", 544, Decimal("0.5313"), Decimal("0.0005")),
        (None, 0, Decimal("0.0000"), Decimal("0.0000")),
    ]
    counts = values(R.most_requested_domains(log), "request_url", "num_requests")
    assert counts == {"a.example": 5, "c.example": 1, "b.example:8080": 2, None: 1}
    assert R.most_requested_domains_by_day(log).count() == 0
    assert R.highest_traffic_domains_by_day(log).count() == 0


def test_thresholds_are_strict(spark):
    # Made up for the test: 100 requests of 50,000 bytes and 102 of 1 byte.
    rows = [(i, dt.date(2024, 1, 1), "a" if i <= 100 else "b", 50_000 if i <= 100 else 1) for i in range(1, 203)]
    frame = spark.createDataFrame(rows, "id long, date_day date, request_url string, reply_size long")
    by_day = R.most_requested_domains_by_day(frame).collect()
    assert [(r.request_url, r.num_requests) for r in by_day] == [("b", 102)]
    bytes_by_day = R.highest_traffic_domains_by_day(frame, more_than=5_000_000).collect()
    assert bytes_by_day == []
    bigger = R.highest_traffic_domains_by_day(frame, more_than=4_999_999).collect()
    assert [r.request_url for r in bigger] == ["a"]


def test_latest_arrivals_by_id(spark, log):
    late = log.unionByName(
        log.filter("id = 1").withColumn("id", F.lit(100).cast("long"))
    )
    first = R.last_100_queries(late).first()
    assert first.id == 100 and first.date_day == D1
    assert R.last_100_queries(log, k=3).count() == 3


def test_null_keys_and_case(spark):
    # Made up for the test: a NULL day, a NULL user and two spellings of one name.
    rows = [
        (1, None, "Bob", "TCP_HIT", 10),
        (2, dt.date(2024, 1, 1), "bob", "tcp_hit", 20),
        (3, dt.date(2024, 1, 1), None, "TCP_HIT", 30),
    ]
    frame = spark.createDataFrame(
        rows, "id long, date_day date, username string, squid_request_status string, reply_size long"
    ).withColumn("client_src_ip_addr", F.col("username"))
    assert R.cache_clients_by_day_username(frame).count() == 3
    ratios = R._hit_ratios_by_day_by_client_username(frame).collect()
    assert all(r.request_hit_ratio is None for r in ratios if r.date_day is None or r.username is None)
    day_null = [r for r in R._hit_ratios_by_day(frame).collect() if r.date_day is None][0]
    assert day_null.request_hit_ratio is None
    assert [r.date_day for r in R.traffic_savings_by_day(frame).collect()] == [dt.date(2024, 1, 1)]
    assert values(R.hit_requests_by_day(frame), "date_day", "hit_requests") == {None: 1, dt.date(2024, 1, 1): 1}


def test_empty_log_keeps_schemas(spark):
    empty = spark.createDataFrame([], ACCESS_LOG_SCHEMA)
    for name, report in R.REPORTS.items():
        out = report(empty)
        assert out.count() == 0, name
        assert out.columns, name
