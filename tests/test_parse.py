"""Parsing raw lines: acceptance, rejection, domains, days and ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_LINES, line_frame
from proxylog.operators import parse as P
from proxylog.plans.ingest import reconcile_lines


@pytest.fixture(scope="module")
def golden(spark):
    return P.parse_log(line_frame(spark, GOLDEN_LINES))


def test_accepts_the_nine_requests_with_ids_in_order(golden):
    rows = golden.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 10))
    assert rows[0].time_since_epoch == Decimal("1704067200.000")
    assert rows[0].date_day == dt.date(2024, 1, 1)
    assert rows[0].date_time == "00:00:00"
    assert rows[0].response_time == 12
    assert rows[0].username == "alice"
    assert rows[0].server_ip_addr == "-"
    assert rows[5].date_day == dt.date(2024, 1, 1)
    assert rows[5].date_time == "23:59:59"
    assert rows[6].date_day == dt.date(2024, 1, 2)


def test_rejects_bad_lines_with_reasons(spark):
    rejected = P.rejected_lines(line_frame(spark, GOLDEN_LINES)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [
        (12, "field_count"),
        (13, "field_count"),
        (14, "field_count"),
        (15, "bad_number"),
    ]


def test_reconciliation_accounts_for_every_line(spark):
    lines = GOLDEN_LINES + ["", "lx", "L", "l1704067200.000 1 a b c 1 d e f g h i"]
    frame = line_frame(spark, lines)
    doubled = frame.unionByName(frame.filter(F.col("line_no") <= 3))
    row = reconcile_lines(doubled).first()
    assert row.lines == len(lines)
    assert row.redelivered == 3
    assert row.accepted == 9
    assert row.rejected == 5
    assert row.ignored == len(lines) - 14
    assert row.ignored + row.rejected + row.accepted == row.lines


@pytest.mark.parametrize(
    "url, domain",
    [
        ("http://a.example/x?q#f", "a.example"),
        ("http://a.example?x=1", "a.example"),
        ("http://a.example:8080/", "a.example:8080"),
        ("http://u:p@A.example/x", "u:p@A.example"),
        ("http://a.example/x|y", "a.example"),
        ("//b.example/x", "b.example"),
        ("a.example:443", "a.example"),
        ("10.0.0.1:443", "10.0.0.1"),
        ("[::1]:443", "["),
        ("error:invalid-request", "error"),
        ("file:///x", "file"),
        ("http://0/", "http"),
        ("/rel", None),
        ("-", None),
    ],
)
def test_url_domain(spark, url, domain):
    line = f"L1704067200.000 1 10.0.0.1 TCP_MISS 200 1 GET {url} - DIRECT - -"
    rows = P.request_domains(line_frame(spark, [line])).collect()
    assert rows[0].url == url
    assert rows[0].request_url == domain


def test_whitespace_variants_are_accepted(spark):
    # Made up for the test: tabs, trailing blanks and a carriage return all separate fields.
    lines = [
        "L1704067200.000\t12\t10.0.0.1\tTCP_HIT\t200\t1000\tGET\thttp://a.example/\talice\tNONE\t-\ttext/html",
        "L1704067200.000 12 10.0.0.1 TCP_HIT 200 1000 GET http://a.example/ alice NONE - text/html   ",
        "L1704067200.000 12 10.0.0.1 TCP_HIT 200 1000 GET http://a.example/ alice NONE - text/html\r",
    ]
    rows = P.parse_log(line_frame(spark, lines)).collect()
    assert len(rows) == 3
    assert {r.mime_type for r in rows} == {"text/html"}


def test_numbers_are_checked(spark):
    # Made up for the test: an unreadable elapsed time, a year-10000 epoch,
    # four decimals, and a reply larger than 2^31 bytes that must be kept.
    lines = [
        "L1704067200.000 n/a 10.0.0.1 TCP_HIT 200 1 GET http://a/ - NONE - -",
        "L253402300800.000 1 10.0.0.1 TCP_HIT 200 1 GET http://a/ - NONE - -",
        "L1704067200.0001 1 10.0.0.1 TCP_HIT 200 1 GET http://a/ - NONE - -",
        "L1704067200 1 10.0.0.1 TCP_HIT 200 3000000000 GET http://a/ - NONE - -",
    ]
    frame = line_frame(spark, lines)
    reasons = {r.line_no: r.reason for r in P.rejected_lines(frame).collect()}
    assert reasons == {1: "bad_number", 2: "bad_number", 3: "bad_number"}
    kept = P.parse_log(frame).first()
    assert kept.reply_size == 3_000_000_000


def test_local_day_ignores_session_zone(spark):
    # Made up for the test: 02:30 UTC on the day New York skips 02:00-03:00.
    line = "L1710037800.999 1 10.0.0.1 TCP_HIT 200 1 GET http://a/ - NONE - -"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = P.parse_log(line_frame(spark, [line])).first()
        rome = P.parse_log(line_frame(spark, GOLDEN_LINES[5:6]), tz="Europe/Rome").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.date_time == "02:30:00"
    assert row.date_day == dt.date(2024, 3, 10)
    assert rome.date_day == dt.date(2024, 1, 2)
    assert rome.date_time == "00:59:59"


def test_repeated_lines_and_keys(spark):
    # Made up for the test: one line under three keys, one key delivered twice.
    line = GOLDEN_LINES[0]
    frame = spark.createDataFrame(
        [("a", 1, line), ("a", 2, line), ("a", 1, line), ("b", 1, line)],
        "log_file string, line_no bigint, value string",
    )
    rows = P.parse_log(frame, start_id=10).orderBy("id").collect()
    assert [r.id for r in rows] == [10, 11, 12]


def test_ids_follow_arrival_order_across_partitions(spark):
    # Made up for the test: 20 segments of 59 lines, shuffled across partitions.
    lines = [
        (f"seg{f:02d}", n, f"L{1704067200 + n}.000 1 10.0.0.{f} TCP_MISS 200 {n} GET http://h{f}/ - DIRECT - -")
        for f in range(20)
        for n in range(1, 60)
    ]
    frame = spark.createDataFrame(lines, "log_file string, line_no bigint, value string").repartition(7)
    rows = P.parse_log(frame).collect()
    ordered = sorted(rows, key=lambda r: r.id)
    assert [r.id for r in ordered] == list(range(1, len(lines) + 1))
    expected = sorted(lines)
    assert [(r.client_src_ip_addr, r.reply_size) for r in ordered] == [
        (f"10.0.0.{int(f[3:])}", n) for f, n, _ in expected
    ]


def test_standalone_operators(spark):
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    rome = P.derive_day_and_time(log, "Europe/Rome")
    counts = {r.date_day.day: r["count"] for r in rome.groupBy("date_day").count().collect()}
    assert counts == {1: 5, 2: 2, 3: 1, 4: 1}
    # Made up for the test: full URLs stored before reduction.
    urls = spark.createDataFrame([("http://u:p@A.example/x",), ("a.example:443",), ("-",)], "request_url string")
    assert [r.request_url for r in P.reduce_url_to_domain(urls).collect()] == ["u:p@A.example", "a.example", None]
    keyed = spark.createDataFrame([("b", 2), ("a", 9), ("b", 1)], "log_file string, line_no long")
    ids = {(r.log_file, r.line_no): r.id for r in P.assign_arrival_id(keyed, start=5).collect()}
    assert ids == {("a", 9): 5, ("b", 1): 6, ("b", 2): 7}
