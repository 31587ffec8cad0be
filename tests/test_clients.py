"""Sessions, steady contacts and pseudonyms against plain versions."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_LINES, line_frame
from proxylog.operators import parse as P
from proxylog.operators.pseudonyms import pseudonymize
from proxylog.operators.sessions import client_sessions, regular_contacts


def _requests(spark, rows):
    frame = spark.createDataFrame(rows, "client_src_ip_addr string, request_url string, t double")
    return frame.select("*", F.col("t").cast("decimal(15,3)").alias("time_since_epoch"), F.lit(5).cast("long").alias("reply_size"))


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    # Made up for the test: gaps of 1800 and 1800.001 seconds, a null time and a null client.
    rows = [("a", "x", 100.0), ("a", "y", 1900.0), ("a", None, 3700.001), ("a", "x", None), (None, "x", 100.0)]
    got = client_sessions(_requests(spark, rows)).orderBy("session_start").collect()
    assert [(float(r.session_start), float(r.session_end), r.requests, r.traffic, r.domains) for r in got] == [
        (100.0, 1900.0, 2, 10, 2),
        (3700.001, 3700.001, 1, 5, 0),
    ]


def test_regular_contacts_match_a_plain_version(spark):
    # Made up for the test: one steady contact, one random one with repeats, one too rare.
    chance = random.Random(3)
    steady = [("a", "beacon", 1000.0 + 600 * i) for i in range(40)]
    loose = [("a", "news", round(chance.uniform(0, 90000), 3)) for _ in range(60)]
    rare = [("b", "news", float(i)) for i in range(9)]
    got = {r.request_url: r for r in regular_contacts(_requests(spark, steady + loose + loose[:9] + rare)).collect()}
    assert set(got) == {"beacon", "news"}
    assert got["beacon"].mean_interval == 600 and got["beacon"].irregularity == 0
    times = sorted({t for *_, t in loose})
    gaps = [b - a for a, b in zip(times, times[1:])]
    assert got["news"].contacts == len(times)
    assert got["news"].mean_interval == pytest.approx(statistics.fmean(gaps))
    assert got["news"].irregularity == pytest.approx(statistics.pstdev(gaps) / statistics.fmean(gaps))


def test_pseudonyms_are_stable_distinct_and_keep_the_rest(spark):
    # Made up for the test: a log with credentials in one domain.
    lines = GOLDEN_LINES[:6] + ["L1704067200.000 1 10.0.0.1 TCP_MISS 200 1 GET http://u:p@h.example/x 10.0.0.1 DIRECT - -"]
    log = P.parse_log(line_frame(spark, lines))
    before = {r.id: r for r in log.collect()}
    after = {r.id: r for r in pseudonymize(log, "one").collect()}
    again = {r.id: r for r in pseudonymize(log, "one").collect()}
    other = {r.id: r for r in pseudonymize(log, "two").collect()}
    assert after == again
    for column in ("client_src_ip_addr", "username"):
        pairs = {(before[i][column], after[i][column]) for i in before}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all(a == "-" or a != b for a, b in pairs)
    assert after[7].username != after[7].client_src_ip_addr != other[7].client_src_ip_addr
    assert after[4].username == "-" and after[7].request_url == "h.example"
    assert all(after[i].reply_size == before[i].reply_size for i in before)
