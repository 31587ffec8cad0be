"""Approximate reports against exact counts, and address groups against union-find."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows
from proxylog.operators import approx as X
from proxylog.operators import graph as G
from proxylog.sources.tables import read_access_log


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_access_log(spark, sf001)


def _within(est, exact, rel, floor):
    return abs(est - exact) <= max(rel * exact, floor)


def test_distinct_estimates(log, sf001):
    exact = dict(duckdb_rows(
        "SELECT date_day, COUNT(DISTINCT client_src_ip_addr) FROM access_log "
        "WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL GROUP BY 1", sf001))
    got = {r.date_day: r.est for r in X.approx_clients_per_day(log).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d], 0.05, 2) for d in exact)
    exact_users = dict(duckdb_rows(
        "SELECT date_day, COUNT(DISTINCT username) FROM access_log WHERE date_day IS NOT NULL "
        "AND username IS NOT NULL AND username <> '-' GROUP BY 1", sf001))
    users = {r.date_day: r.est for r in X.approx_users_per_day(log).collect()}
    assert set(users) == set(exact_users)
    assert all(_within(users[d], exact_users[d], 0.05, 2) for d in exact_users)
    exact_domains = dict(duckdb_rows(
        "SELECT client_src_ip_addr, COUNT(DISTINCT request_url) FROM access_log "
        "WHERE client_src_ip_addr IS NOT NULL AND request_url IS NOT NULL GROUP BY 1", sf001))
    domains = {r.client_src_ip_addr: r.est for r in X.approx_domains_per_client(log).collect()}
    assert set(domains) == set(exact_domains)
    assert all(_within(domains[c], exact_domains[c], 0.05, 1) for c in exact_domains)


def test_heavy_domains(log, sf001):
    counts = dict(duckdb_rows("SELECT request_url, COUNT(*) FROM access_log GROUP BY 1", sf001))
    n = sum(counts.values())
    got = {r.request_url: r.est for r in X.approx_heavy_domains(log).collect()}
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.005 * n:
            assert url not in got
    assert all(abs(got[u] - counts[u]) <= 0.001 * n for u in got)


def test_heavy_domains_keep_the_bound_of_a_small_sketch(spark):
    # Made up for the test: one hot domain, 500 others and NULLs over 9 tasks;
    # a sketch of 256 of them still bounds the error by 3.5 N / 256.
    rows = [("hot",)] * 3000 + [(f"d{i % 500}",) for i in range(7000)] + [(None,)] * 400
    frame = spark.createDataFrame(rows, "request_url string").repartition(9)
    got = {r.request_url: r.est for r in X.approx_heavy_domains(frame, share=0.03, tracked=256).collect()}
    n = len(rows)
    assert "hot" in got and None in got
    assert abs(got["hot"] - 3000) <= n / 51 and abs(got[None] - 400) <= n / 51
    assert all(not (isinstance(u, str) and u.startswith("d")) for u in got)


def test_quantiles(log, sf001):
    values = defaultdict(list)
    for day, rt in duckdb_rows(
        "SELECT date_day, response_time FROM access_log WHERE date_day IS NOT NULL AND response_time IS NOT NULL",
        sf001,
    ):
        values[day].append(rt)
    for r in X.approx_response_time_quantiles_by_day(log).collect():
        vals = sorted(values[r.date_day])
        n = len(vals)
        assert r.requests == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.date_day, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_response_time_by_domain(log, sf001):
    values = defaultdict(list)
    for url, rt in duckdb_rows(
        "SELECT request_url, response_time FROM access_log WHERE response_time IS NOT NULL", sf001
    ):
        values[url].append(rt)
    rows = X.response_time_by_domain(log).collect()
    assert {r.request_url for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.request_url])
        n = len(vals)
        assert r.requests == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_address_groups_match_union_find(log, sf001):
    pairs = duckdb_rows(
        "SELECT DISTINCT '0' || client_src_ip_addr, '1' || username FROM access_log "
        "WHERE username IS NOT NULL AND username <> '-' AND client_src_ip_addr IS NOT NULL",
        sf001,
    )
    roots = _union_find(pairs)
    sizes = Counter(roots.values())
    want = {
        ("address" if node[0] == "0" else "user", node[1:]): (root[1:], sizes[root])
        for node, root in roots.items()
    }
    got = {(r.node_kind, r.node): (r.group_key, r.group_size) for r in G.user_address_groups(log).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path of 300 nodes needs many label-propagation steps but few star rounds.
    names = [f"n{i:04d}" for i in range(300)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    labels = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert set(labels) == set(names)
    assert set(labels.values()) == {"n0000"}
