"""Cache sizes against a plain simulation, and totals over groups of any size."""

from __future__ import annotations

import random
from collections import OrderedDict, defaultdict

import pytest
from pyspark.sql import functions as F

from proxylog.operators import capacity as C


def _simulated_hits(requests, capacity):
    """Hits per proxy of a cache that keeps what was requested last."""
    largest, stacks, hits = defaultdict(int), defaultdict(OrderedDict), defaultdict(int)
    for proxy, url, size in requests:
        largest[proxy, url] = max(largest[proxy, url], size)
    for proxy, url, _ in requests:
        stack = stacks[proxy]
        if url in stack:
            needed = 0
            for other in reversed(stack):
                needed += largest[proxy, other]
                if other == url:
                    break
            hits[proxy] += needed <= capacity * C.MEGABYTE
            stack.move_to_end(url)
        stack[url] = True
    return hits


@pytest.mark.parametrize("slice_bits", [4, 16])
def test_curve_equals_a_simulation(spark, monkeypatch, slice_bits):
    # Made up for the test: two proxies, one URL with a third of all requests, and lines that do not count.
    monkeypatch.setattr(C, "SLICE_BITS", slice_bits)
    chance, rows, requests = random.Random(8), [], []
    for proxy in ("a", "b"):
        for n in range(1, 301):
            url = f"http://h/{0 if chance.random() < 0.33 else int(chance.paretovariate(0.6))}"
            size = chance.randrange(3 * C.MEGABYTE)
            status, method = chance.choice(["TCP_MISS"] * 8 + ["TCP_DENIED", "TCP_HIT"]), chance.choice(["GET"] * 9 + ["POST"])
            rows.append((f"{proxy}/s{n // 100}", n, f"L1704067200.000 1 c {status} 200 {size} {method} {url} - DIRECT - -"))
            if method == "GET" and status != "TCP_DENIED":
                requests.append((proxy, url, size))
    lines = spark.createDataFrame(rows + rows[:50], "log_file string, line_no long, value string")
    got = C.cache_size_curve(lines, [3, 10, 40, 1000]).collect()
    assert len(got) == 8
    for r in got:
        assert r.requests == sum(p == r.proxy for p, *_ in requests)
        assert r.hits == _simulated_hits(requests, r.capacity_mb)[r.proxy]
    assert C.cache_size_curve(lines.limit(0)).count() == 0


def test_running_totals_cross_partitions(spark):
    rows = spark.range(0, 5000, 1, 8).select((F.col("id") % 7 == 3).cast("int").alias("g"), (-F.col("id")).alias("o"), F.col("id").alias("v"))
    got = C.running_totals(rows, ["g"], "o", {"total": F.col("v")}).collect()
    for g in (0, 1):
        total = 0
        for r in sorted((r for r in got if r.g == g), key=lambda r: r.o):
            assert r.total == total
            total += r.v
