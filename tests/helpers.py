"""Small helpers for comparing Spark results with DuckDB and with expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("access_log", "log_lines", "log_summary", "events")


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def by_key(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


# Made up for the tests: a small proxy log with known answers (UTC days
# 2024-01-01 to 2024-01-04), followed by two other commands and four lines
# that ingest must refuse.
GOLDEN_LINES = [
    "L1704067200.000     12 10.0.0.1 TCP_HIT 200 1000 GET http://a.example/x?q=1 alice NONE - text/html",
    "L1704070800.500    340 10.0.0.1 TCP_MISS 200 3000 GET http://a.example/y alice DIRECT 192.0.2.1 text/html",
    "L1704074400.250      3 10.0.0.2 TCP_MEM_HIT 200 32 GET http://b.example:8080/ bob NONE - image/png",
    "L1704078000.000      0 10.0.0.2 TCP_DENIED 407 512 GET http://b.example:8080/ - NONE - text/html",
    "L1704081600.000   9000 10.0.0.3 TCP_MISS 200 4000 CONNECT c.example:443 carol DIRECT 192.0.2.3 -",
    "L1704153599.999      7 10.0.0.3 TCP_HIT_ABORTED 000 56 GET http://a.example/z carol NONE - -",
    "L1704153600.000     80 10.0.0.1 TCP_REFRESH_MISS 200 2048 GET http://a.example/x alice DIRECT 192.0.2.1 text/html",
    "L1704240000.000      0 10.0.0.2 TCP_DENIED 403 0 GET /local/path bob NONE - text/html",
    "L1704326400.000      1 10.0.0.1 TCP_IMS_HIT 304 0 GET http://a.example/x alice NONE - text/html",
    "R",
    "F",
    "L1704326401.000      1 10.0.0.1 TCP_HIT 200 10 GET http://a.example/x alice NONE -",
    "L1704326402.000      1 10.0.0.1 TCP_HIT 200 10 GET http://a.example/x alice NONE - text/html; charset=utf-8",
    "L1704326403.000      1 10.0.0.1 TCP_HIT/200 10 GET http://a.example/x alice NONE/- text/html",
    "L1704326404.000      1 10.0.0.1 TCP_HIT 200 - GET http://a.example/x alice NONE - text/html",
]


def line_frame(spark, lines, log_file="proxy/access-2024010100.log"):
    """Lines as a ``log_lines`` frame, numbered from 1 in one segment."""
    rows = [(log_file, i + 1, value) for i, value in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")
