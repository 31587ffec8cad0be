"""Sudden rises of domains, against SQL over all domains and days, and planted ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import duckdb_rows
from proxylog.operators.jumps import DOMAIN_JUMPS_SQL, domain_jumps
from proxylog.sources.tables import read_access_log


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rises_equal_those_of_trying_every_day(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    found = {r.request_url: tuple(r)[1:] for r in domain_jumps(read_access_log(spark, tables)).collect()}
    want = {r[0]: r[1:] for r in duckdb_rows(DOMAIN_JUMPS_SQL, tables)}
    assert found.keys() == want.keys() and found
    for domain, (day, *numbers, is_jump) in want.items():
        assert (found[domain][0], found[domain][-1]) == (day, is_jump), domain
        assert found[domain][1:-1] == pytest.approx(numbers, rel=1e-6, abs=1e-9)


def test_a_planted_rise_is_found_on_its_day(spark):
    # Made up for the test: a steady domain, and one that starts on the 11th day.
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rows = [(day(n), "steady.example") for n in range(20) for _ in range(50)]
    rows += [(day(n), "new.example") for n in range(10, 20) for _ in range(20)] + [(day(3), None), (None, "steady.example")]
    found = {r.request_url: r for r in domain_jumps(spark.createDataFrame(rows, "date_day date, request_url string")).collect()}
    assert found["new.example"].jump_day == day(10) and found["new.example"].is_jump
    assert "steady.example" not in found or not found["steady.example"].is_jump
