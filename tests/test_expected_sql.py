"""Every job that has expected SQL returns what that SQL returns.

Runs on sf0.01 and, when present beside it, on ``odd``: a small copy of the
tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helpers import bag, duckdb_rows, rows_of
from proxylog.plans import jobs
from proxylog.plans.expected import expected_sql

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name)
    got = bag(rows_of(job(spark, tables)))
    want = bag(duckdb_rows(SQL[name], tables))
    assert got == want, f"{name}: only in job {list((got - want).elements())[:3]}, only in SQL {list((want - got).elements())[:3]}"


def test_every_expected_sql_names_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
